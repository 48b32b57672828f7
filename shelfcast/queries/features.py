"""Feature engineering queries: trends, splits, imputation, encoding and feature checks."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import encoding, features, imputation, input_checks, trends
from shelfcast.operators.cleaning import parse_fields
from shelfcast.plans.training import store_feature_vectors, store_training_set
from shelfcast.schema import DAY_KEY
from shelfcast.sources.scratch import checkpoint, create_scratch_path
from shelfcast.sources.tables import read_table


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean units of the previous 7 and 28 rows in the series for each sales row."""
    sales = read_table(spark, data_dir, "daily_sales").select(*DAY_KEY, "units")
    return trends.with_trends(sales).drop("previous_date")


def trailing_means_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-day moving averages, whose windows do not shift with gaps or duplicates."""
    return trends.trends_by_days(read_table(spark, data_dir, "daily_sales"))


def recent_rows_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 28 most recent rows of each series."""
    return trends.get_recent_rows(read_table(spark, data_dir, "daily_sales"))


def trend_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each series' latest trends for scoring future days."""
    return trends.trend_snapshot(read_table(spark, data_dir, "daily_sales"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the train, validation and test splits."""
    return features.split_summary(read_table(spark, data_dir, "daily_sales"))


def imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation statistics; raise if any feature has no training values."""
    train_df = features.build_train_rows(read_table(spark, data_dir, "daily_sales"))
    statistics = checkpoint(imputation.compute_imputation_statistics(train_df))
    imputation.extract_fill_values(statistics)
    return statistics


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for imputation, avoiding a sort."""
    train_df = features.build_train_rows(read_table(spark, data_dir, "daily_sales"))
    return imputation.approx_medians(train_df)


def training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training set: features, time-based splits, and imputation fit on train."""
    sales = read_table(spark, data_dir, "daily_sales")
    return store_training_set(sales, create_scratch_path(spark, "training-set"))


def scoring_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the scoring rows and add model features, using the latest trend snapshot."""
    sales = read_table(spark, data_dir, "daily_sales")
    return features.build_scoring_set(
        read_table(spark, data_dir, "scoring_raw"),
        features.build_trend_lookup(sales),
        features.fit_fill_values(features.build_train_rows(sales)),
    )


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-hot encoding of stores and products, and list the feature vector's slot names."""
    train_df = features.filter_training_sales(
        read_table(spark, data_dir, "daily_sales")
    )
    return encoding.fit_one_hot(train_df).slots()


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one feature vector per training set row, and return a summary of each vector."""
    sales = read_table(spark, data_dir, "daily_sales")
    vectors = store_feature_vectors(sales, create_scratch_path(spark, "vectors"))
    digest_columns = [
        "n_slots",
        "store_slot",
        "product_slot",
        "n_nonzero",
        "weighted_sum",
    ]
    return vectors.withColumns(encoding.vector_digest()).select(
        "split", *DAY_KEY, "units", *digest_columns
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each candidate feature with units."""
    return input_checks.target_correlation(read_table(spark, data_dir, "daily_sales"))


def missing_input_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether sales differ when a feature is missing, a signal that imputation would hide."""
    return input_checks.missing_input_signal(read_table(spark, data_dir, "daily_sales"))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the scoring month and the training period."""
    plans = parse_fields(read_table(spark, data_dir, "scoring_raw"))
    return input_checks.scoring_drift(plans, read_table(spark, data_dir, "daily_sales"))


def unseen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in the scoring data that are absent from the training data."""
    plans = parse_fields(read_table(spark, data_dir, "scoring_raw"))
    return input_checks.unseen_series(plans, read_table(spark, data_dir, "daily_sales"))

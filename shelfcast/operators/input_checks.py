"""Check features for predictive signal and for drift between training and scoring data."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    isnull,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from shelfcast.config import DEFAULT_SPLITS, Splits
from shelfcast.functions.dates import is_in_period
from shelfcast.functions.numeric import null_if_not_finite, percent_change
from shelfcast.operators.baseline import fit_baseline
from shelfcast.operators.features import (
    NUMERIC_FEATURES,
    PLANNED_FEATURES,
    build_train_rows,
    filter_training_sales,
    nullify_non_finite_measures,
)
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.summaries import create_literal_df, aggregate_to_rows
from shelfcast.schema import SERIES_KEY
from shelfcast.sources.scratch import checkpoint

_LEAKAGE_COLUMNS = ["revenue", "revenue_per_price"]


def target_correlation(sales: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Compute each candidate feature's Pearson correlation with units on unimputed training rows.

    Revenue divided by price has a correlation near 1, which shows that revenue leaks the target.
    """
    revenue = null_if_not_finite("revenue")
    price = col("price")
    candidates = build_train_rows(sales, splits).withColumns(
        {
            "revenue": revenue,
            "revenue_per_price": when(price > 0, try_divide(revenue, price)),
        }
    )
    feature_names = NUMERIC_FEATURES + _LEAKAGE_COLUMNS
    feature_values = candidates.unpivot(
        "units", feature_names, "feature", "value"
    ).dropna(subset="value")
    # Add a placeholder row per feature so that all-null features still appear in the result.
    placeholders = create_literal_df(
        sales.sparkSession, [{"feature": name} for name in feature_names]
    )

    # `corr` raises on a constant column in ANSI mode, or returns rounding noise.
    both_vary = (F.min("value") < F.max("value")) & (F.min("units") < F.max("units"))
    stddev_product = stddev_pop("value") * stddev_pop("units")
    correlation = when(
        both_vary, try_divide(covar_pop("value", "units"), stddev_product)
    )
    return (
        feature_values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(count("value").alias("n_rows"), correlation.alias("correlation"))
        .withColumn("known_before_sale", ~col("feature").isin(_LEAKAGE_COLUMNS))
    )


def missing_input_signal(
    sales: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Measure how training sales differ when a feature is missing, which imputation would hide.

    Rows are compared with their own series mean, so a large store with frequently missing
    stock counts does not produce a spurious signal.
    """

    def build_missingness_metrics(name: str) -> dict[str, object]:
        actual_mean, baseline_mean = (
            avg(when(isnull(name), col(column)))
            for column in ("units", "baseline_units")
        )
        return {
            "feature": name,
            "n_missing": count_if(isnull(name)),
            "avg_units": actual_mean,
            "usual_units": baseline_mean,
            "difference_pct": percent_change(actual_mean, baseline_mean),
        }

    train = nullify_non_finite_measures(filter_training_sales(sales, splits))
    return aggregate_to_rows(
        fit_baseline(train).predict(train),
        map(build_missingness_metrics, PLANNED_FEATURES),
    )


def scoring_drift(
    plans: DataFrame, sales: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Compare parsed, unimputed plans to training data: null rates, means, out-of-range counts."""

    def profile_feature(name: str) -> dict[str, object]:
        return {
            "feature": name,
            "missing_share": avg(isnull(name).cast("int")),
            "mean": avg(name),
            "low": F.min(name).cast("double"),
            "high": F.max(name).cast("double"),
        }

    def build_drift_metrics(train_profile: Row) -> dict[str, object]:
        scoring_profile = profile_feature(train_profile.feature)
        is_out_of_range = ~col(train_profile.feature).between(
            train_profile.low, train_profile.high
        )
        return {
            "feature": train_profile.feature,
            "train_missing_share": lit(train_profile.missing_share).cast("double"),
            "scoring_missing_share": scoring_profile["missing_share"],
            "train_mean": lit(train_profile.mean).cast("double"),
            "scoring_mean": scoring_profile["mean"],
            "n_outside": when(
                lit(train_profile.low is not None), count_if(is_out_of_range)
            ),
        }

    train = nullify_non_finite_measures(filter_training_sales(sales, splits))
    train_profiles = aggregate_to_rows(
        train, map(profile_feature, PLANNED_FEATURES)
    ).collect()
    return aggregate_to_rows(plans, map(build_drift_metrics, train_profiles))


def unseen_series(
    plans: DataFrame, sales: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Return series in parsed plans not seen in training, with store, product and history flags."""
    known_series = checkpoint(
        sales.filter(col("sale_date").isNotNull())
        .groupBy(SERIES_KEY)
        .agg(
            bool_or(is_in_period(splits.train) & col("units").isNotNull()).alias(
                "trained"
            )
        )
    )
    unseen = (
        plans.filter(col("store").isNotNull() & col("product").isNotNull())
        .groupBy(SERIES_KEY)
        .agg(count("*").alias("n_planned"))
        .join(known_series, SERIES_KEY, "left")
        .filter(~col("trained").eqNullSafe(True))
    )
    for key_column in SERIES_KEY:
        seen_flags = known_series.groupBy(key_column).agg(
            bool_or("trained").alias(f"{key_column}_seen")
        )
        unseen = unseen.join(materialize_lookup(seen_flags), key_column, "left")
    has_history = col("trained").isNotNull().alias("has_history")
    return unseen.select(
        *SERIES_KEY, "n_planned", "store_seen", "product_seen", has_history
    ).fillna(False)

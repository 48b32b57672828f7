"""Build the feature sets for model training and scoring."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from shelfcast.config import (
    DEFAULT_FEATURES,
    DEFAULT_RULES,
    DEFAULT_SPLITS,
    CleaningRules,
    Splits,
)
from shelfcast.functions.dates import calendar_features, is_in_period, split_name
from shelfcast.functions.numeric import null_if_not_finite
from shelfcast.operators.cleaning import has_day_key, parse_fields
from shelfcast.operators.imputation import (
    IMPUTED_COLUMNS,
    fill_missing,
    compute_imputation_statistics,
    extract_fill_values,
)
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.trends import TREND_COLUMNS, trend_snapshot, with_trends
from shelfcast.schema import DAY_KEY, FORECAST_KEY, SALES_COLUMNS, SERIES_KEY
from shelfcast.sources.scratch import materialize

# Daily features set by planners. Also used, in this order, as tie-breakers for same-day rows.
PLANNED_FEATURES = ["price", "promo", "stock", "temperature"]
NUMERIC_FEATURES = [*DEFAULT_FEATURES.measures, *DEFAULT_FEATURES.codes]
TRAINING_COLUMNS = ["split", *DAY_KEY, *NUMERIC_FEATURES, "units"]


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows from all splits before imputation, together with their fill values."""

    rows: DataFrame
    fill_values: Mapping[str, float]

    def split(self, *names: str) -> DataFrame:
        return self.rows.filter(col("split").isin(*names))

    def filled(self) -> DataFrame:
        return fill_missing(self.rows, self.fill_values)


def filter_training_sales(
    sales: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Return training-period rows with non-null units, which are safe to fit statistics on."""
    return sales.filter(is_in_period(splits.train) & col("units").isNotNull())


def nullify_non_finite_measures(sales: DataFrame) -> DataFrame:
    """Replace NaN and infinite price, stock and temperature values with null."""
    return sales.withColumns(
        {name: null_if_not_finite(name) for name in ("price", "stock", "temperature")}
    )


def get_labelled_rows(sales: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Return rows in any split with non-null units, adding the split name and calendar features."""
    in_any_split = (
        is_in_period(splits.train)
        | is_in_period(splits.validation)
        | is_in_period(splits.test)
    )
    return sales.filter(in_any_split & col("units").isNotNull()).withColumns(
        {"split": split_name(splits), **calendar_features()}
    )


def build_feature_rows(
    sales: DataFrame,
    splits: Splits = DEFAULT_SPLITS,
    series_key: tuple[str, ...] = tuple(SERIES_KEY),
) -> DataFrame:
    """Like `get_labelled_rows`, but add trends, whose lookback includes rows outside any split."""
    history = nullify_non_finite_measures(
        sales.filter(col("sale_date") <= splits.test.last)
    )
    return get_labelled_rows(with_trends(history, series_key, PLANNED_FEATURES), splits)


def build_train_rows(sales: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Build the train split of `build_feature_rows`. Trends only look back, so skip later sales."""
    return build_feature_rows(
        sales.filter(col("sale_date") <= splits.train.last), splits
    )


def fit_fill_values(train: DataFrame) -> dict[str, float]:
    """Compute fill values for the imputable features present in `train`."""
    features = [name for name in IMPUTED_COLUMNS if name in train.columns]
    return extract_fill_values(compute_imputation_statistics(train, features), features)


def to_training_set(labelled_rows: DataFrame) -> TrainingSet:
    """Materialize labelled rows and fit fill values on their train split."""
    materialized = materialize(labelled_rows)
    return TrainingSet(
        materialized, fit_fill_values(materialized.filter(col("split") == "train"))
    )


def build_training_set(
    sales: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> TrainingSet:
    """Build the standard training set, excluding the revenue and category columns."""
    projected_sales = sales.select(*DAY_KEY, *PLANNED_FEATURES, "units")
    return to_training_set(
        build_feature_rows(projected_sales, splits).select(TRAINING_COLUMNS)
    )


def build_trend_lookup(sales: DataFrame) -> DataFrame:
    """Build a lookup of each series' trends as of the end of history, for joining to plans."""
    return materialize_lookup(trend_snapshot(sales).select(*SERIES_KEY, *TREND_COLUMNS))


def prepare_plan_features(
    raw_plans: DataFrame,
    fill_values: Mapping[str, float],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse plans, add calendar features and impute nulls, producing all features except trends."""
    return fill_missing(
        parse_fields(raw_plans, rules).withColumns(calendar_features()), fill_values
    )


def build_scoring_set(
    raw_plans: DataFrame,
    trends: DataFrame,
    fill_values: Mapping[str, float],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Build model features for each planned day, using its series' trend snapshot.

    Rows are processed independently, so `raw_plans` may be a streaming DataFrame. Duplicates
    and non-sales columns, such as a file name, are preserved.
    """
    extra_columns = [name for name in raw_plans.columns if name not in SALES_COLUMNS]
    plans = prepare_plan_features(raw_plans, fill_values, rules)
    plans_with_trends = plans.join(
        trends.select(*SERIES_KEY, *TREND_COLUMNS), SERIES_KEY, "left"
    )
    return fill_missing(plans_with_trends, fill_values).select(
        *extra_columns, *FORECAST_KEY, *NUMERIC_FEATURES
    )


def deduplicate_plans(plans: DataFrame) -> DataFrame:
    """Keep the first plan per non-null day key, ordered by price, promo, stock and temperature."""
    derived_features = [
        name
        for name in plans.drop(*PLANNED_FEATURES).columns
        if name in NUMERIC_FEATURES
    ]
    return (
        plans.filter(has_day_key())
        .groupBy(DAY_KEY)
        .agg(F.min(struct(*PLANNED_FEATURES, *derived_features)).alias("plan"))
        .select(*DAY_KEY, "plan.*")
    )


def split_summary(sales: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Return the row counts and date range of each non-empty split."""
    return (
        sales.groupBy(split_name(splits).alias("split"))
        .agg(
            count("*").alias("n_rows"),
            count("units").alias("n_labelled"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
        .filter(col("split").isNotNull())
    )

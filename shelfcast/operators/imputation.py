"""Impute missing feature values using statistics from training rows only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from shelfcast.config import DEFAULT_FEATURES
from shelfcast.functions.aggregates import max_by_score
from shelfcast.operators.quantiles import quantile, rank_values
from shelfcast.operators.summaries import aggregate_to_rows

MEDIAN_IMPUTED_COLUMNS = DEFAULT_FEATURES.measures
MODE_IMPUTED_COLUMNS = ("promo",)
IMPUTED_COLUMNS = (*MEDIAN_IMPUTED_COLUMNS, *MODE_IMPUTED_COLUMNS)

# Relative rank error of 1/10,000, a tenth of the 0.1% bound that `approx_medians` guarantees.
_MEDIAN_ACCURACY = 10_000


def compute_imputation_statistics(
    train: DataFrame, features: Sequence[str] = IMPUTED_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's present and missing counts, and its exact median or mode."""
    mode = max_by_score("value", col("n_rows"))
    fill_value = when(col("feature").isin(*MODE_IMPUTED_COLUMNS), mode).otherwise(
        quantile(0.5)
    )
    return (
        rank_values(train, features, by)
        .groupBy(*by, "feature")
        .agg(
            F.max("n_values").alias("n_present"),
            (F.sum("n_rows") - F.max("n_values")).alias("n_missing"),
            fill_value.alias("fill_value"),
        )
    )


def extract_fill_values(
    statistics: DataFrame, features: Sequence[str] = IMPUTED_COLUMNS
) -> dict[str, float]:
    """Collect fill values from `compute_imputation_statistics`, raising if a feature has none."""
    fill_values = dict(statistics.select("feature", "fill_value").collect())
    missing_features = [name for name in features if fill_values.get(name) is None]
    if missing_features:
        raise ValueError(
            f"no training row has a value for: {', '.join(missing_features)}"
        )
    return {name: fill_values[name] for name in features}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Impute missing values in the feature columns present in `df`, preserving their types."""
    return df.fillna(
        {name: fill_values[name] for name in df.columns if name in fill_values}
    )


def approx_medians(train: DataFrame) -> DataFrame:
    """Estimate medians in one pass using fixed-size sketches, with at most 0.1% rank error."""
    return aggregate_to_rows(
        train,
        [
            {
                "feature": name,
                "n_values": count(name),
                "approx_median": percentile_approx(name, 0.5, _MEDIAN_ACCURACY),
            }
            for name in MEDIAN_IMPUTED_COLUMNS
        ],
    )

"""Train and evaluate a separate model per chain, since each is an independent retailer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count

from shelfcast.config import DEFAULT_SPLITS, ForestSettings, Splits
from shelfcast.functions.metrics import mae
from shelfcast.models.grouped_forest import fit_grouped_forest
from shelfcast.operators.features import (
    NUMERIC_FEATURES,
    TRAINING_COLUMNS,
    build_feature_rows,
)
from shelfcast.operators.imputation import (
    IMPUTED_COLUMNS,
    compute_imputation_statistics,
)
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.schema import SERIES_KEY
from shelfcast.sources.scratch import materialize

CHAIN_KEY = "dataset_id"
CHAIN_FOREST = ForestSettings(trees=12, max_depth=7, min_leaf_rows=5)


def per_chain_errors(
    sales: DataFrame,
    splits: Splits = DEFAULT_SPLITS,
    settings: ForestSettings = CHAIN_FOREST,
) -> DataFrame:
    """Compute the holdout MAE of each chain's baseline and random forest.

    Trends, fill values, bins and trees use only that chain's data. Both errors are null for a
    chain without training rows, and the model error is null if a feature is always missing.
    """
    chain_sales = sales.filter(col(CHAIN_KEY).isNotNull()).drop("category", "revenue")
    feature_rows = materialize(
        build_feature_rows(chain_sales, splits, (CHAIN_KEY, *SERIES_KEY)).select(
            CHAIN_KEY, *TRAINING_COLUMNS
        )
    )
    is_train = col("split") == "train"
    train = feature_rows.filter(is_train)
    imputed = _impute_per_chain(feature_rows, train)

    complete_train = imputed.filter(is_train).dropna(subset=list(IMPUTED_COLUMNS))
    forests = fit_grouped_forest(
        complete_train, CHAIN_KEY, NUMERIC_FEATURES, SERIES_KEY, settings
    )
    holdout = _with_baseline(imputed.filter(~is_train), train)
    return (
        forests.predict(holdout, keep=["n_train", "units", "baseline_units"])
        .groupBy(CHAIN_KEY, "n_train")
        .agg(
            count("*").alias("n_holdout"),
            mae("baseline_units").alias("baseline_mae"),
            mae("model_units").alias("model_mae"),
        )
    )


def _impute_per_chain(df: DataFrame, train: DataFrame) -> DataFrame:
    fill_values = (
        compute_imputation_statistics(train, by=[CHAIN_KEY])
        .groupBy(CHAIN_KEY)
        .pivot("feature", list(IMPUTED_COLUMNS))
        .max("fill_value")
        .withColumnsRenamed({name: f"{name}_fill" for name in IMPUTED_COLUMNS})
    )
    return (
        df.join(materialize_lookup(fill_values), CHAIN_KEY, "left")
        .withColumns({name: coalesce(name, f"{name}_fill") for name in IMPUTED_COLUMNS})
        .select(df.columns)
    )


def _with_baseline(df: DataFrame, train: DataFrame) -> DataFrame:
    """Add the chain's `n_train` and `baseline_units` (series mean, falling back to chain mean)."""
    series_means = train.groupBy(CHAIN_KEY, *SERIES_KEY).agg(
        avg("units").alias("series_mean")
    )
    chain_stats = train.groupBy(CHAIN_KEY).agg(
        avg("units").alias("mean"), count("*").alias("n_train")
    )
    return (
        df.join(materialize_lookup(chain_stats), CHAIN_KEY, "left")
        .join(materialize_lookup(series_means), [CHAIN_KEY, *SERIES_KEY], "left")
        .withColumn("baseline_units", coalesce("series_mean", "mean"))
        .fillna({"n_train": 0})
    )

"""Batch job that retrains on all history and releases the new model only if its MAE is lower."""

import json
import logging
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shelfcast.config import DEFAULT_SETTINGS, Settings
from shelfcast.functions.dates import calendar_features, month_start
from shelfcast.functions.metrics import mae
from shelfcast.models.demand_model import ModelVersions
from shelfcast.models.forest import LARGE_FOREST_ROWS, fit_forest
from shelfcast.operators.baseline import fit_baseline
from shelfcast.operators.cleaning import parse_fields
from shelfcast.operators.deliveries import latest_deliveries
from shelfcast.operators.features import (
    build_training_set,
    build_trend_lookup,
    fit_fill_values,
)
from shelfcast.operators.summaries import create_literal_df
from shelfcast.schema import SERIES_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize

SCORE_FILE = "score.json"

log = logging.getLogger(__name__)


def retrain_and_release(
    sales: DataFrame,
    feed: DataFrame,
    model_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save two model versions, evaluate them on a holdout month, and release the better.

    The incumbent is trained on the train split and the challenger on all three splits. The holdout
    is the month after the test period; the raw feed supplies only its features and actuals. On a
    tie, or without actuals, the incumbent is released. Returns one row of metrics per version,
    and also writes the metrics to each version's folder.
    """
    spark = sales.sparkSession
    versions = ModelVersions(sales.sparkSession, model_path)
    training = build_training_set(sales, settings.splits)
    all_rows = training.rows.withColumn("split", lit("train"))
    candidates = {
        "incumbent": training,
        "challenger": replace(
            training, rows=all_rows, fill_values=fit_fill_values(all_rows)
        ),
    }
    baseline = fit_baseline(training.split("train"))
    holdout_df = materialize(
        baseline.predict(_build_holdout_month(sales, feed, settings))
    )

    def fit_and_save(name: str) -> str:
        return versions.add(fit_forest(candidates[name], settings.forest), name)

    # Large fits run concurrently because their many short steps leave cores idle. Small fits run
    # sequentially because MLlib holds their trees in driver memory.
    n_train = {
        name: training_set.split("train").count()
        for name, training_set in candidates.items()
    }
    map_fn = (
        partial(run_concurrently, spark)
        if min(n_train.values()) > LARGE_FOREST_ROWS
        else map
    )
    version_ids = dict(zip(candidates, map_fn(fit_and_save, candidates), strict=True))
    scores = {}
    for name, training_set in candidates.items():
        metrics_df = (
            versions.load(version_ids[name])
            .predict(holdout_df)
            .agg(
                lit(n_train[name]).alias("n_train"),
                count("*").alias("n_scored"),
                mae("baseline_units").alias("baseline_mae"),
                mae("model_units").alias("model_mae"),
            )
        )
        scores[name] = metrics_df.first().asDict()
        versions.folder(version_ids[name]).write_text(
            SCORE_FILE, json.dumps(scores[name])
        )

    best_candidate = min(scores, key=lambda name: scores[name]["model_mae"] or 0.0)
    versions.release(version_ids[best_candidate])
    log.info("released %s in %s: %s", version_ids[best_candidate], model_path, scores)
    return create_literal_df(
        spark, [{"version": name, **scores[name]} for name in scores]
    ).select(
        "version",
        *[col(name).cast("bigint") for name in ("n_train", "n_scored")],
        *[col(name).cast("double") for name in ("baseline_mae", "model_mae")],
        (col("version") == best_candidate).alias("is_current"),
    )


def _build_holdout_month(
    sales: DataFrame, feed: DataFrame, settings: Settings
) -> DataFrame:
    """Return the holdout month's latest deliveries with scoring features and actual units."""
    first_day = settings.splits.test.last + timedelta(days=1)
    in_month = (col("sale_date") >= first_day) & (
        month_start() == first_day.replace(day=1)
    )
    return (
        latest_deliveries(
            parse_fields(feed.drop("category", "revenue"), settings.rules)
        )
        .filter(in_month & col("units").isNotNull())
        .withColumns(calendar_features())
        .join(build_trend_lookup(sales), SERIES_KEY, "left")
    )

"""End-to-end pipeline from uploaded files to forecasts, under one storage root.

raw/kind=<kind>      history, scoring, rejected and conflicting uploads, never overwritten
quarantine/<kind>    malformed lines
sales                the clean table, with its row audit
reports/<report>     the six standard reports
model                the saved model, with its holdout error metrics
predictions          the published forecasts, with their validation results
scored_plans         each plan's source line, features and forecast
stages               the input fingerprint of each completed stage
"""

import hashlib
import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_SETTINGS, Settings
from shelfcast.models.demand_model import DemandModel
from shelfcast.operators.landing import HISTORY, SCORING
from shelfcast.plans.clean_history import store_clean_sales
from shelfcast.plans.forecasting import store_forecasts
from shelfcast.plans.landing import read_records, route_files
from shelfcast.plans.sales_reports import run_reports
from shelfcast.plans.training import train_and_evaluate
from shelfcast.schema import SALES_COLUMNS
from shelfcast.sources.catalog import publish_table
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import select_sales_columns, overwrite_parquet
from shelfcast.sources.uploads import RawArchive

log = logging.getLogger(__name__)


def run_forecast_pipeline(
    lines: DataFrame, root: str, table: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive the uploads, then clean, report, train and forecast. Returns `scored_plans`.

    A stage is skipped if it has already completed for the same raw files and settings, so an
    interrupted run resumes where it stopped and a new plan file is scored without retraining.
    """
    spark = lines.sparkSession
    layout, rules = settings.layout, settings.rules

    def build_path(*parts: str) -> str:
        return posixpath.join(root, *parts)

    archive = RawArchive(spark, build_path("raw"))

    def read_valid_records(kind: str) -> DataFrame:
        parsed = read_records(
            archive.read(kind), kind, build_path("quarantine", kind), layout.headers
        )
        return parsed.filter(~col("malformed")).drop("malformed")

    def clean() -> None:
        raw_df = read_valid_records(HISTORY).select(SALES_COLUMNS)
        n_malformed = spark.read.parquet(build_path("quarantine", HISTORY)).count()
        store_clean_sales(raw_df, build_path("sales"), rules, layout, n_malformed)

    def report() -> None:
        run_reports(spark, table, build_path("reports"), layout)

    def train() -> None:
        sales = select_sales_columns(spark.table(table), layout)
        train_and_evaluate(sales, build_path("model"), settings.splits, settings.forest)

    def forecast() -> None:
        model = DemandModel.load(spark, build_path("model"))
        sales = select_sales_columns(spark.table(table), layout)
        run = store_forecasts(
            model,
            read_valid_records(SCORING),
            sales,
            build_path("predictions"),
            rules,
            layout,
        )
        overwrite_parquet(run.rows, build_path("scored_plans"))

    route_files(lines, build_path("raw"), layout.headers)
    sales_inputs = (archive.batches(HISTORY), layout.headers, rules)
    model_inputs = (sales_inputs, settings.splits, settings.forest)
    forecast_inputs = (model_inputs, archive.batches(SCORING), layout)

    stage_markers = Folder(spark, build_path("stages"))
    _run_unless_done(stage_markers, clean, sales_inputs)
    publish_table(spark, table, build_path("sales"))
    _run_unless_done(stage_markers, report, sales_inputs)
    _run_unless_done(stage_markers, train, model_inputs)
    _run_unless_done(stage_markers, forecast, forecast_inputs)
    return spark.read.parquet(build_path("scored_plans"))


def _run_unless_done(
    stage_markers: Folder, stage: Callable[[], None], inputs: tuple
) -> None:
    name = stage.__name__
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
    if stage_markers.read_text(name) == fingerprint:
        log.info("stage %s is up to date", name)
        return
    # Clear the marker first so that partially overwritten output is never treated as complete.
    stage_markers.write_text(name, "")
    stage()
    stage_markers.write_text(name, fingerprint)

"""Ingestion queries for uploaded files, the catalog table and the stores' sales feed."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.landing import HISTORY, LINE_KEY, SCORING
from shelfcast.operators.sales_profile import catalog_profile
from shelfcast.plans import landing, sales_feed
from shelfcast.plans.files_to_forecast import run_forecast_pipeline
from shelfcast.plans.revision_history import RevisionHistory
from shelfcast.schema import FORECAST_KEY
from shelfcast.sources.catalog import publish_table, scratch_table
from shelfcast.sources.scratch import create_scratch_path
from shelfcast.sources.tables import read_table, overwrite_parquet


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify uploaded files by header as history, scoring or rejected, and archive them."""
    lines = read_table(spark, data_dir, "landing_lines")
    return landing.route_files(lines, create_scratch_path(spark, "raw"))


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded history files as one table of strings, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "landing_lines")
    return landing.read_records(
        lines, HISTORY, create_scratch_path(spark, "quarantine")
    )


def read_scoring_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded scoring files by column name, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "landing_lines")
    return landing.read_records(
        lines, SCORING, create_scratch_path(spark, "quarantine")
    )


def reconcile_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each history upload's rows that are duplicated, conflicting or missing in another."""
    lines = read_table(spark, data_dir, "landing_lines")
    return landing.reconcile_uploads(lines, create_scratch_path(spark, "uploads"))


def publish_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales as Parquet, register the table in the catalog, and return its profile."""
    path = create_scratch_path(spark, "sales")
    overwrite_parquet(read_table(spark, data_dir, "daily_sales"), path)
    with scratch_table(spark) as table:
        publish_table(spark, table, path)
        return catalog_profile(spark, table)


def upsert_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new days and corrections into a stored copy of the sales; return each row's outcome."""
    return sales_feed.upsert_sales(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "sales_feed"),
        create_scratch_path(spark, "sales"),
        create_scratch_path(spark, "quarantine"),
    ).rows


def sales_revision_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each daily sales record in the feed, with its validity period."""
    history = RevisionHistory(spark, create_scratch_path(spark, "revisions"))
    history.load(read_table(spark, data_dir, "sales_feed"))
    return history.versions()


def refresh_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly report from the feed, and return the totals before and after."""
    return sales_feed.refresh_monthly_units(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "sales_feed"),
        create_scratch_path(spark, "report"),
    )


def files_to_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the uploads, and return each scoring row's trend and forecast."""
    lines = read_table(spark, data_dir, "landing_lines")
    with scratch_table(spark) as table:
        scored = run_forecast_pipeline(lines, create_scratch_path(spark, "run"), table)
    return scored.select(*LINE_KEY, *FORECAST_KEY, "ma_28", "predicted_units")

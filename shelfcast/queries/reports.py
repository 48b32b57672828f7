"""Standard sales reports and business analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import CsvLayout
from shelfcast.operators import insights, reports
from shelfcast.plans.clean_history import store_clean_sales
from shelfcast.plans.sales_reports import list_columns, run_reports
from shelfcast.sources.catalog import publish_table, scratch_table
from shelfcast.sources.scratch import create_scratch_path
from shelfcast.sources.tables import read_table, table_path


def sales_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard reports against the catalog, write them as CSV and return their rows."""
    with scratch_table(spark) as table:
        publish_table(spark, table, table_path(data_dir, "daily_sales"))
        return run_reports(spark, table, create_scratch_path(spark, "reports")).filter(
            "row_no > 0"
        )


def retailer_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, publish and report using Portuguese names; return report rows and table columns."""
    layout = CsvLayout("pt", own_names=True)
    path = create_scratch_path(spark, "sales")
    store_clean_sales(read_table(spark, data_dir, "history_raw"), path, layout=layout)
    with scratch_table(spark) as table:
        publish_table(spark, table, path)
        reports_df = run_reports(
            spark, table, create_scratch_path(spark, "reports"), layout
        )
        return reports_df.union(list_columns(spark, table))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per year."""
    return reports.rows_per_year(read_table(spark, data_dir, "daily_sales"))


def units_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by store, in descending order."""
    return reports.units_by_store(read_table(spark, data_dir, "daily_sales"))


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by category and product, in descending order."""
    return reports.units_by_product(read_table(spark, data_dir, "daily_sales"))


def monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by month."""
    return reports.monthly_units(read_table(spark, data_dir, "daily_sales"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and negative sales that remain after cleaning."""
    return reports.quality_report(read_table(spark, data_dir, "daily_sales"))


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean units sold with and without a promotion."""
    return reports.promo_effect(read_table(spark, data_dir, "daily_sales"))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotional lift, overall and per product."""
    return insights.promo_lift(read_table(spark, data_dir, "daily_sales"))


def store_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each chain's best and worst store, and the gap between them."""
    return insights.store_spread(read_table(spark, data_dir, "daily_sales"))


def seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months with the highest and lowest sales in each year."""
    return insights.seasonal_peaks(read_table(spark, data_dir, "daily_sales"))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal index and its year-over-year consistency."""
    return insights.seasonal_index(read_table(spark, data_dir, "daily_sales"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store's sales by day of week, for scheduling replenishment."""
    return insights.weekday_profile(read_table(spark, data_dir, "daily_sales"))


def revenue_by_chain_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by store, by chain and overall, imputing missing values."""
    return insights.revenue_rollup(read_table(spark, data_dir, "daily_sales"))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price sensitivity of each series."""
    return insights.price_response(read_table(spark, data_dir, "daily_sales"))

"""Data quality profiling queries for raw and cleaned data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import raw_profile, sales_profile
from shelfcast.sources.tables import read_table


def store_units_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units per store from the raw history, before and after deduplication."""
    return raw_profile.store_units(read_table(spark, data_dir, "history_raw"))


def raw_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known data quality issues in the raw history by type."""
    return raw_profile.defect_profile(read_table(spark, data_dir, "history_raw"))


def raw_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw numeric column's range, excluding sentinel, missing and invalid values."""
    return raw_profile.value_ranges(read_table(spark, data_dir, "history_raw"))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's category from the raw history, and check that it has only one."""
    return raw_profile.category_dictionary(read_table(spark, data_dir, "history_raw"))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and cleaned row counts."""
    return raw_profile.duplicate_profile(read_table(spark, data_dir, "history_raw"))


def values_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that cleaning converts to null."""
    return raw_profile.find_nullified_values(read_table(spark, data_dir, "history_raw"))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store, product and series counts per month in the raw history."""
    return raw_profile.approx_active_series(read_table(spark, data_dir, "history_raw"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sales table: size, date range and missing values per column."""
    return sales_profile.table_profile(read_table(spark, data_dir, "daily_sales"))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (sale_date, store, product) keys."""
    return sales_profile.key_conflicts(read_table(spark, data_dir, "daily_sales"))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each series."""
    return sales_profile.calendar_coverage(read_table(spark, data_dir, "daily_sales"))


def missing_values_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values by store to reveal local issues, such as a faulty stock counter."""
    return sales_profile.missing_values_by_store(
        read_table(spark, data_dir, "daily_sales")
    )


def history_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales rows, ordered by series and date."""
    return sales_profile.preview(read_table(spark, data_dir, "daily_sales"), limit=5)


def sorted_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort sales by series and date, and add row numbers."""
    return sales_profile.sorted_panel(read_table(spark, data_dir, "daily_sales"))

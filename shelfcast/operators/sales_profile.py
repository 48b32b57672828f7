"""Data profiling that checks the stored sales against the model's assumptions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    datediff,
    isnan,
    isnull,
    lit,
    size,
    sort_array,
    try_divide,
    when,
    zip_with,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.numeric import null_if_not_finite
from shelfcast.operators.cleaning import has_day_key
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.ordering import add_row_numbers, get_top_rows
from shelfcast.operators.summaries import aggregate_to_rows
from shelfcast.schema import DAY_KEY, SALES_COLUMNS, SERIES_KEY
from shelfcast.sources.scratch import checkpoint

_NON_KEY_COLUMNS = [name for name in SALES_COLUMNS if name not in DAY_KEY]


def table_profile(sales: DataFrame) -> DataFrame:
    """Return missing value counts per column, with the table's dimensions and date range."""

    def is_missing(name: str, data_type: str) -> Column:
        return isnull(name) | isnan(name) if data_type == "double" else isnull(name)

    table_stats = {
        "n_rows": count("*"),
        "n_columns": len(sales.columns),
        "first_date": F.min("sale_date"),
        "last_date": F.max("sale_date"),
    }
    return aggregate_to_rows(
        sales,
        [
            {
                "column_name": name,
                "n_missing": count_if(is_missing(name, dtype)),
                **table_stats,
            }
            for name, dtype in sales.dtypes
        ],
    )


def catalog_profile(spark: SparkSession, table_name: str) -> DataFrame:
    """Return a table's catalog schema, with the count of non-null values read from each column."""
    return aggregate_to_rows(
        spark.table(table_name),
        [
            {
                "column_name": column.name,
                "position": position,
                "data_type": column.dataType,
                "n_rows": count("*"),
                "n_filled": count(column.name),
            }
            for position, column in enumerate(
                spark.catalog.listColumns(table_name), start=1
            )
        ],
    )


def _panel_order(df: DataFrame) -> list[Column]:
    """Return series and date sort keys, with the other columns as deterministic tiebreakers."""
    sort_cols = [*SERIES_KEY, "sale_date", *df.drop(*DAY_KEY).columns]
    return [asc_nulls_last(name) for name in sort_cols]


def sorted_panel(df: DataFrame) -> DataFrame:
    """Sort all rows by series and date, with a 1-based `position` as first column."""
    numbered = add_row_numbers(df.orderBy(_panel_order(df)), "position")
    return numbered.select("position", *df.columns)


def preview(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of `sorted_panel` without a full sort."""
    return get_top_rows(df, _panel_order(df), limit)


def key_conflicts(sales: DataFrame) -> DataFrame:
    """Find duplicate (series, date) keys and list the columns in which their rows differ."""

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    # Conflicts are rare, so find duplicate keys first and compare full rows only for those.
    keyed = sales.filter(has_day_key())
    duplicate_keys = materialize_lookup(
        keyed.groupBy(DAY_KEY).count().filter(col("count") > 1).select(DAY_KEY)
    )
    conflicting_cols = concat_ws(
        ",", *[when(has_conflict(name), name) for name in _NON_KEY_COLUMNS]
    )
    return (
        keyed.join(duplicate_keys, DAY_KEY, "left_semi")
        .groupBy(DAY_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("units").alias("min_units"),
            F.max("units").alias("max_units"),
            conflicting_cols.alias("differing"),
        )
    )


def calendar_coverage(sales: DataFrame) -> DataFrame:
    """Report date gaps per series. Moving averages are row-based, so gaps widen their time span."""
    # collect_set is bounded at one entry per calendar day, however many rows the series has.
    series_dates = (
        sales.filter(has_day_key())
        .groupBy(SERIES_KEY)
        .agg(
            count("*").alias("n_rows"),
            sort_array(collect_set("sale_date")).alias("days"),
        )
    )
    next_days = F.slice("days", 2, size("days"))
    gap_lengths = zip_with(
        "days", next_days, lambda day, next_day: datediff(next_day, day) - 1
    )
    first_date = array_min("days")
    last_date = array_max("days")
    n_days = size("days").cast("long")
    return series_dates.withColumn(
        "gaps", F.filter(gap_lengths, lambda length: length > 0)
    ).select(
        *SERIES_KEY,
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        "n_rows",
        n_days.alias("n_days"),
        (datediff(last_date, first_date) + 1 - n_days).alias("missing_days"),
        size("gaps").cast("long").alias("n_gaps"),
        coalesce(array_max("gaps"), lit(0)).alias("longest_gap"),
    )


def missing_values_by_store(sales: DataFrame) -> DataFrame:
    """Count missing inputs per store and month, comparing missing-stock rates with other stores."""
    per_store = checkpoint(
        sales.filter(col("store").isNotNull() & col("sale_date").isNotNull())
        .groupBy("store", month_start().alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            *[
                count_if(null_if_not_finite(name).isNull()).alias(f"missing_{name}")
                for name in ("price", "promo", "stock", "temperature")
            ],
        )
    )
    all_stores = per_store.groupBy("month_start").agg(
        F.sum("n_rows").alias("all_rows"), F.sum("missing_stock").alias("all_missing")
    )
    other_stores_share = try_divide(
        col("all_missing") - col("missing_stock"), col("all_rows") - col("n_rows")
    )
    return per_store.join(materialize_lookup(all_stores), "month_start").select(
        *per_store.columns,
        (col("missing_stock") / col("n_rows")).alias("stock_share"),
        other_stores_share.alias("other_stores_share"),
    )

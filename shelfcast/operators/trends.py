"""Moving averages of units within a series.

A series is the dated rows of one store and product, ordered by date and then by units. Windows are
row-based unless stated otherwise. Rows with null units count toward the window size but not the mean.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.operators.cleaning import has_day_key
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.schema import SERIES_KEY
from shelfcast.sources.scratch import materialize

TREND_WINDOW_SIZES = {"ma_7": 7, "ma_28": 28}
TREND_COLUMNS = list(TREND_WINDOW_SIZES)
LOOKBACK = max(TREND_WINDOW_SIZES.values())

# A series has about 365 rows a year. One this long indicates a catch-all code or a faulty feed.
HOT_SERIES_ROWS = 10_000
_SAMPLES_PER_HOT_SERIES = 25


def with_trends(
    sales: DataFrame,
    series_key: Sequence[str] = tuple(SERIES_KEY),
    tie_breakers: Sequence[str] = (),
    hot_series_rows: int = HOT_SERIES_ROWS,
) -> DataFrame:
    """Add the mean units of the previous 7 and 28 rows, and the `previous_date` in the series.

    The window excludes the current row. Rows with a null series key or date bypass the window and
    get nulls. A series with more than about `hot_series_rows` rows is split across tasks to
    mitigate skew, with the same result.
    """
    series_key = list(series_key)
    sort_order = [
        asc_nulls_last(name) for name in ("sale_date", "units", *tie_breakers)
    ]
    has_key = reduce(
        and_, [col(name).isNotNull() for name in ("sale_date", *series_key)]
    )
    keyed_df = sales.filter(has_key)
    series_window = Window.partitionBy(series_key).orderBy(sort_order)

    hot_keys = _detect_hot_series(keyed_df, series_key, hot_series_rows)
    if hot_keys.isEmpty():
        trends_df = _compute_trends(keyed_df, series_window)
    else:
        regular_df, hot_df = (
            keyed_df.join(hot_keys, series_key, how)
            for how in ("left_anti", "left_semi")
        )
        trends_df = _compute_trends(regular_df, series_window).unionByName(
            _compute_trends_chunked(hot_df, series_key, sort_order, hot_series_rows)
        )
    # Null-key rows are usually rare. Rebalance to avoid a nearly empty task and file per input split.
    null_key_df = sales.filter(~has_key).hint("rebalance")
    combined_df = trends_df.unionByName(null_key_df, allowMissingColumns=True)
    return combined_df.select(*sales.columns, *TREND_COLUMNS, "previous_date")


def _detect_hot_series(
    df: DataFrame, series_key: list[str], hot_series_rows: int
) -> DataFrame:
    """Detect hot series keys from a sample. Sampling affects execution only, never the result."""
    fraction = min(1.0, _SAMPLES_PER_HOT_SERIES / hot_series_rows)
    sample_counts = (
        df.select(series_key).sample(fraction, seed=0).groupBy(series_key).count()
    )
    return materialize_lookup(
        sample_counts.filter(col("count") > fraction * hot_series_rows).select(
            series_key
        )
    )


def _sum_preceding(
    values: Column, frame: Callable[[int, int], WindowSpec], window_size: int
) -> Column:
    """Sum integers over the preceding `window_size` rows or range units; return 0 if there are none.

    Spark recomputes a sliding frame for every row, but updates a running total incrementally. The
    difference of two running totals therefore costs the same for any window size.
    """

    def running_total(end: int) -> Column:
        return coalesce(
            F.sum(values).over(frame(Window.unboundedPreceding, end)), lit(0)
        )

    return running_total(-1) - running_total(-1 - window_size)


def _compute_trends(df: DataFrame, window: WindowSpec) -> DataFrame:
    units = col("units")
    has_units = col("_has_units")
    trends = {
        name: try_divide(
            _sum_preceding(units, window.rowsBetween, window_size),
            _sum_preceding(has_units, window.rowsBetween, window_size),
        )
        for name, window_size in TREND_WINDOW_SIZES.items()
    }
    return (
        df.withColumn("_has_units", units.isNotNull().cast("int"))
        .withColumns({**trends, "previous_date": lag("sale_date").over(window)})
        .drop("_has_units")
    )


def _compute_trends_chunked(
    df: DataFrame, series_key: list[str], sort_order: list[Column], chunk_size: int
) -> DataFrame:
    """Apply `_compute_trends` in chunks, for series too long for one task.

    Rows are numbered by a distributed sort and split into chunks. Each chunk also gets a copy of
    the preceding `LOOKBACK` rows, which is all the history its windows need.
    """
    # A unique ID lets the sort split a long run of identical rows across partitions.
    with_ids = materialize(df.withColumn("_serial", monotonically_increasing_id()))
    numbered = add_row_numbers(
        with_ids.orderBy(*series_key, *sort_order, "_serial"), "_row_no"
    )
    primary_chunk = floor(col("_row_no") / chunk_size)
    last_chunk = floor((col("_row_no") + LOOKBACK) / chunk_size)
    chunks = numbered.withColumn("_chunk", explode(sequence(primary_chunk, last_chunk)))
    return (
        _compute_trends(
            chunks, Window.partitionBy(*series_key, "_chunk").orderBy("_row_no")
        )
        .filter(col("_chunk") == primary_chunk)
        .drop("_serial", "_row_no", "_chunk")
    )


def month_start_trends(trends_df: DataFrame) -> DataFrame:
    """Return each series' trends as of the start of each month, given the output of `with_trends`."""
    previous_date = col("previous_date")
    is_first_in_month = has_day_key() & (
        previous_date.isNull() | (previous_date < month_start())
    )
    return trends_df.filter(is_first_in_month).select(
        *SERIES_KEY, month_start().alias("month_start"), *TREND_COLUMNS
    )


def trends_by_days(sales: DataFrame) -> DataFrame:
    """Compute the mean units of the previous 7 and 28 calendar days for each series and date."""
    daily = (
        sales.filter(has_day_key())
        .groupBy(*SERIES_KEY, "sale_date")
        .agg(count("units").alias("n_values"), F.sum("units").alias("units"))
    )
    range_frame = Window.partitionBy(SERIES_KEY).orderBy("day_number").rangeBetween
    columns = []
    for name, window_size in TREND_WINDOW_SIZES.items():
        n_values = _sum_preceding(col("n_values"), range_frame, window_size)
        units = _sum_preceding(col("units"), range_frame, window_size)
        columns += [
            n_values.alias(f"n_{window_size}"),
            try_divide(units, n_values).alias(name),
        ]
    numbered = daily.withColumn("day_number", unix_date("sale_date"))
    return numbered.select(*SERIES_KEY, "sale_date", *columns)


def get_recent_rows(sales: DataFrame, n_rows: int = LOOKBACK) -> DataFrame:
    """Return the last `n_rows` rows of each series; `recency` is 1 for the latest row.

    Spark applies the limit in each map task before the shuffle, so hot series do not cause skew.
    """
    recency_window = Window.partitionBy(SERIES_KEY).orderBy(
        desc("sale_date"), desc_nulls_first("units")
    )
    return (
        sales.filter(has_day_key())
        .select(
            *SERIES_KEY,
            row_number().over(recency_window).alias("recency"),
            "sale_date",
            "units",
        )
        .filter(col("recency") <= n_rows)
    )


def get_recent_units(sales: DataFrame, n_rows: int = LOOKBACK) -> DataFrame:
    """Collect the units of each series' last `n_rows` rows into the array `recent`, oldest first."""
    entries = sort_array(collect_list(struct("recency", "units")), asc=False)
    return (
        get_recent_rows(sales, n_rows)
        .groupBy(SERIES_KEY)
        .agg(entries["units"].cast("array<double>").alias("recent"))
    )


def trend_snapshot(sales: DataFrame) -> DataFrame:
    """Compute each series' latest moving averages, including its final row."""
    trends = [
        avg(when(col("recency") <= window_size, col("units"))).alias(name)
        for name, window_size in TREND_WINDOW_SIZES.items()
    ]
    return (
        get_recent_rows(sales)
        .groupBy(SERIES_KEY)
        .agg(F.max("sale_date").alias("last_date"), *trends)
    )

"""Replenishment analytics that do not require a trained model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from shelfcast.config import DEFAULT_SPLITS, Splits
from shelfcast.functions.numeric import clip_negative, null_if_not_finite
from shelfcast.operators.cleaning import has_day_key
from shelfcast.operators.features import filter_training_sales
from shelfcast.operators.trends import (
    TREND_WINDOW_SIZES,
    get_recent_units,
    trend_snapshot,
)
from shelfcast.schema import DAY_KEY, SERIES_KEY


def stock_shortfall(plans: DataFrame, sales: DataFrame) -> DataFrame:
    """Count days with stock below recent demand and sum the shortfall, per series of parsed plans.

    Recent demand is the 28-row moving average. If a day has several plans, the lowest stock is used.
    """
    demand = col("daily_demand")
    stock = col("stock")
    shortfall = when(stock < demand, demand - stock)
    demand_known = demand.isNotNull()
    return (
        plans.filter(has_day_key())
        .groupBy(DAY_KEY)
        .agg(F.min("stock").alias("stock"))
        .join(
            trend_snapshot(sales).withColumnRenamed("ma_28", "daily_demand"),
            SERIES_KEY,
            "left",
        )
        .groupBy(*SERIES_KEY, "daily_demand")
        .agg(
            count("*").alias("n_days"),
            count_if(stock.isNull()).alias("n_unknown_stock"),
            when(demand_known, count(shortfall)).alias("n_short_days"),
            when(demand_known, coalesce(F.sum(shortfall), lit(0.0))).alias(
                "shortfall_units"
            ),
        )
    )


def find_stockout_periods(sales: DataFrame) -> DataFrame:
    """Find runs of consecutive stockout days per series, during which sales understate demand."""
    stockout_days = (
        sales.filter(has_day_key() & (col("units") >= null_if_not_finite("stock")))
        .groupBy(DAY_KEY)
        .agg(F.sum("units").alias("units"))
    )
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy(SERIES_KEY).orderBy("sale_date")
    )
    return (
        stockout_days.withColumn("spell", unix_date("sale_date") - row_number)
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.sum("units").alias("total_units"),
        )
        .drop("spell")
    )


def forecast_recursive_trend(
    plans: DataFrame, sales: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Forecast each day of the parsed plans with a recursive seven-row moving average.

    The window slides over the series' latest sales, followed by its own forecasts. If it has no
    non-null values, the forecast falls back to the mean of all training rows.
    """
    window_size = TREND_WINDOW_SIZES["ma_7"]
    (overall_mean,) = filter_training_sales(sales, splits).agg(avg("units")).first()

    def append_forecast(units: Column, _day: Column) -> Column:
        values = array_compact(F.slice(units, -window_size, window_size))
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        mean = coalesce(try_divide(total, size(values)), lit(overall_mean))
        return concat(units, array(clip_negative(mean)))

    padding = array_repeat(lit(None).cast("double"), window_size)
    history = coalesce(concat(padding, "recent"), padding)
    forecasts = F.slice(
        aggregate("days", history, append_forecast), -size("days"), size("days")
    )
    # collect_set is bounded at one entry per calendar day, however many plans the series has.
    return (
        plans.filter(has_day_key())
        .groupBy(SERIES_KEY)
        .agg(sort_array(collect_set("sale_date")).alias("days"))
        .join(get_recent_units(sales, window_size), SERIES_KEY, "left")
        .withColumn("forecasts", forecasts)
        .select(
            *SERIES_KEY,
            posexplode(arrays_zip("days", "forecasts")).alias("index", "day"),
        )
        .select(
            *SERIES_KEY,
            col("day.days").alias("sale_date"),
            (col("index") + 1).alias("step"),
            col("day.forecasts").alias("predicted_units"),
        )
    )

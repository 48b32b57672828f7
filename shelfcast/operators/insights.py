"""Promotion, store, seasonality and price analytics beyond the standard reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    ln,
    month,
    regr_slope,
    try_divide,
    weekday,
    when,
    year,
)

from shelfcast.config import DEFAULT_SPLITS, Period
from shelfcast.functions.aggregates import max_by_score, min_by_score
from shelfcast.functions.dates import is_in_period
from shelfcast.functions.numeric import null_if_not_finite, percent_change
from shelfcast.operators.cleaning import has_day_key
from shelfcast.operators.summaries import union_overall_and_product
from shelfcast.schema import SERIES_KEY
from shelfcast.sources.scratch import checkpoint


def _prepare_dated_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(
        col("sale_date").isNotNull() & col("units").isNotNull()
    ).withColumns({"year": year("sale_date"), "month": month("sale_date")})


def promo_lift(sales: DataFrame) -> DataFrame:
    """Compute the percentage lift in mean units under promotion, overall and per product."""
    regular_units, promo_units = (
        when(col("promo") == flag, col("units")) for flag in (0, 1)
    )
    agg_exprs = {
        "n_regular": count(regular_units),
        "n_promo": count(promo_units),
        "units_regular": F.sum(regular_units),
        "units_promo": F.sum(promo_units),
    }
    by_product = checkpoint(
        sales.filter(col("promo").isin(0, 1) & col("units").isNotNull())
        .groupBy("product")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    overall = by_product.agg(*[F.sum(name).alias(name) for name in agg_exprs]).fillna(0)
    return (
        union_overall_and_product(overall, by_product)
        .withColumn("avg_regular", try_divide("units_regular", "n_regular"))
        .withColumn("avg_promo", try_divide("units_promo", "n_promo"))
        .withColumn("lift_pct", percent_change(col("avg_promo"), col("avg_regular")))
        .drop("units_regular", "units_promo")
    )


def store_spread(sales: DataFrame) -> DataFrame:
    """Return each chain's best and worst store by units sold, and their percentage spread."""
    best_units = col("best_units")
    worst_units = col("worst_units")
    return (
        sales.filter(col("store").isNotNull() & col("units").isNotNull())
        .groupBy("dataset_id", "store")
        .agg(F.sum("units").alias("units"))
        .groupBy("dataset_id")
        .agg(
            count("*").alias("n_stores"),
            max_by_score("store", col("units")).alias("best_store"),
            F.max("units").alias("best_units"),
            min_by_score("store", col("units")).alias("worst_store"),
            F.min("units").alias("worst_units"),
        )
        .withColumn(
            "spread_pct", when(worst_units > 0, percent_change(best_units, worst_units))
        )
    )


def seasonal_peaks(sales: DataFrame) -> DataFrame:
    """Return the peak and trough month of each year. Ties go to the earlier month."""
    return (
        _prepare_dated_sales(sales)
        .groupBy("year", "month")
        .agg(F.sum("units").alias("units"))
        .groupBy("year")
        .agg(
            count("*").cast("int").alias("n_months"),
            max_by_score("month", col("units")).alias("peak_month"),
            F.max("units").alias("peak_units"),
            min_by_score("month", col("units")).alias("trough_month"),
            F.min("units").alias("trough_units"),
        )
    )


def seasonal_index(sales: DataFrame) -> DataFrame:
    """Compute each category's ratio of monthly to yearly mean units, with the prior-year index."""
    monthly = (
        _prepare_dated_sales(sales)
        .groupBy("category", "year", "month")
        .agg(count("*").alias("n_rows"), F.sum("units").alias("units"))
    )
    # Both windows partition by category only, so they share one shuffle of the monthly rows.
    category_window = Window.partitionBy("category")
    year_window = category_window.orderBy("year").rangeBetween(0, 0)
    prior_year_window = category_window.orderBy(
        col("year") * 12 + col("month")
    ).rangeBetween(-12, -12)
    yearly_mean = F.sum("units").over(year_window) / F.sum("n_rows").over(year_window)
    return (
        monthly.withColumn("avg_units", col("units") / col("n_rows"))
        .withColumn("season_index", try_divide(col("avg_units"), yearly_mean))
        .withColumn(
            "previous_year_index", F.max("season_index").over(prior_year_window)
        )
        .drop("units")
    )


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Compute each store's mean units per weekday (Monday is 0), relative to its overall mean."""
    store_window = Window.partitionBy("store")
    store_mean = F.sum("units").over(store_window) / F.sum("n_rows").over(store_window)
    return (
        _prepare_dated_sales(sales)
        .groupBy("store", weekday("sale_date").alias("weekday"))
        .agg(count("*").alias("n_rows"), F.sum("units").alias("units"))
        .withColumn("avg_units", col("units") / col("n_rows"))
        .withColumn("weekday_index", try_divide(col("avg_units"), store_mean))
        .drop("units")
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up revenue by store, chain and overall, estimating missing revenue as units * price."""
    revenue = null_if_not_finite("revenue")
    estimated_revenue = when(
        revenue.isNull(), col("units") * null_if_not_finite("price")
    )
    agg_exprs = {
        "n_rows": count("*"),
        "n_missing": count_if(revenue.isNull()),
        "recorded_revenue": coalesce(F.sum(revenue), lit(0.0)),
        "estimated_revenue": coalesce(F.sum(estimated_revenue), lit(0.0)),
    }
    level = (
        when(grouping("dataset_id") == 1, "all")
        .when(grouping("store") == 1, "chain")
        .otherwise("store")
    )
    # Pre-aggregate by store so the rollup does not triple the fact rows.
    return (
        sales.groupBy("dataset_id", "store")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .rollup("dataset_id", "store")
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in agg_exprs])
        .select("level", "dataset_id", "store", *agg_exprs)
    )


def price_response(
    sales: DataFrame, period: Period = DEFAULT_SPLITS.train
) -> DataFrame:
    """Estimate price elasticity per series with a least-squares fit of ln(units) on ln(price)."""
    log_units = ln("units")
    log_price = ln("price")
    # Detect constant columns by min and max so floating-point error is not mistaken for a slope.
    price_varies = F.min("price") < F.max("price")
    units_vary = F.min("units") < F.max("units")
    slope = when(units_vary, regr_slope(log_units, log_price)).otherwise(0.0)
    elasticity = when(price_varies, slope)
    return (
        sales.filter(
            is_in_period(period)
            & has_day_key()
            & (col("units") > 0)
            & (null_if_not_finite("price") > 0)
        )
        .groupBy(SERIES_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("price").alias("n_prices"),
            elasticity.alias("elasticity"),
            (avg(log_units) - elasticity * avg(log_price)).alias("intercept"),
        )
    )

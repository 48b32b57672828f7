"""Evaluate past forecasts and simple forecasting methods against actual sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    sqrt,
)

from shelfcast.config import DEFAULT_SPLITS, Splits
from shelfcast.functions.dates import month_start, is_in_period, split_name
from shelfcast.functions.metrics import bias, error_reductions, errors_of, mae, rmse
from shelfcast.functions.numeric import clip_negative
from shelfcast.operators.baseline import fit_baseline
from shelfcast.operators.cleaning import has_day_key
from shelfcast.operators.features import filter_training_sales
from shelfcast.operators.forecasts import finite_forecasts, newest_forecasts
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.ordering import get_top_rows
from shelfcast.operators.quantiles import quantile, rank_values
from shelfcast.operators.summaries import explode_records, aggregate_to_rows
from shelfcast.operators.trends import month_start_trends, with_trends
from shelfcast.schema import DAY_KEY, SERIES_KEY
from shelfcast.sources.scratch import materialize

SERVICE_LEVELS = (0.8, 0.9, 0.95, 0.99)

_BACKTEST_METHODS = ("baseline", "daily", "frozen")


def _filter_valid_forecasts(forecast_log: DataFrame) -> DataFrame:
    return finite_forecasts(forecast_log).filter(has_day_key())


def _get_daily_actuals(sales: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Average units per series and day, filtering to forecast dates before the shuffle."""
    forecast_dates = materialize_lookup(forecast_log.select("sale_date").distinct())
    return (
        sales.filter(has_day_key() & col("units").isNotNull())
        .join(forecast_dates, "sale_date", "left_semi")
        .groupBy(DAY_KEY)
        .agg(avg("units").alias("units"))
    )


def join_forecasts_to_actuals(forecast_log: DataFrame, sales: DataFrame) -> DataFrame:
    """Inner join the latest forecast for each series and day to its actual units."""
    forecasts = newest_forecasts(_filter_valid_forecasts(forecast_log), DAY_KEY)
    matched_forecasts = forecasts.join(_get_daily_actuals(sales, forecast_log), DAY_KEY)
    return matched_forecasts.withColumnRenamed("predicted_units", "forecast_units")


def accuracy_by_month(
    forecast_log: DataFrame, sales: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Compute monthly forecast and baseline errors, and the error reduction over the baseline."""
    return (
        fit_baseline(filter_training_sales(sales, splits))
        .predict(join_forecasts_to_actuals(forecast_log, sales))
        .groupBy(month_start().alias("month_start"))
        .agg(count("*").alias("n_pairs"), *errors_of("forecast", "baseline"))
        .withColumns(error_reductions("forecast_mae", "forecast_rmse"))
    )


def error_by_horizon(forecast_log: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute errors and unmatched forecast counts by horizon in days, across all runs."""
    return (
        _filter_valid_forecasts(forecast_log)
        .distinct()
        .join(_get_daily_actuals(sales, forecast_log), DAY_KEY, "left")
        .groupBy(datediff("sale_date", "issued_on").alias("horizon_days"))
        .agg(
            count("*").alias("n_forecasts"),
            count_if(col("units").isNull()).alias("n_unmatched"),
            mae("predicted_units").alias("mae"),
            rmse("predicted_units").alias("rmse"),
            bias("predicted_units").alias("bias"),
        )
    )


def worst_series(
    forecast_log: DataFrame, sales: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the series with the highest forecast MAE, in descending order."""
    errors = (
        join_forecasts_to_actuals(forecast_log, sales)
        .groupBy(SERIES_KEY)
        .agg(
            count("*").alias("n_pairs"),
            avg("units").alias("mean_actual"),
            mae("forecast_units").alias("mae"),
            bias("forecast_units").alias("bias"),
        )
    )
    return get_top_rows(errors, [desc("mae"), *map(asc, SERIES_KEY)], limit)


def compute_safety_stock(
    matched_forecasts: DataFrame,
    service_levels: Sequence[float] = SERVICE_LEVELS,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Estimate and evaluate a safety stock margin per service level (share of days covered).

    `matched_forecasts` holds `forecast_units` and actual `units`. The spread of daily sales grows
    with the square root of their level, so stock is forecast + `margin` * sqrt(forecast + 1).
    Each margin is the corresponding quantile of the scaled validation errors; the evaluation
    metrics are computed on the test period.
    """
    forecast = clip_negative(col("forecast_units"))
    scale = sqrt(forecast + 1)
    scaled_errors = materialize(
        matched_forecasts.select(
            "sale_date",
            scale.alias("scale"),
            ((col("units") - forecast) / scale).alias("error"),
        )
    )
    validation_errors = rank_values(
        scaled_errors.filter(is_in_period(splits.validation)), ["error"]
    )
    margins = validation_errors.agg(*map(quantile, service_levels)).first()

    def build_coverage_metrics(
        service_level: float, fitted_margin: float | None
    ) -> dict[str, object]:
        margin = lit(fitted_margin).cast("double")
        surplus = (margin - col("error")) * col("scale")
        return {
            "service_level": service_level,
            "margin": margin,
            "n_days": count("*"),
            "covered_share": avg((surplus >= 0).cast("int")),
            "avg_left_over": avg(clip_negative(surplus)),
            "avg_short": avg(clip_negative(-surplus)),
        }

    return aggregate_to_rows(
        scaled_errors.filter(is_in_period(splits.test)),
        map(build_coverage_metrics, service_levels, margins),
    )


def frozen_trend_backtest(
    sales: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Compare holdout errors of the baseline, a daily trend and a trend frozen at month start.

    Both trends use the 28-row moving average and fall back to the baseline when it is null.
    """
    holdout = materialize(
        with_trends(sales.filter(has_day_key()).select(*DAY_KEY, "units"))
        .filter(is_in_period(splits.validation) | is_in_period(splits.test))
        .withColumn("month_start", month_start())
    )
    month_key = [*SERIES_KEY, "month_start"]
    frozen_trends = month_start_trends(holdout).select(
        *month_key, col("ma_28").alias("frozen")
    )
    errors = (
        fit_baseline(filter_training_sales(sales, splits))
        .predict(holdout.filter(col("units").isNotNull()))
        .join(materialize_lookup(frozen_trends), month_key, "left")
        .withColumn("daily_units", coalesce("ma_28", "baseline_units"))
        .withColumn("frozen_units", coalesce("frozen", "baseline_units"))
        .groupBy(split_name(splits).alias("split"))
        .agg(
            *[
                count(f"{method}_units").alias(f"{method}_rows")
                for method in _BACKTEST_METHODS
            ],
            *errors_of(*_BACKTEST_METHODS),
        )
    )
    return explode_records(
        errors,
        [
            {
                "split": col("split"),
                "method": method,
                "n_rows": col(f"{method}_rows"),
                "mae": col(f"{method}_mae"),
                "rmse": col(f"{method}_rmse"),
                **error_reductions(f"{method}_mae", f"{method}_rmse"),
            }
            for method in _BACKTEST_METHODS
        ],
    )

"""Forecasts that need no trained model, and evaluation of past forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, forecasts, planning
from shelfcast.operators.baseline import fit_baseline
from shelfcast.operators.cleaning import parse_fields
from shelfcast.operators.features import filter_training_sales
from shelfcast.operators.sales_profile import preview
from shelfcast.plans import forecasting
from shelfcast.sources.scratch import create_scratch_path
from shelfcast.sources.tables import read_table


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every planned day with its series' training mean."""
    baseline = fit_baseline(
        filter_training_sales(read_table(spark, data_dir, "daily_sales"))
    )
    predictions = baseline.predict(
        parse_fields(read_table(spark, data_dir, "scoring_raw"))
    )
    forecast_df = forecasts.planned_day_forecasts(predictions, "baseline_units")
    return forecast_df.select(*forecasts.FORECAST_COLUMNS, "basis")


def recursive_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the planned days recursively from each series' 7-row moving average."""
    plans = parse_fields(read_table(spark, data_dir, "scoring_raw"))
    return planning.forecast_recursive_trend(
        plans, read_table(spark, data_dir, "daily_sales")
    )


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where next month's planned stock is below recent demand."""
    plans = parse_fields(read_table(spark, data_dir, "scoring_raw"))
    return planning.stock_shortfall(plans, read_table(spark, data_dir, "daily_sales"))


def sold_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout periods: consecutive days on which a product sold out."""
    return planning.find_stockout_periods(read_table(spark, data_dir, "daily_sales"))


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest logged forecasts, clipped at zero and rounded to two decimals."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return forecasting.publish_forecasts(
        forecast_log, create_scratch_path(spark, "predictions")
    )


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the forecast file, ordered by series and date."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return preview(forecasts.current_forecasts(forecast_log), limit=10)


def forecast_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each forecast run for duplicate keys and for negative or missing values."""
    return forecasts.output_check(
        read_table(spark, data_dir, "forecast_log"), by=["issued_on"]
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the distribution of all logged forecasts, with exact quartiles."""
    return forecasts.summary(read_table(spark, data_dir, "forecast_log"))


def approx_forecast_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each product's forecasts."""
    return forecasts.approx_quartiles(read_table(spark, data_dir, "forecast_log"))


def forecast_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forecasts that lie outside the range of past sales."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return forecasts.range_check(
        forecast_log, read_table(spark, data_dir, "daily_sales")
    )


def forecast_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate past forecasts by month against actual sales and the baseline."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return accuracy.accuracy_by_month(
        forecast_log, read_table(spark, data_dir, "daily_sales")
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of past forecasts by forecast horizon in days."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return accuracy.error_by_horizon(
        forecast_log, read_table(spark, data_dir, "daily_sales")
    )


def worst_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 series with the highest forecast error."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return accuracy.worst_series(
        forecast_log, read_table(spark, data_dir, "daily_sales")
    )


def safety_stock_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate safety stock from past forecast errors, and backtest it on later days."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    forecasts_with_actuals = accuracy.join_forecasts_to_actuals(
        forecast_log, read_table(spark, data_dir, "daily_sales")
    )
    return accuracy.compute_safety_stock(forecasts_with_actuals)


def frozen_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost by holding the trend constant for a month."""
    return accuracy.frozen_trend_backtest(read_table(spark, data_dir, "daily_sales"))

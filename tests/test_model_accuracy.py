"""Accuracy tests for the models at their default sizes, evaluated on held-out dates."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.operators.features import build_training_set, build_trend_lookup
from shelfcast.queries.ingestion import files_to_forecast_job
from shelfcast.sources.tables import read_table


@pytest.fixture(scope="module")
def sales(spark, sample_dir):
    return read_table(spark, sample_dir, "daily_sales")


@pytest.fixture(scope="module")
def plans(spark, sample_dir):
    return read_table(spark, sample_dir, "scoring_raw")


@pytest.fixture(scope="module")
def training(sales):
    return build_training_set(sales)


def error_ratio(
    errors: pd.DataFrame, error_col: str, baseline_col: str, weight_col: str
) -> float:
    return (errors[error_col] * errors[weight_col]).sum() / (
        errors[baseline_col] * errors[weight_col]
    ).sum()


def test_end_to_end_forecasts_track_moving_average(spark, sample_dir):
    forecasts = files_to_forecast_job(spark, sample_dir).toPandas()
    assert (forecasts.predicted_units.isna() == forecasts.sale_date.isna()).all()
    valid_forecasts = forecasts.dropna(subset="sale_date")
    assert valid_forecasts.predicted_units.corr(valid_forecasts.ma_28) > 0
    assert (
        0.6
        <= valid_forecasts.predicted_units.sum() / valid_forecasts.ma_28.sum()
        <= 1.6
    )

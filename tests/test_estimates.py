"""Tests that sketch-based queries stay within their stated error bounds."""

import pytest

from shelfcast.queries.features import approx_training_medians
from shelfcast.queries.forecasts import approx_forecast_quartiles
from shelfcast.queries.profiling import approx_active_series
from tests.comparison import run_reference_query, run_sql
from tests.odd_tables import write_tables


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value > estimate for value in values)
        <= (1 - quantile + rank_error) * len(values) + 1
    )


def assert_counts_are_close(spark, data_dir: str) -> None:
    exact_by_month = {
        row["month_start"]: row
        for row in run_reference_query(data_dir, "active_series").to_pylist()
    }
    estimates = approx_active_series(spark, data_dir).collect()
    assert len(estimates) == len(exact_by_month)
    for row in estimates:
        exact_counts = exact_by_month[row.month_start]
        assert row.n_rows == exact_counts["n_rows"]
        for name in ("stores", "products", "series"):
            assert row[f"approx_{name}"] == pytest.approx(
                exact_counts[name], rel=0.05, abs=2
            )


def test_approx_medians_within_rank_error(spark, data_dir):
    non_null_pdf = run_reference_query(data_dir, "training_values").to_pandas().dropna()
    values_by_feature = non_null_pdf.groupby("feature")["value"].agg(list)
    estimates = approx_training_medians(spark, data_dir).collect()
    assert {row.feature for row in estimates} == set(values_by_feature.index) - {
        "promo"
    }
    for row in estimates:
        assert row.n_values == len(values_by_feature[row.feature])
        assert_near_rank(row.approx_median, values_by_feature[row.feature], 0.5, 0.001)


def test_approx_quartiles_within_rank_error(spark, data_dir):
    grouped_forecasts = run_sql(
        data_dir,
        "SELECT product, list(predicted_units) AS forecasts FROM forecast_log"
        " WHERE isfinite(predicted_units) GROUP BY product",
    )
    forecasts_by_product = {
        row["product"]: row["forecasts"] for row in grouped_forecasts.to_pylist()
    }
    estimates = approx_forecast_quartiles(spark, data_dir).collect()
    assert len(estimates) == len(forecasts_by_product)
    for product, n_values, min_value, *quartiles, max_value in estimates:
        values = forecasts_by_product[product]
        assert (n_values, min_value, max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert quartiles == sorted(quartiles)
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_rank(estimate, values, quantile, 0.005)


def test_approx_active_series_within_tolerance(spark, data_dir):
    assert_counts_are_close(spark, data_dir)


def test_approx_active_series_with_empty_history(spark, empty_dir):
    assert_counts_are_close(spark, empty_dir)


def test_approx_active_series_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    rows = [
        {
            "sale_date": f"2024-0{1 + n % 2}-01",
            "store": f"s{n // 7}",
            "product": f"p{n % 9973}",
        }
        for n in range(100_000)
    ]
    assert_counts_are_close(spark, write_tables(tmp_path, {"history_raw": rows}))

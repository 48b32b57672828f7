"""Tests for trends, imputation values and feature vectors, including data leakage checks."""

import pytest
from pyspark.sql.functions import col

from shelfcast.operators.features import build_training_set
from shelfcast.operators.trends import month_start_trends, trend_snapshot, with_trends
from tests.comparison import assert_tables_equal
from tests.rows import training_date, make_sale, table

FIRST_HELD_OUT_DAY = 731


def test_moving_averages_use_preceding_rows_not_calendar_days(spark):
    units = [10, None, *range(1, 8)]
    sales_df = table(
        spark,
        "daily_sales",
        [make_sale(50 * n, units_sold) for n, units_sold in enumerate(units)],
    )
    trends = with_trends(sales_df).orderBy("sale_date").collect()
    assert [row.ma_7 for row in trends[:4]] == [None, 10, 10, 5.5]
    assert (trends[-1].ma_7, trends[-1].ma_28) == (21 / 6, 31 / 7)


def test_snapshot_includes_last_row(spark):
    snapshot_df = trend_snapshot(
        table(spark, "daily_sales", [make_sale(n, n) for n in range(1, 31)])
    )
    assert [tuple(row) for row in snapshot_df.collect()] == [
        ("north", "tea", training_date(30), 27, 16.5)
    ]


def test_month_start_trends_match_snapshot_of_earlier_rows(spark):
    sales_df = table(
        spark, "daily_sales", [make_sale(n // 2 * 3, n) for n in range(40)]
    )
    february_df = month_start_trends(with_trends(sales_df)).filter(
        col("month_start") == training_date(31)
    )
    snapshot_df = trend_snapshot(sales_df.filter(col("sale_date") < training_date(31)))
    assert_tables_equal(february_df.drop("month_start"), snapshot_df.drop("last_date"))


def test_held_out_sales_do_not_leak_into_training(spark):
    train_rows = [make_sale(n, n, price=float(n) if n % 3 else None) for n in range(12)]
    held_out_rows = [
        make_sale(FIRST_HELD_OUT_DAY + n, 500, price=900.0, promo=1) for n in range(40)
    ]
    train_only = build_training_set(table(spark, "daily_sales", train_rows))
    with_held_out = build_training_set(
        table(spark, "daily_sales", train_rows + held_out_rows)
    )
    assert with_held_out.fill_values == train_only.fill_values
    assert_tables_equal(
        with_held_out.filled().filter(col("split") == "train"), train_only.filled()
    )


def test_error_identifies_feature_without_training_values(spark):
    rows = [
        make_sale(0, 1, stock=None),
        make_sale(1, 2, stock=float("nan")),
        make_sale(FIRST_HELD_OUT_DAY, 3),
    ]
    with pytest.raises(ValueError, match="for: stock$"):
        build_training_set(table(spark, "daily_sales", rows))

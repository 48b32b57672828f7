"""Tests that results are unchanged when all executor state is repeatedly lost."""

import pytest
from shelfcast.operators.trends import with_trends
from shelfcast.schema import DAY_KEY
from shelfcast.sources.tables import read_table
from tests.comparison import assert_tables_equal, run_reference_query


def test_hot_series_trends_are_unaffected_by_executor_loss(
    spark, odd_dir, many_partitions, losses
):
    sales_df = read_table(spark, odd_dir, "daily_sales").select(*DAY_KEY, "units")
    trends_df = with_trends(sales_df, hot_series_rows=100).drop("previous_date")
    assert_tables_equal(trends_df, run_reference_query(odd_dir, "trailing_means"))

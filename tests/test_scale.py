"""Tests for query plans and for large-data and skew code paths, forced on small inputs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from shelfcast.operators import lookups
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.operators.quantiles import quantile, rank_values
from shelfcast.operators.trends import with_trends
from shelfcast.queries.listing import all_queries
from shelfcast.schema import DAY_KEY
from shelfcast.sources.tables import read_table
from tests.comparison import assert_tables_equal, run_reference_query, get_query_plan
from tests.rows import make_sale, table

QUERIES = all_queries()


@pytest.mark.parametrize("hot_series_rows", [10, 100])
def test_chunking_skewed_series_preserves_trends(
    spark, odd_dir, many_partitions, hot_series_rows
):
    sales = read_table(spark, odd_dir, "daily_sales").select(*DAY_KEY, "units")
    trends_df = with_trends(sales, hot_series_rows=hot_series_rows)
    assert "_chunk" in get_query_plan(trends_df)
    assert_tables_equal(
        trends_df.drop("previous_date"), run_reference_query(odd_dir, "trailing_means")
    )
    assert_tables_equal(trends_df, with_trends(sales))


def test_chunking_series_with_many_duplicates_preserves_trends(spark, many_partitions):
    sales = table(
        spark,
        "daily_sales",
        [make_sale(0, 50), *[make_sale(1, 1)] * 300, make_sale(2, 9), make_sale(3, 1)],
    )
    assert_tables_equal(with_trends(sales, hot_series_rows=40), with_trends(sales))


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df = add_row_numbers(spark.range(1000).orderBy(desc("id")), "row_no")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (1000 - n, n) for n in range(1, 1001)
    ]


def test_quantiles_are_exact_across_partitions(spark, many_partitions):
    rng = np.random.default_rng(1)
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    groups = {
        "spread": rng.normal(size=2000),
        "hot value": np.append(rng.normal(size=500), np.full(400, 0.25)),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([7.0]),
    }
    rows = [
        {"group": name, "x": x}
        for name, values in groups.items()
        for x in [*values, None]
    ]
    ranked_df = rank_values(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["x"], by=["group"]
    )
    results = ranked_df.groupBy("group").agg(*map(quantile, probabilities)).collect()
    assert len(results) == len(groups)
    for name, *quantiles in results:
        assert quantiles == pytest.approx(
            np.quantile(groups[name], probabilities), rel=1e-12
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, odd_dir, monkeypatch):
    raw_df = read_table(spark, odd_dir, "history_raw")
    assert "BroadcastHashJoin" in get_query_plan(clean_sales(raw_df))
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 100)
    cleaned_df = clean_sales(raw_df)
    assert "Broadcast" not in get_query_plan(cleaned_df)
    assert_tables_equal(cleaned_df, run_reference_query(odd_dir, "clean_sales"))


def test_skew_join_is_used_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch, set_option
):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    product = when(col("id") < 100, col("id")).otherwise(0).alias("product")
    facts = spark.range(50_000, numPartitions=8).select("id", product)
    original_conf = spark.conf.getAll
    products = lookups.materialize_lookup(spark.range(100).toDF("product"))
    assert spark.conf.getAll == original_conf
    totals = facts.join(products, "product").groupBy("product").sum("id")
    assert len(totals.collect()) == 100
    assert "SortMergeJoin(skew=true)" in get_query_plan(totals)


@pytest.mark.parametrize(
    "name",
    [
        "read_scoring_csv",
        "feature_vectors",
        "forecast_accuracy_by_month",
        "upsert_sales_feed",
    ],
)
def test_results_match_reference_without_broadcast_lookups(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
    assert_tables_equal(
        QUERIES[name](spark, odd_dir), run_reference_query(odd_dir, name)
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(QUERIES["promo_effect"](spark, small_dir))
    assert "ReadSchema: struct<promo:int,units:int>" in plan
    assert "PushedFilters: [IsNotNull(promo)]" in plan


def test_training_period_filter_is_pushed_down(spark, small_dir):
    plan = get_query_plan(QUERIES["price_response"](spark, small_dir))
    assert "LessThanOrEqual(sale_date,2025-12-31)" in plan


def test_snapshot_applies_window_group_limit_before_single_shuffle(spark, small_dir):
    plan = get_query_plan(QUERIES["trend_snapshot"](spark, small_dir))
    assert "row_number(), 28, Partial" in plan
    assert plan.count("hashpartitioning") == 1

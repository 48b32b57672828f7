"""Tests for sales feed upserts, including idempotency and failure recovery, on synthetic data."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from shelfcast.operators import lookups
from shelfcast.plans.revision_history import RevisionHistory
from shelfcast.plans.sales_feed import refresh_monthly_units, upsert_sales
from shelfcast.sources.partitioned import PartitionedTable
from shelfcast.sources.tables import read_sales, overwrite_parquet
from tests.comparison import get_query_plan
from tests.rows import training_date, make_delivery, make_sale, table


@pytest.fixture
def sales(spark):
    return table(
        spark,
        "daily_sales",
        [make_sale(0, 1), make_sale(31, 2), make_sale(31, 3), make_sale(32, 4)],
    )


@pytest.fixture
def feed(spark):
    deliveries = [
        make_delivery(1, 9, training_date(31), 20),
        make_delivery(2, 8, training_date(31), 99),
        make_delivery(3, 8, training_date(60), 30),
        make_delivery(4, 8, "soon", 77),
    ]
    return table(spark, "sales_feed", deliveries)


def read_stored_units(spark, table_dir: Path) -> list[int]:
    return sorted(row.units for row in read_sales(spark, str(table_dir)).collect())


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, sales, feed
):
    target_dir = tmp_path / "sales"
    quarantine_dir = str(tmp_path / "quarantine")
    result = upsert_sales(sales, feed, str(target_dir), quarantine_dir)
    assert (result.kept, result.updated, result.inserted) == (2, 1, 1)
    january_files = set((target_dir / "segment=2024-01-01").iterdir())

    upsert_sales(sales, feed, str(target_dir), quarantine_dir)
    assert read_stored_units(spark, target_dir) == [1, 4, 20, 30]
    assert set((target_dir / "segment=2024-01-01").iterdir()) == january_files
    assert [row.sale_date for row in spark.read.parquet(quarantine_dir).collect()] == [
        "soon"
    ]


def test_upsert_interrupted_during_partition_swap_loses_no_rows(
    spark, tmp_path, sales, feed, monkeypatch
):
    target_dir = tmp_path / "sales"
    quarantine_dir = str(tmp_path / "quarantine")

    def corrupt_partition_and_raise(*_args: object) -> None:
        for file in (target_dir / "segment=2024-02-01").iterdir():
            file.write_bytes(b"")
        raise InterruptedError

    upsert_sales(sales, feed.limit(0), str(target_dir), quarantine_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap_in", corrupt_partition_and_raise)
        upsert_sales(sales, feed, str(target_dir), quarantine_dir)
    upsert_sales(sales, feed, str(target_dir), quarantine_dir)
    assert read_stored_units(spark, target_dir) == [1, 4, 20, 30]


def test_successive_feeds_are_applied_incrementally(spark, tmp_path, sales, feed):
    target_dir = tmp_path / "sales"
    quarantine_dir = str(tmp_path / "quarantine")
    upsert_sales(sales, feed, str(target_dir), quarantine_dir)
    next_feed = table(
        spark, "sales_feed", [make_delivery(5, 10, training_date(60), 31)]
    )
    result = upsert_sales(sales, next_feed, str(target_dir), quarantine_dir)
    assert (result.kept, result.updated, result.inserted) == (3, 1, 0)
    assert read_stored_units(spark, target_dir) == [1, 4, 20, 31]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_feeds_can_be_merged_in_either_order(spark, tmp_path, sales, feed, order):
    target_dir = tmp_path / "sales"
    quarantine_dir = str(tmp_path / "quarantine")
    for delivery_id in order:
        upsert_sales(
            sales,
            feed.filter(feed.delivery_id == delivery_id),
            str(target_dir),
            quarantine_dir,
        )
    assert read_stored_units(spark, target_dir) == [1, 4, 20]


def test_unaffected_partitions_are_not_shuffled(tmp_path, sales, feed, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
    merged_df = upsert_sales(
        sales, feed, str(tmp_path / "sales"), str(tmp_path / "quarantine")
    ).rows
    plan = get_query_plan(merged_df)
    last_branch = plan.partition("\n\n")[0].rpartition("\n   +- ")[2]
    assert "Scan parquet" in last_branch and "Exchange" not in last_branch
    assert (
        plan.count("PartitionFilters: [segment")
        == plan.count("PartitionFilters: [NOT")
        == 1
    )


def test_out_of_order_delivery_updates_revision_history(spark, tmp_path):
    first, middle, last = (
        make_delivery(n, n, training_date(0), u) for n, u in [(1, 5), (2, 7), (3, 5.0)]
    )
    history = RevisionHistory(spark, str(tmp_path))
    history.load(
        table(spark, "sales_feed", [last, first, make_delivery(4, 4, "soon", 1)])
    )
    assert [
        (row.delivery_id, row.valid_to) for row in history.versions().collect()
    ] == [(1, None)]

    for _ in range(2):
        RevisionHistory(spark, str(tmp_path)).load(
            table(spark, "sales_feed", [middle, last])
        )
    versions = history.versions().orderBy("version").collect()
    assert [(row.version, row.units) for row in versions] == [(1, 5), (2, 7), (3, 5)]
    assert [row.valid_to for row in versions] == [
        *(row.valid_from for row in versions[1:]),
        None,
    ]
    timestamps = [datetime(2024, 6, 1, hour, tzinfo=UTC) for hour in (0, 2, 9)]
    assert [
        [row.version for row in history.as_of(ts).collect()] for ts in timestamps
    ] == [[], [2], [3]]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_upsert_rejects_source_directory_as_target(tmp_path, sales, feed):
    source_df = overwrite_parquet(sales, str(tmp_path / "sales"))
    with pytest.raises(FileExistsError):
        upsert_sales(
            source_df, feed, str(tmp_path / "sales"), str(tmp_path / "quarantine")
        )


def test_refresh_recomputes_only_months_in_feed(spark, tmp_path, sales, feed):
    refresh_monthly_units(sales, feed, str(tmp_path))
    # January is filtered out of the input, so its total can only come from the stored report.
    refresh_monthly_units(sales.filter("month(sale_date) > 1"), feed, str(tmp_path))
    report = dict(spark.read.parquet(str(tmp_path)).collect())
    assert report == {date(2024, 1, 1): 1, date(2024, 2, 1): 24, date(2024, 3, 1): 30}

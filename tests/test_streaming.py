"""Tests that streaming matches batch results regardless of micro-batching or interruptions."""

import shutil

import pyarrow.parquet as pq
import pytest
from shelfcast.operators.deliveries import get_invalid_deliveries
from shelfcast.operators.features import build_trend_lookup
from shelfcast.sources.tables import read_table
from shelfcast.streaming.daily import DailyForecastErrors, DailyStoreUnits
from shelfcast.streaming.sales import LatestDeliveries
from tests.comparison import assert_tables_equal
from tests.rows import training_date, make_delivery, make_sale, table


def test_deliveries_without_a_key_are_quarantined_once(spark, tmp_path, odd_dir):
    job = LatestDeliveries(spark, str(tmp_path))
    feed = read_table(spark, odd_dir, "sales_feed")
    for _ in range(2):
        job.process(feed, batch_id=0)
    quarantined_df = spark.read.parquet(job.path("quarantine"))
    assert_tables_equal(quarantined_df, get_invalid_deliveries(feed))
    n_valid = sum(row.n_deliveries for row in job.result().collect())
    assert n_valid + quarantined_df.count() == feed.count()


def test_daily_error_metrics_are_removed_when_only_actual_is_retracted(spark, tmp_path):
    job = DailyForecastErrors(
        table(spark, "daily_sales", [make_sale(0, 5)]), str(tmp_path)
    )
    job.process(
        table(spark, "sales_feed", [make_delivery(1, 8, "2027-01-04", 7)]), batch_id=0
    )
    assert [row.baseline_mae for row in job.result().collect()] == [2.0]
    job.process(
        table(spark, "sales_feed", [make_delivery(2, 9, "2027-01-04", "")]), batch_id=1
    )
    assert job.result().isEmpty()


def test_restart_preserves_initial_baseline(spark, tmp_path):
    DailyForecastErrors(table(spark, "daily_sales", [make_sale(0, 5)]), str(tmp_path))
    job = DailyForecastErrors(
        table(spark, "daily_sales", [make_sale(0, 900)]), str(tmp_path)
    )
    job.process(
        table(spark, "sales_feed", [make_delivery(1, 8, "2027-01-04", 7)]), batch_id=0
    )
    assert [(row.baseline_mae, row.trend_mae) for row in job.result().collect()] == [
        (2.0, 2.0)
    ]


def test_nightly_batches_with_late_corrections_have_bounded_write_amplification(
    spark, tmp_path
):
    job = DailyStoreUnits(spark, str(tmp_path))
    n_batches = 20
    stores = range(30)
    for day in range(n_batches):
        new_rows = [
            {**make_delivery(0, day, training_date(day), 1), "store": f"s{n}"}
            for n in stores
        ]
        late_rows = [
            {**make_delivery(1, day, training_date(n), day), "store": "s0"}
            for n in (0, day // 2)
        ]
        job.process(table(spark, "sales_feed", new_rows + late_rows).coalesce(1), day)

    n_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert n_written <= 4 * n_batches * (len(stores) + 2)
    assert len({file.rpartition("/")[0] for file in job.result().inputFiles()}) == 5
    expected = {
        (f"s{n}", training_date(day)): 1 for n in stores for day in range(n_batches)
    }
    expected |= {("s0", training_date(n)): 2 * n + 1 for n in range(10)} | {
        ("s0", training_date(0)): 19
    }
    assert {row[:2]: row.total_units for row in job.result().collect()} == expected

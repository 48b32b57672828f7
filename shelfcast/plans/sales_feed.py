"""Batch jobs that incrementally apply new sales and late corrections to stored tables."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfcast.config import DEFAULT_RULES, CleaningRules
from shelfcast.functions.dates import month_start
from shelfcast.operators.cleaning import most_frequent_categories, parse_fields
from shelfcast.operators.deliveries import (
    ARRIVAL_ORDER,
    latest_deliveries,
    get_invalid_deliveries,
    with_known_categories,
)
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.reports import monthly_units
from shelfcast.schema import DAY_KEY, DELIVERY_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from shelfcast.sources.folders import Folder
from shelfcast.sources.partitioned import PartitionedTable, partition_by_period
from shelfcast.sources.scratch import checkpoint, materialize
from shelfcast.sources.tables import quarantine, overwrite_parquet

_MERGED_SCHEMA = StructType([*SALES_SCHEMA, *DELIVERY_SCHEMA])

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """All rows of the merged table with their `outcome`, and the row count per outcome."""

    rows: DataFrame
    kept: int
    updated: int
    inserted: int


def _replace_by_day_key(sales: DataFrame, upserts: DataFrame) -> DataFrame:
    """Apply `upserts` to `sales`, replacing all existing rows with a matching day key."""
    keys = materialize_lookup(upserts.select(DAY_KEY))
    return sales.join(keys, DAY_KEY, "left_anti").unionByName(
        upserts.select(sales.columns)
    )


def upsert_sales(
    sales: DataFrame,
    feed: DataFrame,
    table_path: str,
    quarantine_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> MergeResult:
    """Upsert a raw feed into the table at `table_path`, which is initialized from `sales`.

    Only affected month partitions are rewritten. Feed rows retain their arrival metadata, and
    categories come from `sales` rather than the table, so merges are idempotent and
    order-independent. An existing row that is newer than the incoming one counts as kept.
    """
    month_partition = partition_by_period("month")
    table = PartitionedTable(
        sales.sparkSession, table_path, _MERGED_SCHEMA, month_partition
    )
    table.recover()
    quarantine(get_invalid_deliveries(feed, rules), quarantine_path, ["delivery_id"])

    latest = latest_deliveries(parse_fields(feed, rules)).select(
        _MERGED_SCHEMA.fieldNames()
    )
    incoming = materialize(
        with_known_categories(
            latest, materialize_lookup(most_frequent_categories(sales))
        )
    )
    months = table.partitions_of(incoming)
    history = sales.select(SALES_COLUMNS).to(_MERGED_SCHEMA)
    affected_rows = (
        table.read(months)
        if table.is_loaded()
        else history.filter(month_partition.isin(months))
    )
    upserts = checkpoint(_classify_upserts(incoming, affected_rows))
    if table.is_loaded():
        table.rewrite_once(
            f"merge-{uuid.uuid4().hex}",
            lambda: _replace_by_day_key(affected_rows, upserts),
        )
    else:
        table.load(
            history.filter(~month_partition.isin(months)).unionByName(
                _replace_by_day_key(affected_rows, upserts)
            )
        )

    outcomes = materialize_lookup(upserts.select(*DAY_KEY, "outcome"))
    counts = dict(outcomes.groupBy("outcome").count().collect())
    n_updated = counts.get("updated", 0)
    n_inserted = counts.get("inserted", 0)
    n_kept = table.read().count() - n_updated - n_inserted
    log.info(
        "%s: %d rows kept, %d updated, %d inserted",
        table_path,
        n_kept,
        n_updated,
        n_inserted,
    )
    merged_months = table.read(months).join(outcomes, DAY_KEY, "left")
    rows = merged_months.unionByName(
        table.read_except(months), allowMissingColumns=True
    )
    outcome = coalesce("outcome", lit("kept")).alias("outcome")
    return MergeResult(
        rows.select(*SALES_COLUMNS, outcome), n_kept, n_updated, n_inserted
    )


def _classify_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Label incoming rows "inserted" or "updated", dropping any older than the existing row."""
    arrival = struct(*ARRIVAL_ORDER)
    stored_arrival = col("stored_arrival")
    latest_arrivals = existing.groupBy(DAY_KEY).agg(
        F.max(arrival).alias("stored_arrival")
    )
    outcome = when(stored_arrival.isNull(), "inserted").when(
        arrival >= stored_arrival, "updated"
    )
    joined = incoming.join(latest_arrivals, DAY_KEY, "left").withColumn(
        "outcome", outcome
    )
    return joined.filter(col("outcome").isNotNull()).drop("stored_arrival")


def refresh_monthly_units(
    sales: DataFrame,
    feed: DataFrame,
    report_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the stored monthly report, recomputing only the months affected by a raw feed.

    `sales` is the table before this feed; a missing report is first built from it. Returns each
    month's units before and after the feed, and its number of deliveries after deduplication.
    """
    spark = sales.sparkSession
    folder = Folder(spark, report_path)
    report = (
        spark.read.parquet(report_path)
        if folder.is_complete()
        else monthly_units(sales)
    )

    deliveries = parse_fields(
        feed.select("delivery_id", "received_at", *DAY_KEY, "units"), rules
    )
    upserts = checkpoint(
        latest_deliveries(deliveries).withColumn("month_start", month_start())
    )
    months = materialize_lookup(
        upserts.groupBy("month_start").agg(count("*").alias("n_winners"))
    )
    first_month = months.agg(F.min("month_start")).scalar()
    affected_rows = (
        sales.filter(col("sale_date") >= first_month)
        .select(*DAY_KEY, "units", month_start().alias("month_start"))
        .join(months, "month_start", "left_semi")
    )

    def sum_units_by_month(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("month_start").agg(F.sum("units").alias(alias))

    restated = (
        sum_units_by_month(_replace_by_day_key(affected_rows, upserts), "units_after")
        .join(sum_units_by_month(affected_rows, "units_before"), "month_start", "left")
        .join(months, "month_start")
    )
    unchanged = report.join(months, "month_start", "left_anti").select(
        "month_start",
        col("total_units").alias("units_before"),
        col("total_units").alias("units_after"),
        lit(0).alias("n_winners"),
    )
    changes = checkpoint(
        unchanged.unionByName(restated).orderBy(asc_nulls_last("month_start"))
    )
    overwrite_parquet(
        changes.select("month_start", col("units_after").alias("total_units")),
        report_path,
    )
    folder.mark_complete()
    return changes

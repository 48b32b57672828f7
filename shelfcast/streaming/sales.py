"""Streaming jobs that ingest store deliveries into sales tables."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfcast.config import DEFAULT_RULES, CleaningRules
from shelfcast.operators.cleaning import most_frequent_categories, parse_fields
from shelfcast.operators.deliveries import (
    latest_deliveries,
    get_invalid_deliveries,
    with_known_categories,
)
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.schema import DELIVERY_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from shelfcast.sources.batch_log import BatchLog
from shelfcast.sources.partitioned import PartitionedTable, partition_by_period
from shelfcast.sources.tables import quarantine, read_or_compute
from shelfcast.streaming.job import StreamingJob

_LATEST_SCHEMA = StructType(
    [*DELIVERY_SCHEMA, *[field for field in SALES_SCHEMA if field.name != "category"]]
).add("n_deliveries", "long")


class CleanFeed(StreamingJob):
    """Cleans and appends rows, deduplicating across batches regardless of arrival time.

    The category lookup is built from `sales` on the first run and persisted, so that cleaning
    is consistent across restarts.
    """

    def __init__(
        self, sales: DataFrame, root: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        super().__init__(sales.sparkSession, root, rules)
        self._categories = materialize_lookup(
            read_or_compute(
                self.spark,
                self.path("categories"),
                lambda: most_frequent_categories(sales),
            )
        )
        self._rows = PartitionedTable(
            self.spark, self.path("sales"), SALES_SCHEMA, partition_by_period("week")
        )

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Append only rows not already in the table, which also makes batch replays idempotent."""
        parsed_df = parse_fields(batch_df.select(SALES_COLUMNS), self.rules)
        new_df = (
            with_known_categories(parsed_df, self._categories).distinct().alias("new")
        )
        existing_df = self._rows.read(self._rows.partitions_of(parsed_df)).alias("old")
        join_conditions = [
            equal_null(f"new.{name}", f"old.{name}") for name in SALES_COLUMNS
        ]
        self._rows.append(
            new_df.join(existing_df, reduce(and_, join_conditions), "left_anti")
        )

    def result(self) -> DataFrame:
        return self._rows.read()


class LatestDeliveries(StreamingJob):
    """Tracks the latest delivery and the delivery count per date, store and product.

    Each batch writes only its own latest record per key. Arrival timestamps are preserved, so an
    out-of-order delivery never replaces a newer one. Deliveries with invalid keys are quarantined.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root, rules)
        self.log = BatchLog(
            spark, self.path("latest"), _LATEST_SCHEMA, latest_deliveries
        )

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch exactly once, and return its latest delivery per key."""
        batch_df.persist()
        try:
            quarantine(
                get_invalid_deliveries(batch_df, self.rules),
                self.path("quarantine"),
                ["delivery_id"],
            )
            latest_df = latest_deliveries(
                parse_fields(batch_df.drop("category"), self.rules)
            )
            return self.log.append(batch_id, lambda: latest_df)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.log.read().select(_LATEST_SCHEMA.fieldNames())

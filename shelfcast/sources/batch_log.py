"""Append-only, merge-on-read storage for incremental batch results."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder

COMPACTION_INTERVAL = 16

_SEGMENT_PATTERN = re.compile(r"batches-(\d+)-(\d+)-\w+")


class BatchLog:
    """A log with one Parquet segment per batch, merged into the current state by `merge_fn` on read.

    Each batch writes only its own rows. To limit read amplification, every 16 batches are compacted
    into a new segment, every 16 of those into another, and so on, so each row is rewritten only a
    few times. Segments are never deleted and become visible once marked complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema
        self._resolve = merge_fn
        self._folder.require_only("batches-*")

    def append(self, batch_id: int, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        segment = self._store(range(batch_id, batch_id + 1), compute_fn)
        compaction_size = COMPACTION_INTERVAL
        while (batch_id + 1) % compaction_size == 0:
            self._merge(range(batch_id + 1 - compaction_size, batch_id + 1))
            compaction_size *= COMPACTION_INTERVAL
        return self._read([segment])

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current state, applying the optional `key_filter` before merging."""
        return self._resolve(key_filter(self._read(self._segments().values())))

    def next_batch_id(self) -> int:
        return max((batch_ids.stop for batch_ids in self._segments()), default=0)

    def _attempts(self) -> list[tuple[range, str]]:
        """List each write attempt's batch range and name, ordered by start, then size descending."""
        matches = filter(None, map(_SEGMENT_PATTERN.fullmatch, self._folder.names()))
        attempts = [
            (range(int(match[1]), int(match[2]) + 1), match[0]) for match in matches
        ]
        return sorted(
            attempts, key=lambda attempt: (attempt[0].start, -len(attempt[0]))
        )

    def _segments(self) -> dict[range, Folder]:
        """Return the committed segments that have not been superseded by compaction."""
        segments, next_batch = {}, 0
        for batch_ids, name in self._attempts():
            if batch_ids.start >= next_batch and (self._folder / name).is_complete():
                segments[batch_ids], next_batch = self._folder / name, batch_ids.stop
        return segments

    def _merge(self, batch_ids: range) -> None:
        segments = [
            folder for ids, folder in self._segments().items() if ids.start in batch_ids
        ]
        self._store(batch_ids, lambda: self._resolve(self._read(segments)))

    def _store(self, batch_ids: range, compute_fn: Callable[[], DataFrame]) -> Folder:
        for attempt_batch_ids, name in self._attempts():
            if attempt_batch_ids == batch_ids and (self._folder / name).is_complete():
                return self._folder / name
        folder = self._folder.new_child(f"batches-{batch_ids[0]}-{batch_ids[-1]}")
        compute_fn().to(self._schema).write.parquet(folder.path, mode="append")
        folder.mark_complete()
        return folder

    def _read(self, folders: Iterable[Folder]) -> DataFrame:
        paths = [folder.path for folder in folders]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


class KeyedLog:
    """A `BatchLog` with upsert semantics: reads return the latest record for each key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ) -> None:
        value_columns = [name for name in schema.fieldNames() if name not in key]

        def deduplicate(df: DataFrame) -> DataFrame:
            latest_row = max_by(struct(*value_columns, "batch_id"), "batch_id").alias(
                "row"
            )
            return df.groupBy(*key).agg(latest_row).select(*key, "row.*")

        self._columns = schema.fieldNames()
        self._log = BatchLog(
            spark, path, schema.toNullable().add("batch_id", "long"), deduplicate
        )

    def update(self, batch_id: int, compute_fn: Callable[[], DataFrame]) -> None:
        self._log.append(
            batch_id, lambda: compute_fn().withColumn("batch_id", lit(batch_id))
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        return self._log.read(key_filter).select(self._columns)

    def next_batch_id(self) -> int:
        return self._log.next_batch_id()

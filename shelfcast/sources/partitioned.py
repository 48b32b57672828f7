"""A partitioned Parquet table with incremental, partition-level updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import append_parquet

PARTITION_COLUMN = "segment"


def partition_by_period(unit: str) -> Column:
    """Partition by the "week" or "month" of the sale date, which bounds the partition count."""
    return coalesce(trunc("sale_date", unit).cast("string"), lit("undated"))


class PartitionedTable:
    """A single-writer table stored as plain Parquet, which any Spark job can read by path."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ) -> None:
        self._folder = Folder(spark, path)
        self._staged = self._folder / "_staged"
        self._applied = self._folder / "_applied"
        self._schema = schema
        self._partition = partition_expr
        self._folder.require_only(f"{PARTITION_COLUMN}=*")
        self._folder.create()

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in `df`."""
        return [value for (value,) in df.select(self._partition).distinct().collect()]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current table contents, optionally filtered to the given partitions."""
        df = self._scan(self._folder)
        if partitions is not None:
            df = df.filter(col(PARTITION_COLUMN).isin(list(partitions)))
        return df.drop(PARTITION_COLUMN)

    def read_except(self, partitions: Sequence[str]) -> DataFrame:
        """Read the table, excluding the given partitions."""
        df = self._scan(self._folder)
        return df.filter(~col(PARTITION_COLUMN).isin(list(partitions))).drop(
            PARTITION_COLUMN
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        append_parquet(self._arranged(df), self._folder.path, [PARTITION_COLUMN])

    def is_loaded(self) -> bool:
        """Return whether the initial load has completed."""
        return self._folder.is_complete()

    def load(self, initial_df: DataFrame) -> None:
        self._overwrite(self._arranged(initial_df))
        self._folder.mark_complete()

    def rewrite_once(self, change_id: str, compute_fn: Callable[[], DataFrame]) -> None:
        """Overwrite partitions with rows derived from this table, once per `change_id`.

        Partition overwrite is not atomic, so a failure midway would lose the input needed for a
        retry. The new rows are fully staged first so that the overwrite can be retried safely.
        """
        self.recover()
        if (self._applied / change_id).exists():
            return
        with self._staged.staging_child(change_id) as staging_dir:
            append_parquet(
                self._arranged(compute_fn()), staging_dir.path, [PARTITION_COLUMN]
            )
            staging_dir.mark_complete()
            self._swap_in(change_id, staging_dir)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after its rows were staged."""
        for name in self._staged.names():
            change_id = name.rpartition("-")[0]
            staging_dir = self._staged / name
            if staging_dir.is_complete() and not (self._applied / change_id).exists():
                self._swap_in(change_id, staging_dir)

    def _swap_in(self, change_id: str, staging_dir: Folder) -> None:
        self._overwrite(self._scan(staging_dir))
        self._applied.write_text(change_id, "")

    def _scan(self, folder: Folder) -> DataFrame:
        stored_schema = StructType(list(self._schema)).add(PARTITION_COLUMN, "string")
        return folder.spark.read.schema(stored_schema).parquet(folder.path)

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        output_df = df.select(
            *self._schema.fieldNames(), self._partition.alias(PARTITION_COLUMN)
        )
        return output_df.hint("rebalance", PARTITION_COLUMN)

    def _overwrite(self, partitioned_df: DataFrame) -> None:
        writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PARTITION_COLUMN).parquet(
            self._folder.path, mode="overwrite"
        )

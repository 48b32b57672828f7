"""Read uploads as a table of numbered lines, so that large files can be split across tasks."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
)

from shelfcast.schema import LINES_SCHEMA
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import append_parquet


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files under `path` as file_name (relative), line_no (1-based), line_text."""
    root = Folder(spark, path).address()
    # File paths are percent-encoded, but plus signs are literal and must not decode to spaces.
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    lines_df = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            substr(file_path, lit(len(root) + 1)).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("n_lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = materialize(
        blocks_df.select(
            "file_name", "block", (last_line_no - col("last_place")).alias("shift")
        )
    )
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line_text"
    )


class RawArchive:
    """An append-only archive partitioned by file kind, such as `kind=history`.

    Each line is stored verbatim with its file name and line number.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)

    def batches(self, kind: str) -> list[str]:
        """Return the paths of committed batches of the given kind, ignoring partial writes."""
        partition_dir = self._root / f"kind={kind}"
        batch_dirs = [partition_dir / name for name in partition_dir.names()]
        return [batch_dir.path for batch_dir in batch_dirs if batch_dir.is_complete()]

    def read(self, *kinds: str) -> DataFrame:
        """Read the lines of all archived files of the given kinds."""
        paths = [path for kind in kinds for path in self.batches(kind)]
        return self._root.spark.read.schema(LINES_SCHEMA).parquet(*paths)

    def add(self, lines_df: DataFrame) -> None:
        """Archive the lines of new files in a single pass, appending one batch per `kind`."""
        batch_id = uuid.uuid4().hex
        df = lines_df.select(
            *LINES_SCHEMA.fieldNames(), "kind", lit(batch_id).alias("batch")
        )
        append_parquet(df, self._root.path, ["kind", "batch"])
        for name in self._root.names():
            batch_dir = self._root / name / f"batch={batch_id}"
            if name.startswith("kind=") and batch_dir.exists():
                batch_dir.mark_complete()

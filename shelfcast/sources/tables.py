"""Readers and writers for plain Parquet input and output tables."""

import posixpath
import secrets
from collections.abc import Callable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import schema
from shelfcast.config import DEFAULT_LAYOUT, CsvLayout
from shelfcast.sources.folders import Folder

TABLE_SCHEMAS = {
    "history_raw": schema.RAW_HISTORY_SCHEMA,
    "daily_sales": schema.SALES_SCHEMA,
    "scoring_raw": schema.RAW_PLAN_SCHEMA,
    "sales_feed": schema.FEED_SCHEMA,
    "forecast_log": schema.FORECAST_LOG_SCHEMA,
    "landing_lines": schema.LINES_SCHEMA,
}
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_files(
    spark: SparkSession,
    path: str,
    file_schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that arrive in a directory as a stream."""
    # By default, Spark ignores new files with timestamps over a week older than the latest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(file_schema).options(**options).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS` as a file stream."""
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    return stream_files(spark, pattern, TABLE_SCHEMAS[name], files_per_batch)


def read_sales(
    spark: SparkSession, path: str, layout: CsvLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read cleaned sales from a Parquet directory."""
    return select_sales_columns(spark.read.parquet(path), layout)


def select_sales_columns(
    df: DataFrame, layout: CsvLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Select a cleaned table's sales columns, mapping retailer names to standard ones if needed."""
    column_mapping = {layout.headers[name]: name for name in schema.SALES_COLUMNS}
    if column_mapping.keys() <= set(df.columns):
        return df.select(*column_mapping).toDF(*column_mapping.values())
    return df.select([name for name in schema.SALES_COLUMNS if name in df.columns])


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read an encoded dataset with `features` as MLlib vectors, ready for an estimator."""
    base_schema = spark.read.parquet(path).drop("features").schema
    return spark.read.schema(base_schema.add("features", VectorUDT())).parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an entire output directory and read back the written rows."""
    spark = df.sparkSession
    Folder(spark, path).require_only("part-*.parquet")
    df.write.parquet(path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet directory without modifying existing files.

    Writers share a staging directory by default, so leftover files from a killed run would be
    committed along with these rows. A random attempt ID isolates this write.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def read_or_compute(
    spark: SparkSession, path: str, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the result at `path`, computing and writing it first unless it is marked complete."""
    folder = Folder(spark, path)
    if not folder.is_complete():
        overwrite_parquet(compute_fn(), path)
        folder.mark_complete()
    return spark.read.parquet(path)


def quarantine(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append rejected rows to quarantine, skipping existing keys so that reruns are idempotent."""
    spark = df.sparkSession
    Folder(spark, path).create()
    existing_df = spark.read.schema(df.schema).parquet(path)
    append_parquet(df.join(existing_df, list(key), "left_anti").hint("rebalance"), path)

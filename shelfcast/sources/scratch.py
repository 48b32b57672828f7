"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.folders import Folder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfcast-"))
        return sc.getCheckpointDir()


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).session_child(prefix).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet so that reads can use pruning and predicate pushdown.

    Use this for fact-table-sized results that are read several times; otherwise use `checkpoint`.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, "rows")
    df.write.partitionBy(*partition_by).parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)

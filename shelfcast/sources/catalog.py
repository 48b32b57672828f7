"""Register Parquet directories as external tables in the Spark catalog."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.folders import Folder


def publish_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Register a Parquet directory as `table` or `database.table`, inferring its schema.

    Republishing picks up rewritten files.
    """
    database = table_name.rpartition(".")[0]
    if database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    _unpublish(spark, table_name)
    return spark.catalog.createTable(
        table_name, Folder(spark, path).address(), "parquet"
    )


@contextmanager
def scratch_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table from the catalog on exit."""
    table_name = f"shelfcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        _unpublish(spark, table_name)


def _unpublish(spark: SparkSession, table_name: str) -> None:
    """Drop an external table if it exists. Reject managed tables to avoid deleting their data."""
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"will not replace {table_name}: it is not an external table"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})

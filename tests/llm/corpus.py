"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.tables import CORPUS_SCHEMAS
from shelfcast.sources.tables import table_path

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa en or an is".split()
_COMMON_WORDS = "the of and to in is that for with on".split()


def generate_prose(n_words: int, seed: int = 0) -> str:
    """Generate text from random pseudowords mixed with common stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a JVM-backed DataFrame so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(2)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_documents(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Create documents with nulls, blanks, very long text, a duplicate row and extra columns."""
    rows = [
        (1, None, None),
        (2, "", "web"),
        (3, " \t\n", "web"),
        (4, generate_prose(60_000, seed=4), "books"),
        (5, generate_prose(80, seed=5), "web"),
        (5, generate_prose(80, seed=5), "web"),
        (None, generate_prose(80, seed=6), "books"),
        (7, "\U0001f600 \x00 İß " + "x" * 50_000 + " " + "7" * 50_000, "web"),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    return docs.withColumns({name: lit("theirs") for name in extra_columns})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, Row]:
    return {row[key]: row for row in df.collect()}


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in a data directory."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()

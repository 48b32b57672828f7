"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators.lookups import materialize_lookup

SLICE_BYTES = 2 * 1024 * 1024
# Estimated memory overhead per row, regardless of text length.
_BYTES_PER_ROW = 512


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few slices. Jobs call this at startup.

    This does not affect results. A default batch can reach 64 MB, and several copies of it are
    held outside the JVM heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 * SLICE_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `SLICE_BYTES` to bound a task's memory usage.

    Individual texts are never split, so a slice is at least as large as its longest text.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes + _BYTES_PER_ROW, dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def with_text_results(
    df: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, ArrayLike]],
    result_ddl: str,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns declared in `result_ddl`, replacing any of the same name.

    `compute` receives a slice of the texts, with nulls replaced by empty strings, and returns one
    array per column. Only the text column is sent from the JVM to Python.
    """
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def text_results(texts: pa.Array) -> pa.Array:
        chunks = (
            compute(texts[row_slice].fill_null(""))
            for row_slice in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(chunk, arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    # Unpack the struct with a generator so that filtering on a result does not re-evaluate the UDF.
    return df.drop(*schema.names).select("*", inline(array(text_results(text_col))))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Return the join key for per-document results. It handles null and duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def with_document_result(
    docs: DataFrame, results: DataFrame, col_name: str
) -> DataFrame:
    """Add the array column `col_name` from `results`, which has at most one row per `document` key.

    Unmatched documents get an empty array.
    """
    join_key = unique_column_name(docs, "document")
    lookup = materialize_lookup(
        results.select(col("document").alias(join_key), col_name)
    )
    joined = docs.drop(col_name).join(lookup, document_key() == col(join_key), "left")
    return joined.drop(join_key).withColumn(col_name, coalesce(col_name, array()))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding re-evaluation per array element."""
    return transform(array(value), func)[0]

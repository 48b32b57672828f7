"""Join strategy selection for derived lookup tables whose size is not known in advance."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, StringType, StructField

from shelfcast.sources.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a join hint based on its measured size.

    Mapping tables and per-series statistics grow with the data, and Spark estimates aggregate
    sizes poorly. A small table is broadcast, which avoids both shuffling the fact table and skew
    from hot keys. A larger one uses a sort-merge join; the checkpoint gives it a plain shuffle
    of its own, which adaptive query execution needs in order to split skewed partitions.
    """
    observation = Observation()
    row_bytes = sum(map(_estimate_field_bytes, table.schema))
    checkpointed = checkpoint(
        table.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    if (observation.get["bytes"] or 0) <= BROADCAST_LIMIT_BYTES:
        return checkpointed.hint("broadcast")
    return checkpointed.hint("merge")


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a value's in-memory size in bytes, using the JSON length for nested types."""
    if isinstance(field.dataType, StringType):
        text = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_BYTES_PER_FIELD)
    else:
        text = to_json(field.name)
    return zeroifnull(octet_length(text)) + _BYTES_PER_FIELD

"""Build sparse MLlib vectors from column expressions.

`OneHotEncoder` and `VectorAssembler` embed every feature name in the query plan, which does not
scale to millions of products. The cost of these expressions is independent of the vector size.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, struct, when

_SPARSE_VECTOR_TYPE = 0


def build_sparse_vector_struct(
    size: int, entries: Sequence[tuple[Column, Column]]
) -> Column:
    """Build a sparse vector from (index, value) pairs given in ascending index order.

    Zeros and nulls are omitted. The struct matches MLlib's storage format, so it can be read back
    from Parquet as `VectorUDT`.
    """
    active_flags = [index.isNotNull() & (value != 0) for index, value in entries]

    def filter_active(items: Sequence[Column], data_type: str) -> Column:
        arrays = [
            when(is_active, array(item.cast(data_type))).otherwise(array())
            for item, is_active in zip(items, active_flags, strict=True)
        ]
        return concat(*arrays)

    indices, values = zip(*entries, strict=True)
    return struct(
        lit(_SPARSE_VECTOR_TYPE).cast("byte").alias("type"),
        lit(size).alias("size"),
        filter_active(indices, "int").alias("indices"),
        filter_active(values, "double").alias("values"),
    )

"""Running totals within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfcast.llm.columns import unique_column_name
from shelfcast.operators.lookups import materialize_lookup


def with_offset(
    df: DataFrame,
    output_col: str,
    size: Column,
    group: Column,
    stretch: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`, the sum of `size` over all preceding rows in the same group.

    `stretch` splits a group into chunks, and rows are ordered by `stretch`, then by `order`. Each
    window partition holds only one chunk or one group's chunk totals, so callers should split large
    groups into many chunks.
    """
    key_col = unique_column_name(df, "stretch")
    start_col = unique_column_name(df, "start")
    keyed = df.withColumn(
        key_col, struct(group.alias("group"), stretch.alias("stretch"))
    )
    group_window = Window.partitionBy(f"{key_col}.group").orderBy(f"{key_col}.stretch")
    chunk_offsets = (
        keyed.groupBy(key_col)
        .agg(F.sum(size).alias("total"))
        .select(key_col, _sum_before(col("total"), group_window).alias(start_col))
    )
    local_offset = _sum_before(size, Window.partitionBy(key_col).orderBy(*order))
    joined = keyed.join(materialize_lookup(chunk_offsets), key_col)
    return joined.withColumn(output_col, col(start_col) + local_offset).drop(
        key_col, start_col
    )


def _sum_before(size: Column, window: WindowSpec) -> Column:
    return F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size

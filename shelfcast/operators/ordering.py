"""Global row numbering without sorting the whole dataset in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfcast.sources.scratch import checkpoint

BLOCK_ID_COLUMN = "_block"
ROW_ORDER_COLUMN = "_place"


def materialize_sorted_blocks(sorted_df: DataFrame) -> DataFrame:
    """Checkpoint a sorted DataFrame as consecutive blocks, one per sort partition.

    `BLOCK_ID_COLUMN` numbers the blocks in order. `ROW_ORDER_COLUMN` increases in sort order and is
    contiguous within a block. The checkpoint keeps both stable across reads and task retries.
    """
    return checkpoint(
        sorted_df.withColumns(
            {
                BLOCK_ID_COLUMN: spark_partition_id(),
                ROW_ORDER_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a sorted DataFrame, preserving its order."""
    blocks = materialize_sorted_blocks(sorted_df)
    block_stats = (
        blocks.groupBy(BLOCK_ID_COLUMN)
        .agg(F.min(ROW_ORDER_COLUMN), count("*"))
        .collect()
    )
    offsets = [0] * (1 + max((block_id for block_id, _, _ in block_stats), default=0))
    next_row_number = 1
    for block_id, first_row_id, n_rows in sorted(block_stats):
        offsets[block_id] = next_row_number - first_row_id
        next_row_number += n_rows
    return blocks.withColumn(
        output_col, col(ROW_ORDER_COLUMN) + lit(offsets)[col(BLOCK_ID_COLUMN)]
    ).drop(BLOCK_ID_COLUMN, ROW_ORDER_COLUMN)


def get_top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows in sort order, with a 1-based `position` as first column."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")

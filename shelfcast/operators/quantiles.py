"""Distributed exact quantiles.

Spark's `median` and `percentile` collect all distinct values of a group in one task's memory.
This module counts the values, sorts them across the cluster, and ranks them using block totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    ceil,
    col,
    collect_list,
    count,
    floor,
    pi,
    sort_array,
    when,
)

from shelfcast.operators.ordering import (
    BLOCK_ID_COLUMN,
    ROW_ORDER_COLUMN,
    materialize_sorted_blocks,
)


def rank_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative distribution of numeric columns within groups with non-null keys.

    Returns one row per group, `feature` (column name) and `value`, including null. `n_rows` is the
    value's frequency, `n_up_to` the inclusive cumulative count, and `n_values` the non-null total.
    """
    group_cols = [*by, "feature"]
    values = df.select(*by, *[col(name).cast("double") for name in columns])
    value_counts = (
        values.unpivot(list(by), list(columns), "feature", "value")
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("n_rows"), count("value").alias("weight"))
    )
    blocks = materialize_sorted_blocks(value_counts.orderBy(*group_cols, "value"))

    group_window = Window.partitionBy(*group_cols)
    offsets = (
        blocks.groupBy(*group_cols, BLOCK_ID_COLUMN)
        .agg(F.sum("weight").alias("size"))
        .withColumn(
            "before",
            F.sum("size").over(group_window.orderBy(BLOCK_ID_COLUMN)) - col("size"),
        )
        .withColumn("n_values", F.sum("size").over(group_window))
    )
    block_cumsum = F.sum("weight").over(
        Window.partitionBy(*group_cols, BLOCK_ID_COLUMN).orderBy(ROW_ORDER_COLUMN)
    )
    return blocks.join(offsets, [*group_cols, BLOCK_ID_COLUMN]).select(
        *group_cols,
        "value",
        "n_rows",
        (col("before") + block_cumsum).alias("n_up_to"),
        "n_values"
    )


def quantile(share: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of a `rank_values` feature."""
    rank = share * (col("n_values") - 1)
    lower = F.min(when(col("n_up_to") > floor(rank), col("value")))
    upper = F.min(when(col("n_up_to") > ceil(rank), col("value")))
    fraction = F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ascending `edges` that split each group's `feature` into up to `n_bins` bins.

    Bins hold fewer rows in the tails, where values are sparse. An edge is the smallest value of
    its bin. Values are binned by their midpoint rank, so the two values of a binary flag get
    separate bins however rare one is.
    """
    midpoint_rank = (col("n_up_to") - col("n_rows") / 2) / col("n_values")
    return (
        rank_values(df, columns, by)
        .filter(col("value").isNotNull())
        .groupBy(*by, "feature", floor(acos(1 - 2 * midpoint_rank) / pi() * n_bins))
        .agg(F.min("value").alias("edge"))
        .groupBy(*by, "feature")
        .agg(F.slice(sort_array(collect_list("edge")), 2, n_bins).alias("edges"))
    )

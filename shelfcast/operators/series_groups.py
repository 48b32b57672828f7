"""High-cardinality aggregation, where there are nearly as many groups as input rows."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from shelfcast.operators.lookups import materialize_lookup
from shelfcast.schema import SERIES_KEY
from shelfcast.sources.scratch import checkpoint

ROWS_PER_TASK = 250_000
_SAMPLES_PER_TASK = 25


def aggregate_within_series(
    rows: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply aggregations whose grouping keys all include store and product, with one shuffle.

    Map-side aggregation barely reduces such data and spills a whole input split, so the rows are
    repartitioned by series to fit in task memory. Hot series too large for one task still use
    map-side aggregation. They are detected from a small sample, which never affects the result.
    """
    series_hash = xxhash64(*SERIES_KEY)
    fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    max_samples_per_task = fraction * ROWS_PER_TASK
    sampled_keys = checkpoint(
        rows.select(series_hash.alias("_series")).sample(fraction, seed=0)
    )
    hot_keys = materialize_lookup(
        sampled_keys.groupBy("_series")
        .count()
        .filter(col("count") > max_samples_per_task)
        .drop("count")
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(sampled_keys.count() / max_samples_per_task)
    )
    if hot_keys.isEmpty():
        return agg_fn(rows.repartition(n_partitions, *SERIES_KEY))
    is_hot_key = series_hash == col("_series")
    regular_rows, skewed_rows = (
        rows.join(hot_keys, is_hot_key, how) for how in ("left_anti", "left_semi")
    )
    return agg_fn(regular_rows.repartition(n_partitions, *SERIES_KEY)).unionByName(
        agg_fn(skewed_rows)
    )

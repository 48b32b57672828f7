"""Connected components of a graph represented as an edge list."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shelfcast.sources.scratch import materialize

_LINKS_PER_TASK = 1_000_000


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges`.

    `edges` has columns `node` and `partner`. Both `components` and the result map each `node` to
    its `component`, the smallest reachable node; root nodes are omitted. In each iteration, every
    component merges into its smallest neighbour if that neighbour has a smaller id. Any two
    iterations at least halve the number of components with edges, and each iteration is
    materialized on shared storage.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    n_edges = edges.count()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_edges / _LINKS_PER_TASK)
    )
    while n_edges:
        edges = materialize(
            _get_cross_component_links(components, edges).coalesce(n_partitions)
        )
        if n_edges := edges.count():
            parents = edges.groupBy("node").agg(F.min("partner").alias("component"))
            roots = _resolve_roots(parents, n_partitions)
            relabelled = with_component(
                components.toDF("node", "old"), roots, "old"
            ).drop("old")
            components = materialize(relabelled.unionByName(roots).hint("rebalance"))
    return components


def with_component(
    df: DataFrame, components: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add the `component` of each node in `node_col`, defaulting to the node itself."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component", coalesce("component", node_col))


def _get_cross_component_links(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct edges between different components, directed from larger to smaller id."""
    for endpoint in ("node", "partner"):
        edges = (
            with_component(edges, components, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    endpoints = greatest("node", "partner").alias("node"), least(
        "node", "partner"
    ).alias("partner")
    return edges.filter(col("node") != col("partner")).select(*endpoints).distinct()


def _resolve_roots(parents: DataFrame, n_partitions: int) -> DataFrame:
    """Resolve each node in a forest to its root by pointer jumping, halving the depth per pass."""
    parents = materialize(parents.coalesce(n_partitions))
    while True:
        grandparents = with_component(parents.toDF("node", "parent"), parents, "parent")
        grandparents = materialize(grandparents.coalesce(n_partitions))
        parents = grandparents.select("node", "component")
        if grandparents.filter(col("component") != col("parent")).isEmpty():
            return parents

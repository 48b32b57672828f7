"""Train one small random forest per group in parallel, using joins and aggregations.

A loop of MLlib fits would launch jobs for every group, and `applyInPandas` would put a whole
group in one task. Here each tree level is a single aggregation across all trees and groups, so
the number of jobs depends only on the depth.

Each row tracks its current node in every tree. The first level holds the root nodes, and node n
has children 2n and 2n + 1 in the next level. A group's rows are hash-partitioned into *shards*
of bounded size, each joined to its own copy of the group's splits. During training, each shard
is serialized once, and a task aggregates it into histograms at every level.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.config import ForestSettings
from shelfcast.models.blocks import (
    as_matrix,
    histogram,
    narrow,
    pack,
    unpack,
    weights_of,
)
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.operators.quantiles import compute_bin_edges
from shelfcast.sources.scratch import checkpoint

ROWS_PER_SHARD = 1_000_000

_MAX_LEAVES_PER_GROUP = 16_384
# Fallback shard count for groups that have no fitted forest.
_EXTRA_SHARDS = 64
# Poisson(1) CDF: the probability that a bootstrap samples a row at most 0, 1, 2, ... times.
_POISSON_CDF = list(accumulate(1 / math.e / math.factorial(k) for k in range(9)))


@dataclass(frozen=True)
class GroupedForest:
    """Per-group forests. `shards` holds bin edges and mean units; `levels`, splits by depth."""

    group: str
    numbers: Sequence[str]
    labels: Sequence[str]
    n_trees: int
    shards: DataFrame
    levels: Sequence[DataFrame]

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score imputed rows. Return the group, `keep` and `model_units` (null if no forest)."""
        leaves = self.descend(self.at_roots(rows, keep).drop("draw"), *self.levels)
        total = aggregate("votes", lit(0.0), lambda acc, vote: acc + vote)
        return leaves.select(
            self.group, *keep, (total / self.n_trees).alias("model_units")
        )

    def at_roots(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Assign each row a shard, feature `bins`, and a root node and initial vote per tree.

        Numeric features are bucketed by the group's bin edges. Categorical ones use a 64-bit hash.
        """

        def bucketize(name: str) -> Column:
            lower_edges = F.filter(col("edges")[name], lambda edge: edge <= col(name))
            return zeroifnull(array_size(lower_edges))

        shard_counts = self.shards.where(col("shard") == 0).select(
            self.group, "n_shards"
        )
        return (
            rows.withColumn("draw", xxhash64(*rows.columns))
            .join(shard_counts, self.group, "left")
            .withColumn("shard", pmod("draw", coalesce("n_shards", lit(_EXTRA_SHARDS))))
            .join(self.shards.drop("n_shards"), [self.group, "shard"], "left")
            .select(
                self.group,
                "shard",
                "draw",
                *keep,
                array(*map(bucketize, self.numbers), *map(xxhash64, self.labels)).alias(
                    "bins"
                ),
                lit(list(range(self.n_trees))).alias("nodes"),
                array_repeat("mean_units", self.n_trees).alias("votes"),
            )
        )

    def descend(self, rows: DataFrame, *levels: DataFrame) -> DataFrame:
        """Traverse `levels` in every tree. At a leaf, set the node to -1 and keep the vote."""
        shard_key = [self.group, "shard"]
        n_numeric = len(self.numbers)

        def traverse_shard(shard: pa.Table, shard_levels: pa.Table) -> pa.Table:
            if not len(shard):
                return shard
            bins, nodes, votes = (
                as_matrix(shard[name]) for name in ("bins", "nodes", "votes")
            )
            for splits in shard_levels.sort_by("depth")["splits"]:
                features, split_bins, means = splits.values.flatten()
                features, split_bins = (
                    field.fill_null(-1).to_numpy() for field in (features, split_bins)
                )
                means = np.ravel([pair or [0.0, 0.0] for pair in means.to_pylist()])
                for node, vote in zip(nodes, votes, strict=True):
                    feature_idx = features[node]
                    split_bin = split_bins[node]
                    row_bin = bins[feature_idx, np.arange(len(node))]
                    has_split = (node >= 0) & (feature_idx >= 0)
                    child = 2 * node + np.where(
                        feature_idx >= n_numeric,
                        row_bin != split_bin,
                        row_bin > split_bin,
                    )
                    node[:] = np.where(has_split, child, -1)
                    vote[:] = np.where(has_split, means[node], vote)
            for name, matrix in {"nodes": nodes, "votes": votes}.items():
                offsets = np.arange(len(shard) + 1) * len(matrix)
                values = pa.array(matrix.T.ravel(), from_pandas=True)
                list_array = pa.ListArray.from_arrays(offsets, values)
                shard = shard.set_column(
                    shard.column_names.index(name), name, list_array
                )
            return shard.cast(arrow_schema)

        levels_with_depth = [
            level.select(*shard_key, lit(depth), "splits").toDF(
                "_group", "_shard", "depth", "splits"
            )
            for depth, level in enumerate(levels)
        ]
        splits = reduce(lambda acc, level: acc.union(level), levels_with_depth)
        arrow_schema = to_arrow_schema(rows.schema)
        cogrouped = rows.groupBy(shard_key).cogroup(splits.groupBy("_group", "_shard"))
        return cogrouped.applyInArrow(traverse_shard, rows.schema)


def fit_grouped_forest(
    train: DataFrame,
    group: str,
    numeric_features: Sequence[str],
    labels: Sequence[str],
    settings: ForestSettings,
) -> GroupedForest:
    """Fit a forest per group to predict units from imputed numerics and categorical `labels`.

    Each tree uses a bootstrap sample of its whole group. Categorical splits are one-vs-rest.
    """
    if settings.trees * 2**settings.max_depth > _MAX_LEAVES_PER_GROUP:
        raise ValueError(
            f"a group's forest may have at most {_MAX_LEAVES_PER_GROUP} leaves"
        )
    shards = materialize_lookup(
        _build_shards(train, group, numeric_features, settings.bins)
    )
    levels: list[DataFrame] = []
    forest = GroupedForest(
        group, numeric_features, labels, settings.trees, shards, levels
    )

    blocks = checkpoint(_pack_shards(forest, train, settings.seed))
    n_features = len(numeric_features) + len(labels)
    for depth in range(settings.max_depth):
        histograms = _sample_node_features(
            _compute_histograms(forest, blocks), n_features, depth, settings
        )
        splits = _find_best_splits(
            histograms, group, len(numeric_features), settings.min_leaf_rows
        )
        split_arrays = _collect_split_arrays(splits, group, settings.trees * 2**depth)
        levels.append(
            materialize_lookup(shards.select(group, "shard").join(split_arrays, group))
        )
    return forest


def _build_shards(
    train: DataFrame, group: str, numeric_features: Sequence[str], n_bins: int
) -> DataFrame:
    edges_by_feature = map_from_entries(collect_list(struct("feature", "edges"))).alias(
        "edges"
    )
    edges = (
        compute_bin_edges(train, numeric_features, n_bins, by=[group])
        .groupBy(group)
        .agg(edges_by_feature)
    )
    n_shards = ceil(count("*") / ROWS_PER_SHARD).alias("n_shards")
    return (
        train.groupBy(group)
        .agg(avg("units").alias("mean_units"), n_shards)
        .join(edges, group)
        .withColumn("shard", explode(sequence(lit(0), col("n_shards") - 1)))
    )


def _pack_shards(forest: GroupedForest, train: DataFrame, seed: int) -> DataFrame:
    """Serialize each shard's units, feature bins and per-tree bootstrap counts into `rows`."""
    shard_key = [forest.group, "shard"]
    poisson_cdf = _POISSON_CDF

    def hash_to_uniform(tree: Column) -> Column:
        return xxhash64("draw", tree, lit(seed)) / 2.0**64 + 0.5

    def pack_shard(rows: pa.Table) -> pa.Table:
        bins = as_matrix(rows["bins"])
        uniform_draws = as_matrix(rows["chances"])
        bootstrap_counts = [
            np.searchsorted(poisson_cdf, tree_draws) for tree_draws in uniform_draws
        ]
        block = pack(
            [rows["units"].to_numpy(), *map(narrow, [*bins, *bootstrap_counts])]
        )
        return rows.select(shard_key).slice(0, 1).append_column("rows", [[block]])

    rows = forest.at_roots(train, ["units"]).select(
        *shard_key,
        "units",
        "bins",
        transform("nodes", hash_to_uniform).alias("chances"),
    )
    return rows.groupBy(shard_key).applyInArrow(
        pack_shard, rows.select(shard_key).schema.add("rows", "binary")
    )


def _compute_histograms(forest: GroupedForest, blocks: DataFrame) -> DataFrame:
    """Sum bootstrap-weighted row counts and units per shard, active node, feature and bin."""
    group = forest.group
    n_numeric = len(forest.numbers)
    depth = len(forest.levels)
    n_features = n_numeric + len(forest.labels)
    for level_idx, level in enumerate(forest.levels):
        blocks = blocks.join(
            level.withColumnRenamed("splits", f"level_{level_idx}"), [group, "shard"]
        )

    def compute_shard_histograms(
        shard: pa.StructScalar,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        units, *columns = unpack(shard["rows"].as_py())
        bins = np.array(columns[:n_features], np.int64)
        encoded_features = [
            pa.array(feature_bins).dictionary_encode() for feature_bins in bins
        ]
        levels = [
            [
                field.fill_null(-1).to_numpy()
                for field in shard[f"level_{level_idx}"].values.flatten()[:2]
            ]
            for level_idx in range(depth)
        ]
        for tree, bootstrap_counts in enumerate(columns[n_features:]):
            row_indices = np.flatnonzero(bootstrap_counts)
            nodes = np.full(len(row_indices), tree)
            for features, split_bins in levels:
                has_split = features[nodes] >= 0
                row_indices = row_indices[has_split]
                nodes = nodes[has_split]
                feature_idx = features[nodes]
                split_bin = split_bins[nodes]
                row_bin = bins[feature_idx, row_indices]
                nodes = 2 * nodes + np.where(
                    feature_idx >= n_numeric, row_bin != split_bin, row_bin > split_bin
                )
            weights = weights_of(units[row_indices], bootstrap_counts[row_indices])
            node_offset = tree << depth
            for feature_idx, encoded in enumerate(encoded_features):
                bin_values = encoded.dictionary.to_numpy()
                cells = (nodes - node_offset) * len(
                    bin_values
                ) + encoded.indices.to_numpy()[row_indices]
                cells, sums = histogram(cells, weights, len(bin_values) << depth)
                node, bin_idx = np.divmod(cells, len(bin_values))
                yield node_offset + node, np.full(len(node), feature_idx), bin_values[
                    bin_idx
                ], sums.real, sums.imag

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            columns = [
                np.concatenate(parts) for parts in zip(*compute_shard_histograms(shard))
            ]
            yield pa.record_batch(
                [pa.repeat(shard[group], len(columns[0])), *columns], column_names
            )

    column_types = {
        "node": "long",
        "input": "long",
        "bin": "long",
        "n": "double",
        "total": "double",
    }
    schema = blocks.select(group).schema
    column_names = [group, *column_types]
    for name, data_type in column_types.items():
        schema = schema.add(name, data_type)
    int_casts = {name: col(name).cast("int") for name in ("node", "input")}
    return blocks.mapInArrow(process_batches, schema).withColumns(int_casts)


def _sample_node_features(
    histograms: DataFrame, n_features: int, depth: int, settings: ForestSettings
) -> DataFrame:
    """Filter histograms to a random feature subset per node, if `inputs_per_split` is set."""
    if not settings.inputs_per_split:
        return histograms

    def hash_feature(feature_idx: Column) -> Column:
        return xxhash64("node", feature_idx, lit(depth), lit(settings.seed))

    feature_hash = hash_feature(col("input"))
    preceding_features = F.filter(
        lit(list(range(n_features))), lambda idx: hash_feature(idx) < feature_hash
    )
    return histograms.where(size(preceding_features) < settings.inputs_per_split)


def _find_best_splits(
    histograms: DataFrame, group: str, n_numeric: int, min_leaf_rows: int
) -> DataFrame:
    """Find the `split` per node that most reduces squared error, subject to `min_leaf_rows`."""
    cumulative_window = Window.partitionBy(group, "node", "input").orderBy("bin")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_child_sums(name: str) -> tuple[Column, Column]:
        is_categorical = col("input") >= n_numeric
        left = when(is_categorical, col(name)).otherwise(
            F.sum(name).over(cumulative_window)
        )
        return left, F.sum(name).over(full_window) - left

    (n_left, n_right), (total_left, total_right) = compute_child_sums(
        "n"
    ), compute_child_sums("total")
    merged_histograms = (
        histograms.repartition(group, "node")
        .groupBy(group, "node", "input", "bin")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    candidate_splits = merged_histograms.withColumns(
        {
            "n_left": n_left,
            "n_right": n_right,
            "means": array(total_left / n_left, try_divide(total_right, n_right)),
        }
    )
    mean_diff = col("means")[0] - col("means")[1]
    gain = mean_diff * mean_diff / (1 / col("n_left") + 1 / col("n_right"))
    best_split = F.max(struct(gain.alias("gain"), "input", "bin", "means"))
    return (
        candidate_splits.where(
            (least("n_left", "n_right") >= min_leaf_rows) & (mean_diff != 0)
        )
        .groupBy(group, "node")
        .agg(best_split.dropFields("gain").alias("split"))
    )


def _collect_split_arrays(splits: DataFrame, group: str, n_nodes: int) -> DataFrame:
    """Collect each group's `splits` into an array indexed by node, with null for unsplit nodes."""
    splits_by_node = map_from_entries(collect_list(struct("node", "split"))).alias(
        "by_node"
    )
    split_array = transform(
        sequence(lit(0), lit(n_nodes - 1)), lambda n: col("by_node")[n]
    )
    return (
        splits.groupBy(group)
        .agg(splits_by_node)
        .select(group, split_array.alias("splits"))
    )

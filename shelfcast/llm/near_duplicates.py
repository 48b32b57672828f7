"""Near-duplicate detection using MinHash LSH, odd sketch prefiltering and exact Jaccard checks.

Documents with identical shingle sets are first collapsed into one *node*. Nodes that match in a
band share a *bucket*. Enumerating a bucket's pairs would be quadratic, so edges are found in three
passes, each comparing only nodes that are still in different connected components:

1. Check each node against the nearest of its buckets' minimum-id nodes. This merges most of each
   duplicate group.
2. Check each node outside its bucket's largest component against its nearest neighbour in a subset
   of that bucket.
3. Check each node still outside against all nodes within the sketch distance thresholds, so no edge
   is missed.

The first two passes take linear time. The last two compare sketches in tiles of bounded size and
emit only the pairs that pass the prefilter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.columns import iter_text_slices, with_text_results
from shelfcast.llm.components import merge_components, with_component
from shelfcast.llm.odd_sketches import (
    SIGNATURE_SCHEMA,
    SimilaritySettings,
    shingle_sets,
    compute_signatures,
    sketch_distance,
)
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.sources.scratch import checkpoint, materialize

DEFAULT_SIMILARITY = SimilaritySettings()
TILE_SIDE = 1024

_PREFILTER_COLUMNS = ("n_shingles", "buckets", "sketch", "set_sketch")


def find_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = DEFAULT_SIMILARITY,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every input row.

    Each connected component is identified by its smallest id, and that document is kept. The
    similarity threshold is inclusive. Null texts and texts without words never match. Rows with a
    null id never match either, and are kept with a null component. Duplicate rows get identical
    results. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = _with_node(
        materialize(
            with_text_results(
                texts,
                lambda batch: compute_signatures(batch, settings),
                SIGNATURE_SCHEMA,
            ).drop("text")
        )
    )
    nodes = signatures.filter((col("doc_id") == col("node")) & (col("n_shingles") > 0))
    members = _find_shared_buckets(nodes)
    candidates = materialize_lookup(members.select("node").distinct())
    sketches = checkpoint(
        nodes.select("node", *_PREFILTER_COLUMNS).join(candidates, "node")
    )
    texts = materialize(texts.toDF("node", "text").join(candidates, "node"))

    components = nodes.select("node", col("node").alias("component")).limit(0)
    pairs = _select_nearest_partners(_pairs_with_smallest(members, sketches, settings))
    components = merge_components(
        components, _verify_candidate_pairs(pairs, texts, settings)
    )
    for exhaustive in (False, True):
        labelled_members = with_component(members, materialize_lookup(components))
        tiles = _build_tiles(labelled_members, sketches, tile_side, exhaustive)
        pairs = _pairs_in_tiles(tiles, settings, exhaustive)
        pairs = pairs if exhaustive else _select_nearest_partners(pairs)
        components = merge_components(
            components, _verify_candidate_pairs(pairs, texts, settings)
        )

    return with_component(signatures, materialize_lookup(components)).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row per component found by `find_near_duplicates`, with all columns unchanged.

    Duplicate rows are deduplicated. All rows with a null id are kept.
    """
    grouped_by_id = find_near_duplicates(docs, settings).groupBy("doc_id")
    dedup_status = grouped_by_id.agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_ids = materialize_lookup(
        dedup_status.filter(~col("kept") | (col("n_rows") > 1))
    )
    deduplicated = docs.join(
        duplicate_ids.filter("kept"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return docs.limit(0).unionByName(
        docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)
    )


def _with_node(signatures: DataFrame) -> DataFrame:
    """Add `node`, the smallest document id with the same non-empty shingle set."""
    duplicate_sets = (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
        .filter(col("node") < col("last"))
        .drop("last")
    )
    node = when(col("doc_id").isNotNull(), coalesce("node", "doc_id"))
    return signatures.join(
        materialize_lookup(duplicate_sets), "set_hash", "left"
    ).withColumn("node", node)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per `node` in each multi-node `bucket`, with its `band` and `smallest` node."""
    members = nodes.select("node", posexplode("buckets").alias("band", "bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("smallest"), F.max("node").alias("largest"))
        .filter(col("smallest") < col("largest"))
        .drop("largest")
    )
    return checkpoint(members.join(materialize_lookup(shared_buckets), "bucket"))


def _pairs_with_smallest(
    members: DataFrame, sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    node_sketches = sketches.select("node", "sketch")
    return (
        members.filter(col("node") != col("smallest"))
        .select("node", col("smallest").alias("partner"))
        .distinct()
        .join(node_sketches, "node")
        .join(node_sketches.toDF("partner", "partner_sketch"), "partner")
        .select(
            "node",
            "partner",
            sketch_distance("sketch", "partner_sketch").alias("distance"),
        )
        .filter(col("distance") <= settings.max_distance)
    )


def _select_nearest_partners(pairs: DataFrame) -> DataFrame:
    nearest = F.min(struct("distance", "partner"))
    return pairs.groupBy("node").agg(nearest["partner"].alias("partner"))


def _build_tiles(
    members: DataFrame, sketches: DataFrame, tile_side: int, exhaustive: bool
) -> DataFrame:
    """Partition each bucket's remaining comparisons into tiles of about `tile_side` nodes per side.

    *Probes* are the nodes outside the bucket's largest component, and *targets* are all its nodes.
    Unless `exhaustive` is set, a probe is compared only with the targets in its own tile column.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_targets"),
            F.max(struct("count", "component")).alias("top"),
        )
        .select(
            "bucket",
            col("top.component").alias("largest"),
            ceil((col("n_targets") - col("top.count")) / tile_side).alias("n_rows"),
            ceil(col("n_targets") / tile_side).alias("n_columns"),
        )
        .filter(col("n_rows") > 0)
    )

    def assign_tile(row: Column, column: Column, probing: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(probing).alias("probing")
        )

    tile_row, tile_column = (
        pmod(xxhash64("node"), n) + 1 for n in ("n_rows", "n_columns")
    )
    target_tiles = transform(
        sequence(lit(1), "n_rows"), lambda i: assign_tile(i, tile_column, False)
    )
    probe_tiles = transform(
        sequence(lit(1), "n_columns"), lambda i: assign_tile(tile_row, i, True)
    )
    if not exhaustive:
        target_tiles, probe_tiles = (
            array(assign_tile(tile_column, tile_column, p)) for p in (False, True)
        )
    is_probe = col("component") != col("largest")
    assignments = when(is_probe, concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    member = struct("node", "component", "probing", *_PREFILTER_COLUMNS)
    return (
        members.join(materialize_lookup(unresolved_buckets), "bucket")
        .join(sketches, "node")
        .select("*", inline(assignments))
        .repartition("bucket", "row", "column")
        .groupBy("bucket", "row", "column", "band", "largest")
        .agg(collect_list(member).alias("members"))
    )


def _pairs_in_tiles(
    tiles: DataFrame, settings: SimilaritySettings, exhaustive: bool
) -> DataFrame:
    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch["band"].to_pylist()
            largest_components = batch["largest"].to_pylist()
            for members, *bucket_info in zip(
                batch["members"], bands, largest_components, strict=True
            ):
                tile = _Tile(members.values, settings)
                candidates = (
                    tile.all_pairs(*bucket_info) if exhaustive else tile.closest()
                )
                if pairs := [
                    np.stack(np.broadcast_arrays(*columns)) for columns in candidates
                ]:
                    yield pa.record_batch(
                        [*np.hstack(pairs)], ["node", "partner", "distance"]
                    )

    return tiles.select("members", "band", "largest").mapInArrow(
        compare_sketches, "node bigint, partner bigint, distance bigint"
    )


class _Tile:
    """Compares a tile's probes with its targets, yielding (node, partners, distances) tuples."""

    def __init__(self, members: pa.StructArray, settings: SimilaritySettings) -> None:
        fields = members.flatten()
        self.similarity = settings
        self.nodes, self.components, self.probing, self.sizes = map(
            np.asarray, fields[:4]
        )
        self.buckets, self.sketches, self.set_sketches = (
            np.asarray(list_array.flatten()).view(np.uint64).reshape(len(members), -1)
            for list_array in fields[4:]
        )

    def closest(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for probe, candidates, distances in self._screened():
            nearest = [distances.argmin()]
            yield self.nodes[probe], self.nodes[candidates[nearest]], distances[nearest]

    def all_pairs(
        self, band: int, largest_component: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each candidate pair once: in its first shared band, and from only one probe."""
        for probe, candidates, distances in self._screened():
            shares_earlier_band = (
                self.buckets[candidates, :band] == self.buckets[probe, :band]
            ).any(axis=1)
            owns_pair = (self.components[candidates] == largest_component) | (
                self.nodes[candidates] < self.nodes[probe]
            )
            should_emit = owns_pair & ~shares_earlier_band
            yield self.nodes[probe], self.nodes[candidates[should_emit]], distances[
                should_emit
            ]

    def _screened(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe with the targets in other components that pass both sketch filters.

        Probes with no such targets are skipped.
        """
        targets = np.flatnonzero(~self.probing)
        max_distance = self.similarity.max_distance
        for probe in np.flatnonzero(self.probing):
            candidates = targets[self.components[targets] != self.components[probe]]
            distances = _hamming_distances(self.sketches, probe, candidates)
            candidates = candidates[distances <= max_distance]
            distances = distances[distances <= max_distance]
            if not candidates.size:
                continue
            max_set_distances = self.similarity.max_set_distance(
                self.sizes[probe] + self.sizes[candidates]
            )
            is_close = (
                _hamming_distances(self.set_sketches, probe, candidates)
                <= max_set_distances
            )
            if is_close.any():
                yield probe, candidates[is_close], distances[is_close]


def _hamming_distances(
    sketches: np.ndarray, probe: int, targets: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(sketches[targets] ^ sketches[probe]).sum(
        axis=1, dtype=np.int64
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""

    def are_similar(batch: pa.RecordBatch) -> Iterator[bool]:
        encoded_texts = pa.concat_arrays(
            [batch["text"], batch["partner_text"]]
        ).dictionary_encode()
        shingles = shingle_sets(encoded_texts.dictionary, settings.shingle_words)
        for left, right in encoded_texts.indices.to_numpy().reshape(2, -1).T:
            n_shared = np.intersect1d(
                shingles[left], shingles[right], assume_unique=True
            ).size
            yield 100 * n_shared >= settings.percent * (
                shingles[left].size + shingles[right].size - n_shared
            )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield batch[row_slice].select(["node", "partner"]).filter(
                    [*are_similar(batch[row_slice])]
                )

    pairs = materialize_lookup(pairs.select("node", "partner"))
    partner_texts = texts.toDF("partner", "partner_text").join(
        pairs, "partner", "left_semi"
    )
    text_pairs = texts.join(pairs, "node").join(partner_texts, "partner")
    return text_pairs.mapInArrow(filter_similar_pairs, "node bigint, partner bigint")

"""Stupid Backoff language model scoring, implemented with aggregations and joins.

A word's score is count(context word) / count(context) for the longest context it was observed with,
multiplied by `discount` for each backoff step (Brants et al., "Large Language Models in Machine
Translation", 2007). Text is lowercased and tokenized on whitespace. The steps are:

1. Hash-partition documents into *blocks* and explode each block into its distinct n-grams.
2. Group the n-grams by *shard*, a hash of the n-gram, and aggregate them into the count table.
3. Join the count table to the exploded n-grams, shard by shard.
4. Shuffle the counts back to their blocks and sum the word scores per document.

The number of blocks and shards scales with the corpus while their size stays constant. N-grams are
pre-aggregated per block, so frequent ones do not cause shard skew. Each shuffled row packs all
n-grams for one (block, shard) pair, at about five bytes each. An n-gram is keyed by its shard and a
40-bit fingerprint, so at any corpus size about one in 500,000 shares its count due to a collision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, try_divide, xxhash64

from shelfcast.llm import varints
from shelfcast.llm.columns import iter_text_slices
from shelfcast.llm.words import Words, count_occurrences, mix64, window_hashes

_FINGERPRINT_BITS = 40
_FINGERPRINT_MASK = (1 << _FINGERPRINT_BITS) - 1


@dataclass(frozen=True)
class BackoffSettings:
    """Maximum n-gram order, discount per backoff step, and target bytes of text per block."""

    order: int = 3
    discount: float = 0.4
    block_bytes: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.order < 1 or self.block_bytes < 1 or not 0 < self.discount <= 1:
            raise ValueError(
                "order and block_bytes must be positive, and discount in (0, 1]"
            )


DEFAULT_BACKOFF = BackoffSettings()


@dataclass(frozen=True)
class NgramCounts:
    """An n-gram language model. `table` has one row per shard and can be saved and reloaded."""

    table: DataFrame
    n_shards: int
    settings: BackoffSettings


def count_ngrams(
    corpus: DataFrame, settings: BackoffSettings = DEFAULT_BACKOFF
) -> NgramCounts:
    """Count all n-grams up to `settings.order`. N-grams never cross document boundaries."""
    blocks, n_shards = _assign_blocks(corpus, settings)
    return NgramCounts(
        _sum_counts(_explode_ngrams(blocks, n_shards, settings), 1), n_shards, settings
    )


def score_documents(docs: DataFrame, model: NgramCounts) -> DataFrame:
    """Score documents using n-gram counts from another corpus, such as a trusted reference.

    Returns one row per input row with `doc_id`, `n_words`, `log10_score` (summed over its words),
    `perplexity` and `n_matched`, where element n counts the words whose longest matching n-gram has
    order n. The first words of a text use the available context with no discount. An
    out-of-vocabulary word gets a pseudo-count of 0.5.

    A null or empty text has no words, a score of 0 and null perplexity. Null and duplicate ids are
    passed through, other columns are ignored, and empty input produces empty output.
    """
    blocks, _ = _assign_blocks(docs, model.settings)
    ngrams = _explode_ngrams(blocks, model.n_shards, model.settings)
    return _sum_scores(
        blocks, _join_counts(ngrams, model.table), model, leave_out_own=False
    )


def score_leave_one_out(
    docs: DataFrame, settings: BackoffSettings = DEFAULT_BACKOFF
) -> DataFrame:
    """Score each document using counts from all the others; see `score_documents` for the schema.

    If its own n-grams were counted, a document would never back off and gibberish would score best.
    Duplicate rows count as separate documents.
    """
    blocks, n_shards = _assign_blocks(docs, settings)
    ngrams = _explode_ngrams(blocks, n_shards, settings)
    # Singleton n-grams appear in no other document, so pruning them does not affect the scores.
    model = NgramCounts(_sum_counts(ngrams, 2), n_shards, settings)
    return _sum_scores(
        blocks, _join_counts(ngrams, model.table), model, leave_out_own=True
    )


def _assign_blocks(docs: DataFrame, settings: BackoffSettings) -> tuple[DataFrame, int]:
    """Assign each row to a block by hash, so the assignment is stable across task retries."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block")
    return docs.select(block, col("doc_id").cast("bigint"), "text"), n_blocks


def _explode_ngrams(
    blocks: DataFrame, n_shards: int, settings: BackoffSettings
) -> DataFrame:
    def explode_block(block: pa.Table) -> pa.Table:
        keys, counts = _count_ngram_keys(block, n_shards, settings.order)
        starts = _run_starts(keys >> _FINGERPRINT_BITS)
        shards = keys[starts] >> _FINGERPRINT_BITS
        offsets = np.append(starts, len(keys))
        keys &= _FINGERPRINT_MASK
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shards)),
                "shard": shards.astype(np.int64),
                "ngrams": varints.pack_sorted(keys, offsets),
                "counts": varints.pack(counts, offsets),
            }
        )

    return blocks.groupBy("block").applyInArrow(
        explode_block, "block bigint, shard bigint, ngrams binary, counts binary"
    )


def _sum_counts(ngrams: DataFrame, min_count: int) -> DataFrame:
    def sum_shard(shard: pa.Table) -> pa.Table:
        keys, _ = varints.unpack_sorted(shard["ngrams"].combine_chunks())
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        starts = _run_starts(keys)
        counts, _ = varints.unpack(shard["counts"].combine_chunks())
        totals = np.add.reduceat(counts[sort_indices], starts)
        meets_min_count = totals >= min_count
        offsets = np.unique([0, meets_min_count.sum()])
        return pa.table(
            {
                "shard": shard["shard"][: len(offsets) - 1],
                "ngrams": varints.pack_sorted(keys[starts[meets_min_count]], offsets),
                "counts": varints.pack(totals[meets_min_count], offsets),
            }
        )

    return ngrams.groupBy("shard").applyInArrow(
        sum_shard, "shard bigint, ngrams binary, counts binary"
    )


def _join_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left join the n-grams to the count table.

    Counts are returned in n-gram order, so the n-grams themselves need not be shuffled back.
    """

    def join_shard(query_shard: pa.Table, model_shard: pa.Table) -> pa.Table:
        keys, offsets = varints.unpack_sorted(query_shard["ngrams"].combine_chunks())
        counts = np.zeros(len(keys), np.uint64)
        if len(model_shard):
            model_keys, _ = varints.unpack_sorted(
                model_shard["ngrams"].combine_chunks()
            )
            model_counts, _ = varints.unpack(model_shard["counts"].combine_chunks())
            indices = np.searchsorted(model_keys[:-1], keys)
            counts = np.where(
                model_keys[indices] == keys, model_counts[indices], counts
            )
        packed_counts = varints.pack(counts, offsets)
        return query_shard.select(["block", "shard"]).append_column(
            "counts", packed_counts
        )

    return (
        ngrams.groupBy("shard")
        .cogroup(count_table.groupBy("shard"))
        .applyInArrow(join_shard, "block bigint, shard bigint, counts binary")
    )


def _sum_scores(
    blocks: DataFrame, joined_counts: DataFrame, model: NgramCounts, leave_out_own: bool
) -> DataFrame:
    n_shards = model.n_shards
    settings = model.settings

    def iter_counts_by_length(
        words: Words, block_keys: np.ndarray, model_counts: np.ndarray
    ) -> Iterator:
        doc_salts = mix64(words.owners().astype(np.uint64))
        for is_complete, keys in _ngram_keys(words, n_shards, settings.order):
            sort_indices = np.argsort(keys)
            key_counts = np.empty(len(keys))
            key_counts[sort_indices] = model_counts[
                np.searchsorted(block_keys, keys[sort_indices])
            ]
            if leave_out_own:
                key_counts -= count_occurrences(keys ^ doc_salts[is_complete])
            counts = np.zeros(len(is_complete))
            counts[is_complete] = key_counts
            yield counts

    def score_chunk(
        docs: pa.Table, block_keys: np.ndarray, model_counts: np.ndarray
    ) -> pa.Table:
        words = _tokenize_block(docs)
        counts = iter_counts_by_length(words, block_keys, model_counts)
        scores, match_lengths = _compute_backoff_scores(
            counts, words.places(), settings
        )
        n_matched = [
            words.totals(match_lengths == length)
            for length in range(settings.order + 1)
        ]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.lengths,
                "log10_score": np.bincount(words.owners(), scores, len(docs)).astype(
                    float
                ),
                "n_matched": list(np.stack(n_matched, axis=1)),
            }
        )

    def score_block(block: pa.Table, shard_counts: pa.Table) -> pa.Table:
        block_keys = _count_ngram_keys(block, n_shards, settings.order)[0]
        model_counts, _ = varints.unpack(
            shard_counts.sort_by("shard")["counts"].combine_chunks()
        )
        chunks = (block[row_slice] for row_slice in iter_text_slices(block["text"]))
        return pa.concat_tables(
            score_chunk(docs, block_keys, model_counts) for docs in chunks
        )

    schema = (
        "doc_id bigint, n_words bigint, log10_score double, n_matched array<bigint>"
    )
    return (
        blocks.groupBy("block")
        .cogroup(joined_counts.groupBy("block"))
        .applyInArrow(score_block, schema)
        .withColumn("perplexity", F.pow(10.0, -try_divide("log10_score", "n_words")))
    )


def _compute_backoff_scores(
    counts_by_length: Iterator[np.ndarray],
    positions: np.ndarray,
    settings: BackoffSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log10 score and the length of its longest matching n-gram.

    `counts_by_length` yields the counts of the n-grams ending at each word, starting at length 0.
    """
    context_counts = next(counts_by_length)
    rel_freqs = 0.5 / np.maximum(context_counts, 1)
    match_lengths = np.zeros(len(positions), np.int64)
    for length, counts in enumerate(counts_by_length, 1):
        is_observed = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=rel_freqs, where=is_observed)
        match_lengths[is_observed] = length
        context_counts = np.roll(counts, 1)
    backoff_steps = np.minimum(positions + 1, settings.order) - np.maximum(
        match_lengths, 1
    )
    return (
        np.log10(rel_freqs) + backoff_steps * math.log10(settings.discount),
        match_lengths,
    )


def _tokenize_block(block: pa.Table) -> Words:
    return Words.of(pc.utf8_lower(block["text"].combine_chunks()))


def _ngram_keys(
    words: Words, n_shards: int, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 0 to `order`, yield a mask of the words that end an n-gram, and the keys.

    A key holds the shard in its high bits and the fingerprint in its low bits. The empty n-gram
    ends at every word, so its count is the total number of words in the corpus.
    """
    positions = words.places()
    yield positions >= 0, np.zeros(len(positions), np.uint64)
    for context_length, hashes in enumerate(window_hashes(words.hashes(), order)):
        is_complete = positions >= context_length
        mixed_hashes = mix64(hashes[is_complete])
        shards = (mixed_hashes >> _FINGERPRINT_BITS) * n_shards >> (
            64 - _FINGERPRINT_BITS
        )
        yield is_complete, (shards << _FINGERPRINT_BITS) | (
            mixed_hashes & _FINGERPRINT_MASK
        )


def _count_ngram_keys(
    block: pa.Table, n_shards: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-gram keys and their counts."""
    chunks = (
        _tokenize_block(block[row_slice])
        for row_slice in iter_text_slices(block["text"])
    )
    keys = np.concatenate(
        [
            chunk_keys
            for chunk in chunks
            for _, chunk_keys in _ngram_keys(chunk, n_shards, order)
        ]
    )
    keys.sort()
    starts, n_keys = _run_starts(keys), len(keys)
    keys = keys[starts]
    return keys, np.diff(starts, append=n_keys)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )

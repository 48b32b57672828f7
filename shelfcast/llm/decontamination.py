"""Benchmark contamination detection, including copies with different numbers, names and units.

1. Convert items and documents to templates and hash every token window. A window with too few
   non-slot words would match any list of numbers, so it is hashed by its literal tokens.
2. Join document windows to item windows on the hash. A fixed-size Bloom filter first drops windows
   that cannot match, so only a small fraction of the corpus reaches the join.
3. Group the matches for one occurrence of an item into a *passage*, a one-to-one token alignment.
4. Report a passage as a leak if it is long enough and its slots are consistent: each item value
   always maps to the same replacement, and distinct values map to distinct replacements.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.columns import (
    document_key,
    iter_text_slices,
    unique_column_name,
    with_document_result,
)
from shelfcast.llm.templates import LITERAL, NAMES_AS_SLOTS, NAMES_AS_WORDS, Templates
from shelfcast.operators.lookups import materialize_lookup

_FILTER_BITS = 26
_TEMPLATES = (NAMES_AS_SLOTS, NAMES_AS_WORDS)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    Windows have `window` tokens; a shorter item is a single window. Windows with at least
    `min_words` non-slot words match any slot values, while the rest must match literally. A passage
    must match `min_tokens` item tokens or reach `min_coverage`. `min_consistency` is the minimum
    slot consistency, and `max_drift` is the maximum number of tokens inserted or deleted at any one
    position in a passage.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8
    max_drift: int = 6


DEFAULT_LEAK_RULES = LeakRules()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_LEAK_RULES
) -> DataFrame:
    """Match texts against `benchmark` (`item_id`, `text`) and add `leaks` and `contaminated`.

    Each leak describes an item's longest passage in the text: `item_id`, `n_matched` tokens, item
    `coverage`, slot `consistency`, and `n_changed`, the number of replaced values. Ties on length
    go to the more consistent passage, then to the one with more replaced values.

    Coverage is the fraction of item tokens matched. A copy with different values can only match
    tokens covered by a template's windows, so the matched fraction of those is used if higher.

    Null and empty texts never match, nor do items with fewer than `min_words` tokens. Duplicate
    documents each get their leaks, items are deduplicated, and null ids are preserved. Existing
    columns with the output names are overwritten. Either input may be empty.
    """
    leaks_df = _with_leaks(docs, benchmark, rules, "leaks")
    return leaks_df.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_LEAK_RULES
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks, with all columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, benchmark, rules, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, output_col: str
) -> DataFrame:
    passages = _compute_passage_metrics(
        _find_matching_windows(docs, benchmark, rules), rules.max_drift
    )
    meets_min_length = (F.col("n_matched") >= rules.min_tokens) | (
        F.col("coverage") >= rules.min_coverage
    )
    leak = struct("item.item_id", "n_matched", "coverage", "consistency", "n_changed")
    leaks_df = (
        passages.filter(
            meets_min_length & (F.col("consistency") >= rules.min_consistency)
        )
        .groupBy("document", "item")
        .agg(F.max(leak).alias("leak"))
        .groupBy("document")
        .agg(sort_array(collect_list("leak")).alias(output_col))
    )
    return with_document_result(docs, leaks_df, output_col)


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    items = benchmark.select(item_key.alias("owner"), "text").distinct()
    by_template = Window.partitionBy("owner", "form")
    stride = F.col("start") - lag("start").over(by_template.orderBy("start"))
    item_windows = materialize_lookup(
        _extract_windows(
            items, range(rules.min_words, rules.window + 1), rules.min_words
        )
        .filter(size("tokens") == least("n_tokens", lit(rules.window)))
        .withColumn("reach", least(stride, size("tokens")))
        .withColumn("reach", F.sum("reach").over(by_template))
        .toDF(
            "item",
            "n_item_tokens",
            "item_start",
            "hash",
            "item_tokens",
            "is_slot",
            "form",
            "reach",
        )
    )
    widths = item_windows.agg(collect_set(size("item_tokens"))).first()[0]
    texts = docs.select(document_key().alias("owner"), "text")
    return (
        _extract_windows(
            texts, widths, rules.min_words, _build_bloom_filter(item_windows)
        )
        .select(F.col("owner").alias("document"), "start", "hash", "tokens")
        .join(item_windows, "hash")
    )


def _build_bloom_filter(windows: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a membership test for the window hashes, backed by a fixed 8 MB Bloom filter."""
    bit_index = shiftrightunsigned("hash", 64 - _FILTER_BITS)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    word_masks = windows.groupBy(shiftright(bit_index, 6)).agg(bit_or(mask)).toArrow()
    bitset = np.zeros(2**_FILTER_BITS // 64, np.uint64)
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes >> (64 - _FILTER_BITS)
        return (bitset[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63)) & 1

    return might_contain


def _extract_windows(
    texts: DataFrame,
    widths: Collection[int],
    min_words: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] = np.ones_like,
) -> DataFrame:
    """Explode (`owner`, `text`) rows into one row per token window that passes `hash_filter`."""

    def explode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        templates = Templates.of(batch["text"])
        tokens = templates.tokens
        values = templates.values.view(np.int64)
        for form, width, hashes, is_slot in templates.windows(widths):
            ends = np.flatnonzero(hash_filter(hashes))
            text_ids = np.searchsorted(tokens.offsets, ends, side="right") - 1
            starts = ends - tokens.offsets[text_ids] - (width - 1)
            positions = np.maximum(ends[:, None] + np.arange(1 - width, 1), 0)
            needs_literal_match = (~is_slot[positions]).sum(axis=1) < min_words
            is_valid = (starts >= 0) & (needs_literal_match == (form == LITERAL))
            text_ids = text_ids[is_valid]
            positions = positions[is_valid].ravel()
            offsets = np.arange(len(text_ids) + 1) * width
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(text_ids),
                    "n_tokens": tokens.lengths[text_ids],
                    "start": starts[is_valid],
                    "hash": hashes[ends[is_valid]].view(np.int64),
                    "tokens": pa.ListArray.from_arrays(
                        offsets, values[tokens.ids[positions]]
                    ),
                    "is_slot": pa.ListArray.from_arrays(offsets, is_slot[positions]),
                    "form": np.full(len(text_ids), form),
                }
            )

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                yield from explode_batch(batch[text_slice])

    return texts.mapInArrow(
        explode_partition,
        f"owner {texts.schema['owner'].dataType.simpleString()}, n_tokens bigint, start bigint,"
        " hash bigint, tokens array<bigint>, is_slot array<boolean>, form bigint",
    )


def _align_tokens(matches: DataFrame, max_drift: int) -> DataFrame:
    """Pair item (`old`) and document (`new`) tokens, one row per passage and matched `place`.

    Matches from one occurrence of an item have roughly the same shift relative to the item.
    Repeated clauses also match each other at nearby shifts, so rows are deduplicated by document
    position, then by item position. The shift with the most matched tokens is kept, with ties
    broken by the most unchanged tokens.
    """

    def window_by(*columns: Column | str) -> WindowSpec:
        return Window.partitionBy("document", "item", *columns)

    def max_reach(form: int) -> Column:
        return F.max(when(F.col("form") == form, F.col("reach")))

    shift = F.col("shift")
    by_shift = window_by().orderBy(shift)
    is_passage_start = coalesce(
        shift - lag(shift).over(by_shift) > max_drift, lit(True)
    )
    unchanged = F.col("old") == F.col("new")
    support = struct(
        count("*").over(window_by(shift)), count_if(unchanged).over(window_by(shift))
    )
    tokens = (
        matches.withColumn("shift", F.col("start") - F.col("item_start"))
        .withColumn("opens_passage", is_passage_start)
        .withColumn("passage", count_if("opens_passage").over(by_shift))
        .select("*", posexplode(arrays_zip("item_tokens", "tokens", "is_slot")))
        .withColumn("place", F.col("item_start") + F.col("pos"))
        .groupBy("document", "item", "n_item_tokens", "passage", "shift", "place")
        .agg(
            F.min("col.item_tokens").alias("old"),
            F.min("col.tokens").alias("new"),
            bool_or("col.is_slot").alias("is_slot"),
            array(*map(max_reach, _TEMPLATES)).alias("reaches"),
        )
        .withColumn("support", support)
    )
    for position in (F.col("place") + shift, F.col("place")):
        rank = row_number().over(
            window_by("passage", position).orderBy(desc("support"), shift)
        )
        tokens = tokens.withColumn("rank", rank).filter(F.col("rank") == 1)
    return tokens


def _compute_passage_metrics(matches: DataFrame, max_drift: int) -> DataFrame:
    reach_cols = [F.col("reaches")[i] for i in range(len(_TEMPLATES))]
    tokens = _align_tokens(matches, max_drift)
    passages = tokens.groupBy("document", "item", "passage", "n_item_tokens").agg(
        count("*").cast("int").alias("n_matched"),
        greatest(*[count(col) / F.max(col) for col in reach_cols]).alias(
            "share_of_reach"
        ),
        collect_set(when(F.col("is_slot"), struct("old", "new"))).alias("replacements"),
    )
    return passages.withColumns(
        {
            "coverage": greatest(
                F.col("n_matched") / F.col("n_item_tokens"), "share_of_reach"
            ),
            "consistency": _replacement_consistency(F.col("replacements")),
            "n_changed": size(
                F.filter("replacements", lambda pair: pair.old != pair.new)
            ),
        }
    )


def _replacement_consistency(replacements: Column) -> Column:
    """Score distinct replacements: 1 for a one-to-one mapping, lower with each conflict."""
    n_old, n_new = (
        size(array_distinct(replacements[field])) for field in ("old", "new")
    )
    return coalesce(try_divide(least(n_old, n_new), size(replacements)), lit(1.0))

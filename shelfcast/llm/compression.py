"""Text quality filtering by compression ratio.

The ratio is the zstandard-compressed size divided by the original size. Repetitive text has a low
ratio, encoded or random text a high one, and prose falls in a band between them. Longer prose
compresses better, so the thresholds depend on length. Fixed-size chunks are also checked, because
a text that is half filler and half noise can have the same overall ratio as prose.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, percentile_approx, when

from shelfcast.llm.columns import with_text_results
from shelfcast.llm.text_statistics import (
    STATISTICS_SCHEMA,
    fails_basic_rule,
    text_statistics,
)

_METRICS_SCHEMA = (
    "n_bytes bigint, ratio double, lowest_ratio double, highest_ratio double, n_chunks bigint,"
    " n_repetitive_chunks bigint, n_incompressible_chunks bigint"
)


class Band(NamedTuple):
    """The accepted compression ratio range for a text of `n_bytes` bytes."""

    n_bytes: int
    lowest: float
    highest: float


# Thresholds for prose in alphabetic scripts at level 3. Base64 of random bytes stays above 0.75.
PROSE_BANDS = (
    Band(32, 0.75, 1.50),
    Band(128, 0.50, 1.10),
    Band(256, 0.40, 0.92),
    Band(512, 0.33, 0.79),
    Band(1024, 0.27, 0.72),
    Band(4096, 0.21, 0.66),
    Band(16384, 0.17, 0.62),
    Band(65536, 0.15, 0.60),
)


@dataclass(frozen=True)
class CompressionRules:
    """Ratio bands sorted by length, and the maximum fraction of out-of-band chunks per text.

    Thresholds between two bands are interpolated on log length. Lengths outside the covered range
    use the first or last band.
    """

    bands: Sequence[Band] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def __post_init__(self) -> None:
        lengths = [band.n_bytes for band in self.bands]
        if (
            not lengths
            or lengths != sorted(set(lengths))
            or min(*lengths, self.chunk_bytes) < 1
        ):
            raise ValueError(
                "bands must be given by rising length, and lengths must be positive"
            )

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        lengths, lower, upper = zip(*self.bands, strict=True)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_bytes, log_lengths, lower), np.interp(
            log_bytes, log_lengths, upper
        )


PROSE_RULES = CompressionRules()


def assess_quality(docs: DataFrame, rules: CompressionRules = PROSE_RULES) -> DataFrame:
    """Add text statistics, compression metrics and quality flags without a shuffle.

    `band_fault` is "repetitive" or "incompressible" for an out-of-band text, "odd_chunks" when too
    many of its chunks are out of band, and null otherwise. `kept` is true when there is no fault
    and `base_failed` is false.

    Rows are evaluated independently, so duplicates and null ids are preserved. Thresholds are
    inclusive. A null or empty text has zero counts, a null ratio and no fault, and fails the basic
    rule. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    metrics_df = with_text_results(
        docs,
        lambda texts: text_statistics(texts)
        | _compute_compression_metrics(texts, rules),
        f"{STATISTICS_SCHEMA}, {_METRICS_SCHEMA}",
    )
    n_outlier_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    band_fault = (
        when(col("ratio") < col("lowest_ratio"), "repetitive")
        .when(col("ratio") > col("highest_ratio"), "incompressible")
        .when(
            n_outlier_chunks > rules.max_odd_chunk_share * col("n_chunks"), "odd_chunks"
        )
    )
    failed = fails_basic_rule()
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "band_fault": band_fault,
            "kept": ~failed & band_fault.isNull(),
        }
    )


def calibrate_bands(
    reference_docs: DataFrame,
    rules: CompressionRules = PROSE_RULES,
    tail: float = 0.005,
    margin: float = 0.05,
    min_documents: int = 20,
) -> CompressionRules:
    """Return rules with bands fitted to known-good documents, e.g. in another writing system.

    Documents are bucketed by length, rounded to a power of two. A bucket needs `min_documents` to
    get a band, as fewer would not show the spread of ratios. Each band spans the `tail` to
    `1 - tail` quantiles, widened by the relative `margin`. Quantiles come from a mergeable sketch
    of all documents. Outside the fitted lengths, the nearest band is widened in proportion to the
    original thresholds. If no bucket has enough documents, `rules` is returned unchanged.
    """
    metrics_df = with_text_results(
        reference_docs.select("text"),
        lambda t: _compute_compression_metrics(t, rules),
        _METRICS_SCHEMA,
    )
    accuracy = math.ceil(100 / tail)
    bucket_stats = (
        metrics_df.filter(col("n_bytes") > 0)
        .groupBy(F.round(log2("n_bytes")).cast("int"))
        .agg(percentile_approx("ratio", [tail, 1 - tail], accuracy), count("*"))
        .collect()
    )
    bands = [
        Band(2**exponent, lower * (1 - margin), upper * (1 + margin))
        for exponent, (lower, upper), n_documents in sorted(bucket_stats)
        if n_documents >= min_documents
    ]
    if not bands:
        return rules

    def extrapolate(nearest: Band, base: Band) -> Band:
        lower, upper = map(float, rules.limits(nearest.n_bytes))
        lower_scale = min(base.lowest / lower, 1) if lower else 1
        upper_scale = max(base.highest / upper, 1)
        return Band(
            base.n_bytes, nearest.lowest * lower_scale, nearest.highest * upper_scale
        )

    shorter = [
        extrapolate(bands[0], band)
        for band in rules.bands
        if band.n_bytes < bands[0].n_bytes
    ]
    longer = [
        extrapolate(bands[-1], band)
        for band in rules.bands
        if band.n_bytes > bands[-1].n_bytes
    ]
    return replace(rules, bands=[*shorter, *bands, *longer])


def _compute_compression_metrics(
    texts: pa.Array, rules: CompressionRules
) -> dict[str, np.ndarray | pa.Array]:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    contents = texts.cast(pa.large_binary()).to_pylist()
    n_bytes = np.array([len(content) for content in contents])
    compressed_sizes = np.array([len(compress(content)) for content in contents])

    chunk_size = rules.chunk_bytes
    chunks = [
        (text_id, len(compress(content[start : start + chunk_size])))
        for text_id, content in enumerate(contents)
        for start in _chunk_starts(len(content), chunk_size)
    ]
    text_ids, compressed_chunk_sizes = np.array(chunks, np.int64).reshape(-1, 2).T
    lower, upper = rules.limits(n_bytes)
    chunk_lower, chunk_upper = rules.limits(chunk_size)

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(contents))

    return {
        "n_bytes": n_bytes,
        "ratio": pa.array(compressed_sizes / np.maximum(n_bytes, 1), mask=n_bytes == 0),
        "lowest_ratio": lower,
        "highest_ratio": upper,
        "n_chunks": count_per_text(text_ids),
        "n_repetitive_chunks": count_per_text(
            text_ids[compressed_chunk_sizes / chunk_size < chunk_lower]
        ),
        "n_incompressible_chunks": count_per_text(
            text_ids[compressed_chunk_sizes / chunk_size > chunk_upper]
        ),
    }


def _chunk_starts(n_bytes: int, size: int) -> list[int]:
    """Return start offsets of fixed-size chunks. The last chunk may overlap the previous one."""
    return [*range(0, n_bytes - size, size), n_bytes - size] if n_bytes >= size else []

"""Shingle sets, MinHash signatures and odd sketches for near-duplicate detection.

An odd sketch flips one bit for each MinHash sample of a set. Samples shared by two sets flip the
same bits, so the XOR of their sketches reflects only the samples that differ. Its population count
(the Hamming distance) estimates high similarities nearly as well as the full samples, in an eighth
of the space (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", 2014).

MinHash has a sampling error of about 0.02 regardless of text length, which causes many false
positives in clusters of similar texts. A second sketch therefore flips one bit per shingle. It is
much more precise up to a few thousand words, but saturates on much longer texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, lit, zip_with

from shelfcast.llm.words import Words, mix64, window_hashes

SIGNATURE_SCHEMA = (
    "n_shingles bigint, set_hash binary, buckets array<bigint>, sketch array<bigint>,"
    " set_sketch array<bigint>"
)

_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and signature sizes for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. With the default LSH bands and sketch size, the false negative
    rate is about 1 in 100,000 for a pair exactly at the threshold, and 1 in 20 million at 80%.
    A lower threshold requires more bands.
    """

    shingle_words: int = 5
    percent: int = 75
    samples: int = 512
    bands: int = 32
    samples_per_band: int = 4
    sketch_bits: int = 2048

    def __post_init__(self) -> None:
        if self.bands * self.samples_per_band > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit in the samples, and the sketch in 64-bit words"
            )

    def expected_distance(self, similarity: float) -> float:
        return self._distance(2 * self.samples * (1 - similarity), deviations=0)

    @property
    def max_distance(self) -> float:
        """Upper confidence bound on the MinHash sketch distance of a pair at the threshold."""
        similarity = self.percent / 100
        n_differing = 2 * self.samples * (1 - similarity)
        return float(self._distance(n_differing, variance=2 * n_differing * similarity))

    def max_set_distance(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return the set sketch equivalent of `max_distance`, given a pair's total shingles."""
        n_differing = n_shingles * (100 - self.percent) // (100 + self.percent)
        return np.minimum(n_differing, np.ceil(self._distance(n_differing)))

    def _distance(
        self,
        n_differing: np.ndarray | float,
        variance: float = 0.0,
        deviations: float = 4.5,
    ) -> np.ndarray:
        """Return the mean distance for `n_differing` elements, plus `deviations` std devs."""
        load = 4 * n_differing / self.sketch_bits
        mean = self.sketch_bits / 2 * (1 - np.exp(-load / 2))
        collision_variance = self.sketch_bits / 4 * (1 - (1 + load) * np.exp(-load))
        return mean + deviations * np.sqrt(
            collision_variance + variance * np.exp(-load)
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Only ASCII is lowercased.

    A text shorter than `shingle_words` becomes a single shingle. A text without words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    last_indices, shingles = words.offsets[1:] - 1, np.zeros(len(words.ids), np.uint64)
    for width, hashes in enumerate(window_hashes(words.hashes(), shingle_words), 1):
        short_text_ends = last_indices[words.lengths == width]
        shingles[short_text_ends] = hashes[short_text_ends]
    shingles = mix64(np.where(words.places() >= shingle_words - 1, hashes, shingles))
    starts = words.offsets[:-1] + np.clip(words.lengths, 1, shingle_words) - 1
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts, words.offsets[1:])
    ]


def compute_signatures(
    texts: pa.Array, settings: SimilaritySettings
) -> dict[str, list]:
    """Compute the `SIGNATURE_SCHEMA` columns. `buckets` holds one hash per LSH band."""
    sets = shingle_sets(texts, settings.shingle_words)
    sample_ids = np.arange(1, settings.samples + 1, dtype=np.uint64)
    permutations = mix64(sample_ids).astype(np.uint32) | 1
    minhashes = np.stack(
        [_compute_minhashes(shingles, permutations) for shingles in sets]
    )
    samples = mix64(minhashes | (sample_ids << 32))

    banded = samples[:, : settings.bands * settings.samples_per_band]
    buckets = banded.reshape(len(sets), settings.bands, -1).sum(axis=2)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": list(buckets.view(np.int64)),
        "sketch": [_build_odd_sketch(row, settings.sketch_bits) for row in samples],
        "set_sketch": [
            _build_odd_sketch(shingles, settings.sketch_bits) for shingles in sets
        ],
    }


def sketch_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two sketches."""
    bit_counts = zip_with(left, right, lambda a, b: bit_count(a.bitwiseXOR(b)))
    return aggregate(bit_counts, lit(0), lambda acc, count: acc + count)


def _build_odd_sketch(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    flip_counts = np.bincount((hashes % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _compute_minhashes(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation.

    The hashes are already random, so multiplying by an odd number serves as a permutation.
    """
    odd_hashes = shingles.astype(np.uint32) | 1
    minhashes = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
        permuted = odd_hashes[start : start + _SHINGLES_PER_STEP, None] * permutations
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes

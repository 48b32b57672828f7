"""Tokenize batches of text into NumPy arrays, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """The words of a batch, flattened and dictionary-encoded.

    Text i consists of `ids[offsets[i]:offsets[i + 1]]`. Each id is an index into the batch's
    `vocabulary`, so string operations run once per distinct word.
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @staticmethod
    def of(texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(tokens))
        blanks = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
        return Words(
            np.delete(ids, blanks),
            offsets - np.searchsorted(blanks, offsets),
            encoded.dictionary,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.ids)) - np.repeat(self.offsets[:-1], self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def respelled(self, replacements: pa.Array) -> Words:
        """Replace each vocabulary entry with the zero or more words of its replacement string."""
        parts = Words.of(replacements)
        counts = parts.lengths[self.ids]
        starts = lengths_to_offsets(counts)
        indices = np.arange(starts[-1]) + np.repeat(
            parts.offsets[self.ids] - starts[:-1], counts
        )
        return Words(parts.ids[indices], starts[self.offsets], parts.vocabulary)


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, max_width: int) -> Iterator[np.ndarray]:
    """Yield the rolling hash of the n-gram ending at each word, for n from 1 to `max_width`.

    N-grams can cross text boundaries; callers filter those out using `Words.places`.
    """
    ngram_hashes = hashes
    yield ngram_hashes
    for _ in range(max_width - 1):
        prev_hashes = ngram_hashes
        ngram_hashes = hashes.copy()
        ngram_hashes[1:] += prev_hashes[:-1] * _GOLDEN_GAMMA
        yield ngram_hashes


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return, for each element of `keys`, the number of times it occurs in the array."""
    codes, _ = pd.factorize(keys)
    return np.bincount(codes)[codes]

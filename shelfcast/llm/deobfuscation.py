"""Deobfuscation of leetspeak, letter spacing and repetition with a noisy-channel model.

The observed text is modeled as a corrupted version of the intended text. Each run of identical
characters has a few candidate decodings, each with a channel cost, which together form a lattice.
The Viterbi algorithm finds the path that minimizes the channel cost plus the cost under a character
language model trained on the corpus. All costs are negative natural log probabilities.
"""

import string
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import iter_text_slices, with_text_results
from shelfcast.llm.words import Words, get_bytes_and_offsets, lengths_to_offsets

# Candidate letters for each leetspeak character.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Language model alphabet: a word boundary, a to z, and one symbol for all other letters.
_ALPHABET = " " + string.ascii_lowercase + "?"
_EDGE = 0
_OTHER_LETTER = len(_ALPHABET) - 1
_N_SYMBOLS = len(_ALPHABET)
_NGRAM_ORDER = 4
_N_CONTEXTS = _N_SYMBOLS ** (_NGRAM_ORDER - 1)

_PUNCTUATION = ".,;:?\"')"
_SEPARATORS = ".-_*/~'\u00ad\u200b"
_OPENING_PUNCTUATION = "\"'(["
_MIN_SPACED_LETTERS = 3
_SPELLING_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class NoisyChannel:
    """Channel costs per edit type. Double letters are usually correct; longer runs rarely are.

    Spaces are only ambiguous between single letters, where most are insertions.
    """

    substitutes: Mapping[str, str] = field(default_factory=lambda: LEETSPEAK)
    substitution: float = 2.0
    doubling: float = 6.0
    stretching: float = 1.0
    inserted_space: float = 0.2
    space_between_words: float = 4.0
    inserted_separator: float = 3.0
    inserted_sign: float = 8.0
    sign_between_words: float = 7.0
    sign_beside_word: float = 8.0


class LatticeArc(NamedTuple):
    """A candidate decoding of a character run, with its model symbols and channel cost."""

    text: str
    symbols: tuple[int, ...]
    cost: float


class Deobfuscator:
    """A character language model and noisy channel. The alphabet fixes its size at 2.5 MB."""

    def __init__(self, counts: np.ndarray, channel: NoisyChannel) -> None:
        self._costs = array("f", _smoothed_costs(counts).astype(np.float32).tobytes())
        self._channel = channel
        self._decoded: dict[str, str] = {}
        self._readings: dict[tuple[str, bool, bool], list[LatticeArc]] = {}

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `restored`: the deobfuscated text, lowercased and with whitespace normalized."""
        return with_text_results(
            docs, lambda texts: {"restored": self.restore(texts)}, "restored string"
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate a batch of texts. Words with a single lattice path skip decoding."""
        words = Words.of(pc.utf8_lower(texts))
        trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
        ambiguous = pc.or_(
            pc.invert(pc.utf8_is_alpha(trimmed)),
            pc.match_substring_regex(trimmed, _letter_run_pattern(2)),
        )
        decoded = [
            self.decode(word) for word in words.vocabulary.filter(ambiguous).to_pylist()
        ]
        spellings = pc.replace_with_mask(
            words.vocabulary, ambiguous, pa.array(decoded, texts.type)
        )

        ids = words.ids.copy()
        keep_mask = np.ones(len(words.ids), bool)
        merged_runs = []
        for start, end in _find_spaced_runs(words):
            ids[start], keep_mask[start + 1 : end] = (
                len(spellings) + len(merged_runs),
                False,
            )
            letters = words.vocabulary.take(words.ids[start:end]).to_pylist()
            merged_runs.append(self.decode(" ".join(letters)))
        restored = pa.concat_arrays(
            [spellings, pa.array(merged_runs, texts.type)]
        ).take(ids[keep_mask])
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(keep_mask)[words.offsets], restored
        )
        return pc.binary_join(word_lists, pa.scalar(" ", texts.type))

    def decode(self, observed: str) -> str:
        """Return the best decoding of a lowercase word or spaced letters. Numbers are unchanged."""
        if observed not in self._decoded:
            if len(self._decoded) >= _SPELLING_CACHE_SIZE:
                self._decoded.clear()
                self._readings.clear()
            has_letter = any(map(str.isalpha, observed))
            self._decoded[observed] = (
                self._cheapest_path(observed) if has_letter else observed
            )
        return self._decoded[observed]

    def _cheapest_path(self, observed: str) -> str:
        """Run Viterbi search. States are n-gram contexts; paths are linked lists of decodings."""
        lm_costs = self._costs
        states = {_EDGE: (0.0, None)}
        for arcs in self._lattice(observed):
            next_states = {}
            for prev_context, (path_cost, path) in states.items():
                for text, symbols, cost in arcs:
                    context, cost = prev_context, cost + path_cost
                    for symbol in symbols:
                        ngram = context * _N_SYMBOLS + symbol
                        cost += lm_costs[ngram]
                        context = ngram % _N_CONTEXTS if symbol else _EDGE
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, (path, text))
            states = next_states
        segments, (_, path) = [], states[_EDGE]
        while path:
            path, text = path
            segments.append(text)
        return "".join(reversed(segments))

    def _lattice(self, observed: str) -> Iterator[list[LatticeArc]]:
        runs = ["".join(run) for _, run in groupby(observed)]
        for i, run in enumerate(runs):
            key = (run, i == 0, i == len(runs) - 1)
            if key not in self._readings:
                self._readings[key] = [
                    LatticeArc(text, tuple(map(_symbol_index, text)), cost)
                    for text, cost in _candidate_decodings(*key, self._channel)
                ]
            yield self._readings[key]
        yield [LatticeArc("", (_EDGE,), 0.0)]


def fit_deobfuscator(
    docs: DataFrame, channel: NoisyChannel | None = None
) -> Deobfuscator:
    """Fit a character 4-gram model on the unobfuscated words in the corpus.

    Counts are pre-aggregated per partition, and at most 28 ** 4 totals are collected to the driver.
    An empty corpus gives a uniform distribution over characters.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                counts += _count_char_ngrams(batch["text"][text_slice])
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "n": counts[ngrams].astype(np.int64)})

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "gram bigint, n bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return Deobfuscator(counts, channel or NoisyChannel())


def _candidate_decodings(
    run: str, is_first: bool, is_last: bool, channel: NoisyChannel
) -> Iterator[tuple[str, float]]:
    """Yield (decoding, cost) pairs for a run of one character, starting with the literal one."""
    char = run[0]
    length_costs = {
        1: [(1, 0.0)],
        2: [(2, 0.0), (1, channel.doubling)],
    }.get(len(run), [(2, channel.stretching), (1, channel.stretching)])
    if char.isalpha():
        yield run, 0.0
        if char.isascii() or len(run) > 2:
            yield from ((char * n, cost) for n, cost in length_costs if n < len(run))
    elif char == " ":
        yield run, channel.space_between_words
        yield "", channel.inserted_space
    else:
        if is_first or is_last:
            is_punctuation = (
                not char.isdigit() if is_last else char in _OPENING_PUNCTUATION
            )
            yield run, 0.0 if is_punctuation else channel.sign_beside_word
        else:
            yield run, channel.sign_between_words
            yield "", (
                channel.inserted_separator
                if char in _SEPARATORS
                else channel.inserted_sign
            )
        for letter in channel.substitutes.get(char, ""):
            yield from (
                (letter * n, channel.substitution + cost) for n, cost in length_costs
            )


def _symbol_index(char: str) -> int:
    if "a" <= char <= "z":
        return _ALPHABET.index(char)
    return _OTHER_LETTER if char.isalpha() else _EDGE


def _letter_run_pattern(length: int) -> str:
    return "|".join(letter * length for letter in string.ascii_lowercase)


def _find_spaced_runs(words: Words) -> Iterator[tuple[int, int]]:
    """Return (start, end) for each run of single-character tokens long enough to form a word."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    trimmed_lengths = pc.utf8_length(
        pc.utf8_trim(words.vocabulary, string.punctuation)
    ).to_numpy()
    is_single_char = ((lengths == 1) | (trimmed_lengths == 1))[words.ids]
    continues_run = np.zeros(len(is_single_char) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[words.offsets] = False
    starts = np.flatnonzero(~continues_run[:-1] & continues_run[1:])
    ends = np.flatnonzero(continues_run[:-1] & ~continues_run[1:]) + 1
    meets_min_length = ends - starts >= _MIN_SPACED_LETTERS
    return zip(
        starts[meets_min_length].tolist(), ends[meets_min_length].tolist(), strict=True
    )


def _count_char_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character n-grams, excluding obfuscated words so the model does not learn them."""
    words = Words.of(pc.utf8_lower(texts))
    keep_mask = np.ones(len(words.ids), bool)
    for start, end in _find_spaced_runs(words):
        keep_mask[start:end] = False
    trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    is_clean = pc.and_not(
        pc.utf8_is_alpha(trimmed),
        pc.match_substring_regex(trimmed, _letter_run_pattern(3)),
    )
    weights = np.bincount(words.ids[keep_mask], minlength=len(trimmed))[
        np.asarray(is_clean)
    ]

    normalized = pc.replace_substring_regex(
        trimmed.filter(is_clean), "[^a-z]", _ALPHABET[_OTHER_LETTER]
    )
    padded = pc.binary_join_element_wise(
        " " * (_NGRAM_ORDER - 1), normalized.cast(pa.string()), " ", ""
    )
    char_bytes, offsets = get_bytes_and_offsets(padded)
    byte_to_symbol = np.zeros(256, np.int64)
    byte_to_symbol[list(_ALPHABET.encode())] = range(_N_SYMBOLS)
    symbols = byte_to_symbol[char_bytes]
    ngrams = sum(np.roll(symbols, lag) * _N_SYMBOLS**lag for lag in range(_NGRAM_ORDER))
    in_word = ngrams % _N_SYMBOLS**2 > 0
    weights = np.repeat(weights, np.diff(offsets))
    return np.bincount(ngrams[in_word], weights[in_word], _N_SYMBOLS**_NGRAM_ORDER)


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute the cost of each symbol given each context, using Witten-Bell interpolation."""
    counts = counts.reshape((_N_SYMBOLS,) * _NGRAM_ORDER)
    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for backoff in reversed(range(_NGRAM_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff)))
        n_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_distinct * probs) / (
            ngram_counts.sum(-1, keepdims=True) + n_distinct
        )
    costs = -np.log(probs).ravel()
    # Consecutive non-letters count as a single word boundary.
    costs[_EDGE] = 0.0
    return costs

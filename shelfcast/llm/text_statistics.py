"""Exact word, symbol and repetition counts, and the basic quality filter that uses them."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfcast.llm.words import Words, get_bytes_and_offsets, lengths_to_offsets

STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITE_SPACE = " \t\n\v\f\r"
_REPEAT_WINDOW = 3


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS_SCHEMA` columns.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words covered by trigrams repeated within the text.
    """
    words = Words.of(texts)
    vocab_bytes, offsets = get_bytes_and_offsets(words.vocabulary)
    symbol_counts = np.diff(
        lengths_to_offsets(np.isin(vocab_bytes, list(SYMBOLS)))[offsets]
    )
    return {
        "n_words": words.lengths,
        "word_chars": words.totals(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": words.totals(symbol_counts[words.ids]),
        "n_dup_lines": np.fromiter(
            map(_count_repeated_lines, texts.to_pylist()), np.int64
        ),
        "n_repeat_words": words.totals(_in_repeated_window(words)),
    }


def fails_basic_rule() -> Column:
    """Return whether a text has too few words or too high a fraction of repeated words."""
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _count_repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    ends = np.flatnonzero(words.places() >= _REPEAT_WINDOW - 1)
    window_ids = words.owners()[ends]
    # Factorize the windows one word at a time to get exact ids with no risk of hash collisions.
    for lag in range(_REPEAT_WINDOW):
        window_ids, _ = pd.factorize(
            window_ids * len(words.vocabulary) + words.ids[ends - lag]
        )
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        ends = ends[is_repeated]
        window_ids = window_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    for lag in range(_REPEAT_WINDOW):
        is_covered[ends - lag] = True
    return is_covered

"""Tests that the array helpers match their pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import varints
from shelfcast.llm.columns import SLICE_BYTES, iter_text_slices
from shelfcast.llm.words import Words, lengths_to_offsets, window_hashes

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = words.vocabulary.take(words.ids).to_pylist()
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@hypothesis_settings
@given(st.lists(st.none() | st.text(" \t\n\v\f\r\xa0\x1cabé"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert (
        to_word_lists(Words.of(pa.array(["skipped", *texts], pa.string())[1:]))
        == expected
    )


def test_word_can_be_replaced_with_zero_or_more_words():
    words = Words.of(pa.array(["a b a", "b", "c"]))
    assert to_word_lists(words.respelled(pa.array(["x y", "", "z"]))) == [
        ["x", "y", "x", "y"],
        [],
        ["z"],
    ]


def test_window_hash_depends_on_words_and_order():
    *_, hashes = window_hashes(Words.of(pa.array(["a b c a b a"])).hashes(), 2)
    assert hashes[1] == hashes[4] and len(set(hashes[1:])) == 4


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_varint_round_trip(runs):
    values = np.array([value for run in runs for value in run], np.uint64)
    offsets = lengths_to_offsets([len(run) for run in runs])
    codecs = [
        (varints.pack, varints.unpack),
        (varints.pack_sorted, varints.unpack_sorted),
    ]
    for pack, unpack in codecs:
        actual_values, actual_offsets = unpack(pack(values, offsets))
        assert (actual_values.tolist(), actual_offsets.tolist()) == (
            values.tolist(),
            offsets.tolist(),
        )


def test_slices_cover_batch_in_order():
    texts = pa.array(
        ["x" * (SLICE_BYTES // 2), None, "y" * 3 * SLICE_BYTES, "", "z"] * 2
    )
    slices = list(iter_text_slices(texts))
    assert len(slices) > 2
    assert [i for text_slice in slices for i in range(len(texts))[text_slice]] == list(
        range(len(texts))
    )

"""Varint (LEB128) encoding of unsigned integer sequences as binary values, seven bits per byte.

Shuffling an array of longs costs eight bytes per element; most counts and deltas need one to four.
"""

import numpy as np
import pyarrow as pa

from shelfcast.llm.words import get_bytes_and_offsets, lengths_to_offsets

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence `values[offsets[i]:offsets[i + 1]]` as one binary value."""
    remaining = values.astype(np.uint64, copy=False)
    lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        lengths += remaining >= 1 << bits
    starts = lengths_to_offsets(lengths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining >= _CONTINUATION_BIT
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    buffers = [None, pa.py_buffer(starts[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into the original values and offsets."""
    data, byte_offsets = get_bytes_and_offsets(encoded)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    lengths = np.diff(ends, prepend=-1).astype(np.uint8)
    values = data[ends].astype(np.uint64)
    for lookback in range(1, lengths.max(initial=0)):
        has_more = lengths > lookback
        values <<= has_more * np.uint8(7)
        values |= (data[ends - lookback] & (_CONTINUATION_BIT - 1)) * has_more
    return values, np.searchsorted(ends, byte_offsets)


def pack_sorted(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and `pack` sequences, which must be non-empty and in ascending order."""
    deltas = np.diff(values, prepend=values[:1])
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_sorted(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_sorted` into the original values and offsets."""
    deltas, offsets = unpack(encoded)
    values, starts = np.cumsum(deltas), offsets[:-1]
    values -= np.repeat(values[starts] - deltas[starts], np.diff(offsets))
    return values, offsets

"""Vectorised text primitives that run inside Spark tasks.

They work on the UTF-8 bytes of an Arrow string column, so a whole batch of
documents is split into words and hashed without a Python loop over words.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes handled at once; bounds the memory of the 8-byte arrays built per byte.
BLOCK_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(excluded_ranges):
    """Lookup table over byte values: True unless the byte lies in one of the inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded_ranges:
        table[low:high + 1] = False
    return table


def lower_table():
    """Byte map that lower-cases A-Z and leaves every other byte alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(values):
    """Bijective 64-bit scrambling (the splitmix64 finaliser)."""
    x = np.array(values, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(count, factor=int(MULTIPLIER)):
    """1, M, M^2, ... modulo 2^64 for an odd factor M."""
    out = np.full(max(count, 1), factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_codes(seed=1):
    """A fixed random 64-bit code for every byte value."""
    return mix(np.arange(256, dtype=np.uint64) * MULTIPLIER + np.uint64(seed))


def column_bytes(column):
    """(bytes, document offsets) of an Arrow string array; null counts as empty."""
    import pyarrow as pa
    import pyarrow.compute as pc

    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(offsets[-1]) if len(offsets) else 0
    data = np.frombuffer(data, dtype=np.uint8)[:size] if data is not None and size else np.empty(0, np.uint8)
    return data[int(offsets[0]):], offsets - offsets[0]


def word_bounds(data, offsets, is_word):
    """Start and end byte of every word, and the index of each document's first word."""
    inside = is_word[data]
    before = np.empty(len(data), dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    before[firsts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), dtype=bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[firsts[firsts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data, starts, ends):
    """A 64-bit polynomial hash of every word, from running sums over blocks of whole words."""
    out = np.empty(len(starts), dtype=np.uint64)
    if not len(starts):
        return out
    codes = byte_codes()
    longest = int((ends - starts).max())
    scale = powers(BLOCK_BYTES + longest + 1)
    unscale = powers(BLOCK_BYTES + 1, pow(int(MULTIPLIER), -1, 1 << 64))
    lo = 0
    while lo < len(starts):
        base = int(starts[lo])
        hi = max(lo + 1, int(np.searchsorted(starts, base + BLOCK_BYTES)))
        stop = int(ends[hi - 1])
        sums = np.zeros(stop - base + 1, dtype=np.uint64)
        np.cumsum(codes[data[base:stop]] * scale[:stop - base], out=sums[1:])
        first = starts[lo:hi] - base
        out[lo:hi] = (sums[ends[lo:hi] - base] - sums[first]) * unscale[first]
        lo = hi
    return mix(out)


def window_hashes(hashes, width):
    """Order-sensitive hash of every run of ``width`` consecutive word hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(count, np.uint64(width), dtype=np.uint64)
    for i in range(width):
        out *= MULTIPLIER
        out += hashes[i:i + count]
    return mix(out)


def as_long(values):
    """The same 64 bits as signed integers, Spark's bigint."""
    return np.ascontiguousarray(values, dtype=np.uint64).view(np.int64)


def row_blocks(column, most_bytes=4 * BLOCK_BYTES):
    """(first, end) rows of consecutive parts of an Arrow string column of limited size, one row at least."""
    _, offsets = column_bytes(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most_bytes, side="right")) - 1)
        yield lo, hi
        lo = hi

"""Wu-Manber search for sequences of words, run inside Spark tasks over whole batches."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ledgerline.llm import text_kernels as tk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 10
WORD_BYTES = tk.byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
TABLE_BITS = 20
#: The text is read at this many places at once.
LANES = 4096


def words_of(column):
    """Word hashes of an Arrow string column, and the index of each row's first word."""
    data, offsets = tk.column_bytes(column)
    data = tk.lower_table()[data]
    starts, ends, firsts = tk.word_bounds(data, offsets, WORD_BYTES)
    return tk.word_hashes(data, starts, ends), firsts


def _blocks(hashes, width):
    """Block hash that ends at each word: the last ``width`` words, oldest first."""
    return tk.window_hashes(hashes, width) & np.uint64((1 << TABLE_BITS) - 1)


def build(texts):
    """Search tables of the windows of all texts, one per window length.

    Each has the windows' words, the text each window comes from, the shift
    table of word blocks, and the windows sorted by the hash of their last block.
    """
    hashes, firsts = words_of(texts)
    windows = {}
    for item, (lo, hi) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        length = min(hi - lo, WINDOW_WORDS)
        for at in range(lo, hi - length + 1) if length else ():
            windows.setdefault(length, []).append((item, hashes[at:at + length]))
    tables = []
    for length, found in sorted(windows.items()):
        width = min(2, length)
        words = np.array([w for _, w in found])
        shift = np.full(1 << TABLE_BITS, length - width + 1, dtype=np.uint8)
        for end in range(width, length + 1):
            blocks = np.array([_blocks(w[end - width:end], width)[0] for w in words])
            np.minimum.at(shift, blocks, length - end)
        order = np.argsort(blocks, kind="stable")
        tables.append({"length": length, "width": width, "shift": shift, "suffixes": blocks[order],
                       "words": words[order], "items": np.array([i for i, _ in found])[order]})
    return tables


def occurrences(hashes, table):
    """(first word, window) of every occurrence of the table's windows in a run of word hashes."""
    length, width = table["length"], table["width"]
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    blocks = _blocks(hashes, width)
    lanes = min(LANES, count)
    stops = (np.arange(1, lanes + 1) * count) // lanes
    at = (np.arange(lanes) * count) // lanes
    stopped = []
    while len(at):
        shift = table["shift"][blocks[at + length - width]]
        stopped.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < stops
        at, stops = at[going], stops[going]
    at = np.concatenate(stopped)
    ends = blocks[at + length - width]
    low = np.searchsorted(table["suffixes"], ends)
    many = np.searchsorted(table["suffixes"], ends, side="right") - low
    starts = np.repeat(at, many)
    window = np.arange(len(starts)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
    for i in range(length):
        same = hashes[starts + i] == table["words"][window, i]
        starts, window = starts[same], window[same]
    return starts, window


def search(column, table_sets):
    """Per row of the column: words, words inside any occurrence, and the found (set, item) numbers."""
    hashes, firsts = words_of(column)
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    found = [set() for _ in range(len(column))]
    for number, tables in enumerate(table_sets):
        for table in tables:
            starts, windows = occurrences(hashes, table)
            row = np.searchsorted(firsts, starts, side="right") - 1
            inside = starts + table["length"] <= firsts[row + 1]
            starts, windows, row = starts[inside], windows[inside], row[inside]
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + table["length"], -1)
            for r, item in set(zip(row.tolist(), table["items"][windows].tolist())):
                found[r].add((number, item))
    hit = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))
    return np.diff(firsts), hit[firsts[1:]] - hit[firsts[:-1]], found


def searcher(blocks):
    """Arrow UDF body: texts -> struct of n_words, n_hit and the sorted ids of the items found.

    ``blocks`` are broadcast variables that hold (item ids, search tables).
    """
    def run(columns):
        for column in columns:
            parts = []
            for lo, hi in tk.row_blocks(column):
                part = column.slice(lo, hi - lo)
                n_words, n_hit, found = search(part, [b.value[1] for b in blocks])
                ids = [sorted({blocks[n].value[0][i] for n, i in f} - {None}) for f in found]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string()))],
                    names=["n_words", "n_hit", "items"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))
    return run

"""Shingle sets and SetSketch registers, computed inside Spark tasks.

A SetSketch register holds the exponentially spaced, truncated minimum of one
hash function over a set: with an exponential variate ``x`` of rate ``RATE``
per element, the register is ``floor(1 - log_BASE(min x))`` kept within
0..LIMIT.  Registers of a union are the element-wise maximum, and two sets
agree in a register with a probability that rises with their similarity.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ledgerline.llm import text_kernels as tk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
BASE, RATE, LIMIT = 1.001, 20.0, 65534
WORD_BYTES = tk.byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Shingles whose hash functions are evaluated together; keeps the work in the CPU cache.
BLOCK = 1 << 14
#: Counters of how common shingles are (8 MB in all), and the parts in which they are added up.
SLOT_BITS, SLOT_PARTS = 20, 16
#: Shingles of compared texts that a task keeps at hand, give or take the texts of one step.
MOST_HELD = 1 << 21


def shingle_sets(column):
    """The distinct shingle hashes of every document of an Arrow string column, sorted.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z in lower
    case.  A document with fewer words than a shingle has one shingle made of
    all of them; one without words has none.
    """
    data, offsets = tk.column_bytes(column)
    data = tk.lower_table()[data]
    starts, ends, firsts = tk.word_bounds(data, offsets, WORD_BYTES)
    hashes = tk.word_hashes(data, starts, ends)
    windows = tk.window_hashes(hashes, SHINGLE_WORDS)
    for lo, hi in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if hi - lo >= SHINGLE_WORDS:
            values = np.sort(windows[lo:hi - SHINGLE_WORDS + 1])
            yield values[np.concatenate(([True], values[1:] != values[:-1]))]
        else:
            yield tk.window_hashes(hashes[lo:hi], hi - lo) if hi > lo else hashes[:0]


def registers(sets, count):
    """SetSketch registers of non-empty sets of hashes: one row of unsigned 16-bit integers each."""
    seeds = tk.mix(np.arange(2 * count, dtype=np.uint64) + np.uint64(77))
    factors, shifts = seeds[:count] | np.uint64(1), seeds[count:]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    edges = np.concatenate(([0], np.cumsum(sizes)))
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    least = np.full((len(sets), count), np.iinfo(np.uint64).max, dtype=np.uint64)
    for lo in range(0, len(values), BLOCK):
        block = values[lo:lo + BLOCK]
        first = int(np.searchsorted(edges, lo, side="right")) - 1
        last = int(np.searchsorted(edges, lo + len(block)))
        cuts = np.maximum(edges[first:last] - lo, 0)
        part = np.empty((count, last - first), dtype=np.uint64)
        for i in range(count):
            np.minimum.reduceat(block * factors[i] + shifts[i], cuts, out=part[i])
        np.minimum(least[first:last], part.T, out=least[first:last])
    uniform = (least.astype(np.float64) + 1.0) / 2.0 ** 64
    spaced = np.floor(1.0 - np.log(-np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE) / math.log(BASE))
    return np.clip(spaced, 0, LIMIT).astype("<u2")


def sketch_batches(count):
    """mapInArrow function: doc_id, text -> set size, set fingerprint and registers."""
    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                sets = list(shingle_sets(part.column("text")))
                first = [int(s.sum(dtype=np.uint64)) for s in sets]
                second = [int(np.bitwise_xor.reduce(tk.mix(s + tk.MULTIPLIER))) if len(s) else 0 for s in sets]
                rows = iter(registers([s for s in sets if len(s)], count))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(tk.as_long(np.array(first, np.uint64))),
                     pa.array(tk.as_long(np.array(second, np.uint64))),
                     pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers"])
    return run


def likelihoods(higher, lower, equal, size_a, size_b, similarity):
    """Log-likelihood of a Jaccard similarity, given how the registers of two sets compare.

    ``higher`` counts the registers where the first set's value is the larger
    one.  All arguments may be arrays.
    """
    share = size_a / (size_a + size_b)

    def exceeds(x):
        return -np.log1p(-np.clip(x, 1e-12, 1.0) * (BASE - 1.0) / BASE) / math.log(BASE)

    up = exceeds(share - (1 - share) * similarity)
    down = exceeds((1 - share) - share * similarity)
    same = np.maximum(1.0 - up - down, 1e-12)
    return higher * np.log(up) + lower * np.log(down) + equal * np.log(same)


def plausible(sketches_a, sketches_b, sizes_a, sizes_b, threshold, slack):
    """Which pairs may reach the similarity threshold, judged from their registers alone.

    The most likely similarity is searched on a grid; a pair is given up only
    if that estimate is below the threshold and more likely than it by
    ``slack`` in log-likelihood.
    """
    a = np.frombuffer(b"".join(sketches_a), dtype="<u2").reshape(len(sketches_a), -1)
    b = np.frombuffer(b"".join(sketches_b), dtype="<u2").reshape(len(sketches_b), -1)
    higher, lower = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - higher - lower
    most = np.minimum(sizes_a / sizes_b, sizes_b / sizes_a)
    possible = most >= threshold
    best = np.full(len(a), -np.inf)
    for similarity in np.arange(0.0, threshold, 0.01):
        best = np.maximum(best, likelihoods(higher, lower, equal, sizes_a, sizes_b, np.minimum(similarity, most)))
    at = likelihoods(higher, lower, equal, sizes_a, sizes_b, np.minimum(threshold, most))
    return possible & (best - at <= slack)


def plausible_batches(threshold, slack):
    """mapInArrow function: keeps the pairs (a, b) whose registers allow the threshold."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            keep = plausible(batch.column("registers_a").to_pylist(), batch.column("registers_b").to_pylist(),
                             batch.column("size_a").to_numpy().astype(float),
                             batch.column("size_b").to_numpy().astype(float), threshold, slack)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def slot_of(hashes):
    """The counter of each shingle."""
    return (tk.mix(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_batches(batches):
    """mapInArrow function: text -> how often the shingles of the task's texts fall into each counter, in parts."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            hashes = np.concatenate(list(shingle_sets(batch.column("text").slice(lo, 500))))
            np.add.at(counts, slot_of(hashes), 1)
    parts = counts.reshape(SLOT_PARTS, -1)
    if counts.any():
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLOT_PARTS), pa.int32()), pa.array([part.tobytes() for part in parts], pa.binary())],
            names=["part", "counts"])


def added_slots(rows):
    """Grouped Arrow function: the same part of the counters from many tasks -> their sum."""
    total = sum(np.frombuffer(part.as_py(), np.int64) for part in rows.column("counts"))
    return pa.table({"part": rows.column("part").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def summed_slots(parts):
    """All counters from a pandas table of their parts."""
    counts = np.zeros((SLOT_PARTS, (1 << SLOT_BITS) // SLOT_PARTS), np.int64)
    for part, values in zip(parts["part"], parts["counts"]):
        counts[part] = np.frombuffer(values, np.int64)
    return counts.ravel()


def rarest_batches(counts, percent):
    """mapInArrow function: doc_id, home, text -> the rarest shingles, enough to meet every similar document.

    ``place`` counts a document's shingles from the rarest, 0.  With n
    shingles, the first n - ceil(percent n) + 1 meet every similar set, and
    fewer, marked ``first``, every similar set that is no smaller.
    """
    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                found, sizes, lengths = [np.empty(0, np.uint64)], [], []
                for values in shingle_sets(part.column("text")):
                    length = len(values) - -(-percent * len(values) // 100) + 1 if len(values) else 0
                    order = np.lexsort((values, counts[slot_of(values)]))[:length]
                    found.append(values[order])
                    sizes.append(len(values))
                    lengths.append(length)
                rows = np.repeat(np.arange(len(sizes)), lengths)
                size = np.array(sizes, np.int64)[rows]
                place = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                least = -(-2 * percent * size // (100 + percent))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tk.as_long(np.concatenate(found))), part.column("doc_id").take(pa.array(rows)),
                     part.column("home").take(pa.array(rows)), pa.array(size), pa.array(place.astype(np.int64)),
                     pa.array(place <= size - least)],
                    names=["shingle", "id", "home", "size", "place", "first"])
    return run


def similar_batches(share_of_hundred):
    """mapInArrow function: keeps the pairs whose whole shingle sets reach the similarity.

    The set of a text that comes again soon is not computed again.
    """
    def run(batches):
        known, held = {}, 0
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                if held > MOST_HELD:
                    known, held = {}, 0
                texts = [part.column(c).to_pylist() for c in ("text_a", "text_b")]
                new = list({t for column in texts for t in column} - known.keys())
                for text, values in zip(new, shingle_sets(pa.array(new, pa.string()))):
                    known[text] = values
                    held += len(values) + 1
                keep = []
                for x, y in zip(*([known[t] for t in column] for column in texts)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= share_of_hundred * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run

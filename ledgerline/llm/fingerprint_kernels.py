"""SimHash fingerprints and their neighbourhoods, computed inside Spark tasks.

Two fingerprints that differ in at most four bits have a variant in common
that differs from each in at most two.  A *cell* holds all variants that share
their first ``depth`` bits; a fingerprint is sent once to every cell that
holds one of its variants, and the variants are only written out there.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS, HALF_RADIUS = 64, 2
SHINGLE_WORDS, SEED = 4, 42
#: Shingles of a text whose votes are counted together.
BLOCK_SHINGLES = 1 << 15
#: Bits by which a crowded cell is divided, and variants that a task writes out at once.
STEP_BITS, MOST_VARIANTS = 8, 1 << 23


def fingerprint(text):
    """The SimHash of a text in UTF-8 bytes: a bit is 1 if over half of the shingle hashes have it.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z in lower
    case; a shingle is four words joined by spaces, or all words of a shorter text.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    digest, votes = partial(xxhash.xxh64_intdigest, seed=SEED), np.zeros(BITS, np.int64)
    for lo in range(0, len(starts), BLOCK_SHINGLES):
        hashes = np.array([digest(joined[a:b]) for a, b in zip(
            starts[lo:lo + BLOCK_SHINGLES].tolist(), ends[lo:lo + BLOCK_SHINGLES].tolist())], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprint_batches(batches):
    """mapInArrow function: doc_id, text -> doc_id, fingerprint."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        found = np.array([fingerprint(text.as_py() or b"") for text in texts], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                         names=["doc_id", "fingerprint"])


def flips(bits, low, most):
    """All masks with at most ``most`` (0 to 2) of the ``bits`` positions from bit ``low`` up."""
    single = np.uint64(1) << np.arange(low, low + bits, dtype=np.uint64)
    first, second = np.triu_indices(bits, 1)
    return np.concatenate([np.zeros(1, np.uint64), single, single[first] | single[second]][:most + 1])


def top(depth):
    """The mask of the first ``depth`` bits."""
    return np.uint64((1 << BITS) - (1 << BITS - depth))


def deeper(points, cells, depth, more):
    """(index of the point, cell) of the cells ``more`` bits deeper that hold variants of the points."""
    used = np.bitwise_count((points ^ cells) & top(depth))
    added = top(depth + more) & ~top(depth)
    rows, found = [], []
    for spent in range(HALF_RADIUS + 1):
        at = np.flatnonzero(used == spent)
        masks = flips(more, BITS - depth - more, HALF_RADIUS - spent)
        rows.append(np.repeat(at, len(masks)))
        found.append(((cells[at] & top(depth) | points[at] & added)[:, None] ^ masks).ravel())
    return np.concatenate(rows), np.concatenate(found)


def deeper_batches(depth, more):
    """mapInArrow function: (fingerprint, cell) at ``depth`` -> the same ``more`` bits deeper."""
    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 10_000):
                part = batch.slice(lo, 10_000)
                points, cells = (part.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "cell"))
                rows, found = deeper(points, cells, depth, more)
                yield pa.RecordBatch.from_arrays([pa.array(points[rows].view(np.int64)), pa.array(found.view(np.int64))],
                                                 names=["fingerprint", "cell"])
    return run


class Forest:
    """Links between numbered points, without those that close a circle."""

    def __init__(self, size):
        self.label = np.arange(size)
        self.links = []

    def add(self, a, b):
        """Take the links that join parts not joined before; each round joins every part to a lower one."""
        while True:
            low, high = self.label[a], self.label[b]
            apart = low != high
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            low, high = np.minimum(low, high)[apart], np.maximum(low, high)[apart]
            parts, first = np.unique(high, return_index=True)
            self.label[parts] = low[first]
            self.links.append(np.stack([a[first], b[first]]))
            while True:
                further = self.label[self.label]
                if np.array_equal(further, self.label):
                    break
                self.label = further


def join_cell(forest, points, numbers, cell, depth):
    """Link the points that have a variant in common in a cell; ``numbers`` are their places in the forest."""
    if len(points) < 2 or (forest.label[numbers] == forest.label[numbers[0]]).all():
        return
    left = BITS - depth
    if left and len(points) * (1 + left + left * (left - 1) // 2) > MOST_VARIANTS:
        more = min(STEP_BITS, left)
        rows, cells = deeper(points, np.full(len(points), cell), depth, more)
        order = np.argsort(cells, kind="stable")
        rows, cells = rows[order], cells[order]
        for part in np.split(np.arange(len(rows)), np.flatnonzero(cells[1:] != cells[:-1]) + 1):
            join_cell(forest, points[rows[part]], numbers[rows[part]], cells[part[0]], depth + more)
        return
    rows, variants = deeper(points, np.full(len(points), cell), depth, left)
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    hits = np.flatnonzero(shared[at] == variants)
    hits = hits[np.argsort(at[hits], kind="stable")]
    a, b, same = rows[hits[:-1]], rows[hits[1:]], at[hits[:-1]] == at[hits[1:]]
    close = same & (np.bitwise_count(points[a] ^ points[b]) <= 2 * HALF_RADIUS)
    forest.add(numbers[a[close]], numbers[b[close]])


def cell_links(depth):
    """Grouped Arrow function: the fingerprints of one cell -> links (a, b) that connect those with shared variants."""
    def run(members):
        points, cells = (members.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "cell"))
        forest = Forest(len(points))
        join_cell(forest, points, np.arange(len(points)), cells[0], depth)
        a, b = np.concatenate([np.empty((2, 0), np.int64), *forest.links], axis=1)
        return pa.table({"a": points[a].view(np.int64), "b": points[b].view(np.int64)})
    return run

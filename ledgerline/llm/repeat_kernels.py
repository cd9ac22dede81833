"""Names of byte strings at chosen anchors, computed inside Spark tasks."""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ledgerline.llm import text_kernels as tk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Length of a repeat, and of the strings that are named first.
LENGTH, SHORT = 100, 32
#: Strings of one piece of an undecided run, a bit of a long each.
PIECE = 63
#: Runs that a task holds to find equal ones before they are shuffled.
HELD_RUNS = 1 << 20
#: String starts handled at once; small enough for the CPU cache.
BLOCK_BITS = 17


class Names:
    """Names of substrings of byte blocks: equal strings have equal names."""

    def __init__(self):
        size = (1 << BLOCK_BITS) + 2 * LENGTH
        self.codes = tk.byte_codes(seed=5)
        self.up = tk.powers(size)
        self.down = tk.powers(size, pow(int(tk.MULTIPLIER), -1, 1 << 64))

    def sums(self, data):
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.up[:len(data)], out=out[1:])
        return out

    def of(self, sums, starts, ends):
        return (sums[ends] - sums[starts]) * self.down[starts]


def _anchors(names, data):
    """Runs of string starts with the same anchor in one block of bytes.

    The anchor of a string of LENGTH bytes is the SHORT string inside it with
    the least scrambled name, so equal strings have it at the same place.
    Returns anchor name, name of all bytes of the run's strings, first start
    and number of starts.
    """
    sums = names.sums(data)
    count = len(data) - SHORT + 1
    short = (sums[SHORT:] - sums[:count]) * names.down[:count]
    order = (short ^ (short >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mask = np.uint64((1 << (BLOCK_BITS + 1)) - 1)
    least = (order & ~mask) | np.arange(count, dtype=np.uint64)
    width, reach = LENGTH - SHORT + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & mask).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    many = np.diff(np.concatenate((first, [len(at)])))
    anchor = at[first]
    whole = names.of(sums, first, first + many - 1 + LENGTH)
    whole = tk.mix(whole + ((anchor - first) * LENGTH + many).astype(np.uint64) * tk.MULTIPLIER)
    return tk.mix(short[anchor]), whole, first, many


def _blocks(size):
    """(first string start, end of bytes) of the parts in which a document is read."""
    step = 1 << BLOCK_BITS
    for lo in range(0, size - LENGTH + 1, step):
        yield lo, min(size, lo + step + LENGTH - 1)


def anchor_batches(batches):
    """doc, body, text -> (anchor, whole, doc, body, start, many, done), a row per run of strings.

    Runs that equal an earlier one held by the same task are ``done``: all
    their bytes are repeats, and neighbours among them leave as one row.
    """
    names, held, count, row = Names(), [], 0, 0
    for batch in batches:
        text, doc, body = (batch.column(c) for c in ("text", "doc", "body"))
        for top, end in tk.row_blocks(text):
            data, offsets = tk.column_bytes(text.slice(top, end - top))
            for i in np.flatnonzero(np.diff(offsets) >= LENGTH).tolist():
                row += 1
                whose = np.array([row, doc[top + i].as_py(), body[top + i].as_py()])
                size = int(offsets[i + 1] - offsets[i])
                for lo, hi in _blocks(size):
                    anchor, whole, first, many = _anchors(names, data[offsets[i] + lo:offsets[i] + hi])
                    held.append((anchor, whole, np.repeat(whose[:, None], len(first), axis=1), first + lo, many))
                    count += len(first)
                    if count >= HELD_RUNS:
                        yield _first_runs(held)
                        held, count = [], 0
    if held:
        yield _first_runs(held)


def _first_runs(held):
    """A record batch of the given runs; those that equal an earlier one are merged and ``done``."""
    anchor, whole, start, many = (np.concatenate([h[i] for h in held]) for i in (0, 1, 3, 4))
    row, doc, body = np.concatenate([h[2] for h in held], axis=1)
    order = np.lexsort((start, doc, whole))
    heads = np.flatnonzero(np.concatenate(([True], whole[order][1:] != whole[order][:-1])))
    head = order[np.repeat(heads, np.diff(np.concatenate((heads, [len(order)]))))]
    done = np.zeros(len(order), dtype=bool)
    done[order] = (doc[order] != doc[head]) | (start[order] != start[head])
    joined = done[1:] & done[:-1] & (row[1:] == row[:-1])
    first = np.flatnonzero(np.concatenate(([True], ~joined)))
    many = np.add.reduceat(many, first)
    anchor, whole, doc, body, start, done = (c[first] for c in (anchor, whole, doc, body, start, done))
    # What is done needs no partner: spread it by its own place.
    anchor = np.where(done, tk.mix(start.astype(np.uint64) + body.view(np.uint64)), anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(tk.as_long(anchor)), pa.array(tk.as_long(np.where(done, np.uint64(0), whole))), pa.array(doc),
         pa.array(body), pa.array(start), pa.array(many.astype(np.int32)), pa.array(done)],
        names=["anchor", "whole", "doc", "body", "start", "many", "done"])


def _covered(starts, many, size):
    """Maximal runs (from, to) of the bytes covered by strings at the given runs of starts."""
    edges = np.zeros(size + 1, dtype=np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + many + LENGTH - 1, -1)
    inside = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    return np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])


def piece_batches(batches):
    """doc, body, text, runs -> (group, doc, body, start, many, bytes), a row per piece of an undecided run.

    ``bytes`` holds all strings of the piece, at most PIECE of them.  Equal
    strings meet in one group: that of their anchor, or, where ``anchor`` is
    null, that of the string itself.  Decided runs are merged and leave
    without bytes.
    """
    names = Names()
    for batch in batches:
        text = batch.column("text")
        for top, end in tk.row_blocks(text, tk.BLOCK_BYTES):
            part = batch.slice(top, end - top)
            data, offsets = tk.column_bytes(part.column("text"))
            runs = part.column("runs")
            flat, ends = runs.flatten(), np.cumsum(runs.value_lengths().to_numpy())
            start, many, done = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            single = flat.field(3).is_null().to_numpy(zero_copy_only=False) & ~done
            anchor = flat.field(3).fill_null(0).to_numpy()
            out, strings = [], []
            for row, (lo, hi) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                body = data[offsets[row]:offsets[row + 1]]
                own = slice(lo, hi)
                since, to = _covered(start[own][done[own]], many[own][done[own]], len(body))
                place = since.astype(np.uint64) + np.uint64(part.column("body")[row].as_py() % (1 << 64))
                out.append((tk.as_long(tk.mix(place)), np.full(len(since), row), since, to - since - LENGTH + 1))
                strings += [None] * len(since)
                open_ = np.flatnonzero(~done[own]) + lo
                step = np.where(single[open_], 1, PIECE)
                pieces = -(-many[open_] // step)
                run, step = np.repeat(open_, pieces), np.repeat(step, pieces)
                nth = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first, count = start[run] + nth * step, np.minimum(step, many[run] - nth * step)
                group, raw = anchor[run].copy(), body.tobytes()
                for i in np.flatnonzero(single[run]).tolist():
                    sums = names.sums(body[first[i]:first[i] + LENGTH])
                    group[i] = tk.as_long(tk.mix(sums[-1:]))[0]
                out.append((group, np.full(len(run), row), first, count))
                strings += [raw[a:b] for a, b in zip(first.tolist(), (first + count - 1 + LENGTH).tolist())]
            group, row, first, count = map(np.concatenate, zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group), part.column("doc").take(pa.array(row)), part.column("body").take(pa.array(row)),
                 pa.array(first.astype(np.int64)), pa.array(count.astype(np.int32)), pa.array(strings, pa.binary())],
                names=["group", "doc", "body", "start", "many", "bytes"])


def _starts(runs):
    """Starts and numbers of strings of the repeats of one document; ``found`` has a bit for each start of a piece."""
    start, many, found = (runs.field(i) for i in range(3))
    whole = found.is_null().to_numpy(zero_copy_only=False)
    start, many, found = start.to_numpy(), many.to_numpy(), found.fill_null(0).to_numpy()
    piece, bit = np.nonzero((found[:, None] >> np.arange(PIECE)) & 1)
    return (np.concatenate((start[whole], start[piece] + bit)),
            np.concatenate((many[whole], np.ones(len(piece), many.dtype))))


def cut_batches(batches):
    """doc_id, text, runs -> sizes, the removed runs of bytes and a digest of what is left."""
    for batch in batches:
        text = batch.column("text")
        for top, end in tk.row_blocks(text):
            part = batch.slice(top, end - top)
            data, offsets = tk.column_bytes(part.column("text"))
            sizes, removed, spans, digests = [], [], [], []
            for row, runs in enumerate(part.column("runs")):
                body = data[offsets[row]:offsets[row + 1]]
                values = runs.values if runs.is_valid else None
                if values is not None and len(values):
                    since, to = _covered(*_starts(values), len(body))
                else:
                    since = to = np.empty(0, np.int64)
                digest, at = hashlib.sha256(), 0
                for a, b in zip(since.tolist(), to.tolist()):
                    digest.update(body[at:a])
                    at = b
                digest.update(body[at:])
                sizes.append(len(body))
                removed.append(int((to - since).sum()))
                spans.append([{"start": a, "end": b} for a, b in zip(since.tolist(), to.tolist())])
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(digests, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"])

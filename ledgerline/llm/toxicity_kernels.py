"""A bidirectional gated recurrent network with attention over words, in numpy."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ledgerline.llm import text_kernels as tk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words in a window and from one window to the next; windows overlap by a third.
WINDOW, STRIDE = 48, 32
#: Rows of each embedding table, numbers per row, and units per direction.
TABLE, WIDTH, UNITS = 1 << 16, 4, 8
#: Bytes of the character strings taken from the start and the end of a word; 0 is the whole word.
INPUTS = (0, 8, 6, -4)
#: Texts added to both sides of a word's evidence, so that a few texts prove little.
SMOOTHING = 4.0
BLOCK, EPOCHS, BATCH, STEP = 512, 2, 256, 0.01
WORD_BYTES = tk.byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def inputs_of(column):
    """Table rows of every word of an Arrow string column, and each text's first word.

    A word is known by itself and by the characters at its start and end, so
    that new forms of a known word are recognised.
    """
    data, offsets = tk.column_bytes(column)
    data = tk.lower_table()[data]
    starts, ends, firsts = tk.word_bounds(data, offsets, WORD_BYTES)
    rows = np.empty((len(starts), len(INPUTS)), dtype=np.int32)
    for i, size in enumerate(INPUTS):
        lo = np.maximum(ends + size, starts) if size < 0 else starts
        hi = np.minimum(starts + size, ends) if size > 0 else ends
        rows[:, i] = tk.mix(tk.word_hashes(data, lo, hi) + np.uint64(i)) >> np.uint64(48)
    return rows, firsts


def windows_of(firsts):
    """First word, number of words and text of every overlapping window."""
    sizes = np.diff(firsts)
    counts = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // STRIDE), 0), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    shift = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    return firsts[text] + shift, np.minimum(sizes[text] - shift, WINDOW), text


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model, rows, start, size, keep=False):
    """Score of each window; with ``keep`` also what the backward pass needs."""
    place = start[:, None] + np.arange(WINDOW)
    real = np.arange(WINDOW) < size[:, None]
    ids = rows[np.minimum(place, len(rows) - 1)]
    x = np.concatenate([model["tables"][i][ids[:, :, i]] for i in range(len(INPUTS))], axis=2) * real[:, :, None]
    both = np.stack([x, x[:, ::-1]])
    drive = both.reshape(2, -1, x.shape[2]) @ model["input"] + model["bias"][:, None]
    drive = drive.reshape(2, len(start), WINDOW, 3 * UNITS)
    live = np.stack([real, real[:, ::-1]])[..., None]
    state = np.zeros((2, len(start), UNITS), np.float32)
    states = np.empty((WINDOW, 2, len(start), UNITS), np.float32)
    trail = []
    for t in range(WINDOW):
        pull = state @ model["loop"]
        now = drive[:, :, t]
        gates = _sigmoid(now[..., :2 * UNITS] + pull[..., :2 * UNITS])
        update, reset = gates[..., :UNITS] * live[:, :, t], gates[..., UNITS:]
        fresh = np.tanh(now[..., 2 * UNITS:] + reset * pull[..., 2 * UNITS:])
        if keep:
            trail.append((state, pull, update, reset, fresh))
        state = state + update * (fresh - state)
        states[t] = state
    words = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
    weight = np.where(real.T, words @ model["look"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    context = (weight[:, :, None] * words).sum(axis=0)
    score = context @ model["out"] + model["base"]
    return (score, (ids, both, live, trail, words, weight, context)) if keep else score


def gradients(model, kept, error):
    """Derivatives of the weights for the given derivatives of the scores."""
    ids, both, live, trail, words, weight, context = kept
    grads = {"out": context.T @ error, "base": error.sum()}
    back = error[:, None] * model["out"]
    share = weight * ((words * back).sum(axis=2) - (context * back).sum(axis=1))
    grads["look"] = np.einsum("tn,tnu->u", share, words)
    down = weight[:, :, None] * back + share[:, :, None] * model["look"]
    down = np.stack([down[:, :, :UNITS], down[::-1, :, UNITS:]], axis=1)
    drive = np.empty((2, len(error), WINDOW, 3 * UNITS), np.float32)
    grads["loop"] = np.zeros_like(model["loop"])
    flow = np.zeros((2, len(error), UNITS), np.float32)
    for t in range(WINDOW - 1, -1, -1):
        state, pull, update, reset, fresh = trail[t]
        flow = flow + down[t]
        gate = live[:, :, t]
        d_fresh = flow * update * (1 - fresh * fresh)
        d_update = flow * (fresh - state) * update * (1 - update) * gate
        d_reset = d_fresh * pull[..., 2 * UNITS:] * reset * (1 - reset)
        drive[:, :, t] = np.concatenate([d_update, d_reset, d_fresh], axis=2)
        d_pull = np.concatenate([d_update, d_reset, d_fresh * reset], axis=2)
        grads["loop"] += state.transpose(0, 2, 1) @ d_pull
        flow = flow * (1 - update) + d_pull @ model["loop"].transpose(0, 2, 1)
    flat = drive.reshape(2, -1, 3 * UNITS)
    grads["input"] = both.reshape(2, flat.shape[1], -1).transpose(0, 2, 1) @ flat
    grads["bias"] = flat.sum(axis=1)
    d_both = (flat @ model["input"].transpose(0, 2, 1)).reshape(both.shape)
    return grads, ids, d_both[0] + d_both[1][:, ::-1]


def scores(model, rows, start, size):
    """Scores of all windows, a block at a time."""
    parts = [forward(model, rows, start[i:i + BLOCK], size[i:i + BLOCK]) for i in range(0, len(start), BLOCK)]
    return np.concatenate(parts) if parts else np.empty(0, np.float32)


def _start_model(rows, firsts, labels, seed):
    """Random weights; the first number of an embedding starts as the word's evidence in the labelled texts."""
    rng = np.random.default_rng(seed)
    text = np.repeat(np.arange(len(labels)), np.diff(firsts))
    tables = rng.normal(0, 0.05, (len(INPUTS), TABLE, WIDTH)).astype(np.float32)
    many = np.maximum(np.bincount(labels, minlength=2), 1)
    for i in range(len(INPUTS)):
        pairs = np.unique(rows[:, i].astype(np.int64) * len(labels) + text)
        where, toxic = pairs // len(labels), labels[pairs % len(labels)] == 1
        yes = np.bincount(where[toxic], minlength=TABLE)
        no = np.bincount(where[~toxic], minlength=TABLE) * many[1] / many[0]
        tables[i, :, 0] = np.log((yes + SMOOTHING) / (no + SMOOTHING))
    width = len(INPUTS) * WIDTH
    return {"tables": tables, "input": rng.normal(0, 0.3, (2, width, 3 * UNITS)).astype(np.float32),
            "loop": rng.normal(0, 0.3, (2, UNITS, 3 * UNITS)).astype(np.float32),
            "bias": np.zeros((2, 3 * UNITS), np.float32), "look": rng.normal(0, 0.3, 2 * UNITS).astype(np.float32),
            "out": rng.normal(0, 0.3, 2 * UNITS).astype(np.float32), "base": np.float32(0)}


def document_features(score, text, count):
    """Of each text: 1, its highest window score, the mean of all, and the logarithm of their number."""
    top = np.full(count, -10.0)
    np.maximum.at(top, text, np.clip(score, -10, 10))
    many = np.bincount(text, minlength=count)
    mean = np.bincount(text, weights=np.clip(score, -10, 10), minlength=count) / np.maximum(many, 1)
    return np.stack([np.ones(count), top, mean, np.log(np.maximum(many, 1))], axis=1)


def train(column, labels, seed=11):
    """Fit the network to labelled texts.

    A label holds for a text, not for each window, so every epoch learns from
    the highest-scoring windows of each text.  At the end a logistic curve
    turns the window scores of a text into its probability.
    """
    labels = np.asarray(labels)
    rows, firsts = inputs_of(column)
    rng, model = np.random.default_rng(seed), _start_model(rows, firsts, labels, seed)
    start, size, text = windows_of(firsts)
    evidence = np.concatenate(([0], np.cumsum(sum(model["tables"][i, rows[:, i], 0] for i in range(len(INPUTS))))))
    score = evidence[start + size] - evidence[start]
    balance = np.where(labels == 1, len(labels) / (2 * max(labels.sum(), 1)), len(labels) / (2 * max((1 - labels).sum(), 1)))
    dense = [k for k in model if k != "tables"]
    moments = {k: [np.zeros_like(model[k]), np.zeros_like(model[k])] for k in dense}
    steps = 0
    for _ in range(EPOCHS):
        order = np.lexsort((-score, text))
        place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        some = rng.permutation(order[place < 2])
        for lo in range(0, len(some), BATCH):
            part = some[lo:lo + BATCH]
            value, kept = forward(model, rows, start[part], size[part], keep=True)
            error = ((_sigmoid(value) - labels[text[part]]) * balance[text[part]] / len(part)).astype(np.float32)
            grads, ids, d_x = gradients(model, kept, error)
            steps += 1
            for k in dense:
                first, second = moments[k]
                first += 0.1 * (grads[k] - first)
                second += 0.001 * (grads[k] * grads[k] - second)
                moments[k] = [first, second]
                model[k] = (model[k] - STEP * (first / (1 - 0.9 ** steps))
                            / (np.sqrt(second / (1 - 0.999 ** steps)) + 1e-8)).astype(np.float32)
            for i in range(len(INPUTS)):
                np.add.at(model["tables"][i], ids[:, :, i], -STEP * d_x[:, :, i * WIDTH:(i + 1) * WIDTH])
        score = scores(model, rows, start, size)
    x, curve = document_features(score, text, len(labels)), np.zeros(4)
    for _ in range(25):
        p = _sigmoid(x @ curve)
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), x.T @ (labels - p) - 0.1 * curve)
    return {**model, "curve": curve}


def predictor(shared):
    """Arrow UDF body: texts -> probability; a text without words gets 0."""
    def run(columns):
        model = shared.value
        for column in columns:
            parts = []
            for lo, hi in tk.row_blocks(column):
                rows, firsts = inputs_of(column.slice(lo, hi - lo))
                start, size, text = windows_of(firsts)
                x = document_features(scores(model, rows, start, size), text, hi - lo)
                parts.append(np.where(np.diff(firsts) > 0, _sigmoid(x @ model["curve"]), 0.0))
            yield pa.array(np.concatenate(parts) if parts else np.empty(0))
    return run

"""A byte-level convolutional network that tells languages apart, in numpy."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ledgerline.llm import text_kernels as tk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes in a window, widths of the filters and number of filters of each width.
WINDOW, WIDTHS, FILTERS = 128, (2, 3, 4), 16
#: Windows evaluated at once; keeps the feature maps in the CPU cache.
BLOCK = 64
EPOCHS, BATCH, STEP = 8, 128, 0.01


def windows_of(column):
    """Consecutive windows of the whole texts, padded with 0, and the row each belongs to."""
    data, offsets = tk.column_bytes(column)
    data = tk.lower_table()[data]
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW + offsets[row]
    place = start[:, None] + np.arange(WINDOW)
    inside = place < offsets[row + 1][:, None]
    return np.where(inside, data[np.minimum(place, max(len(data) - 1, 0))], 0) if len(row) else \
        np.empty((0, WINDOW), np.uint8), row, inside.sum(axis=1)


def start_model(classes, seed=3):
    """Random weights: one table of filter responses per byte and place, biases and the output layer."""
    rng = np.random.default_rng(seed)
    model = {f"filter{w}": rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    model["bias"] = np.zeros(len(WIDTHS) * FILTERS, np.float32)
    model["out"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, classes)).astype(np.float32)
    model["base"] = np.zeros(classes, np.float32)
    return model


def features(model, windows, places=False):
    """Largest response of every filter over each window, and where it is if asked for."""
    tops, at = [], []
    for width in WIDTHS:
        table, reach = model[f"filter{width}"], WINDOW - width + 1
        maps = table[0][windows[:, :reach]]
        for i in range(1, width):
            maps += table[i][windows[:, i:i + reach]]
        if places:
            at.append(maps.argmax(axis=1))
            tops.append(np.take_along_axis(maps, at[-1][:, None], 1)[:, 0])
        else:
            tops.append(maps.max(axis=1))
    return np.concatenate(tops, axis=1), at


def probabilities(model, windows):
    """Class probabilities of each window."""
    top = np.concatenate([features(model, windows[i:i + BLOCK])[0] for i in range(0, len(windows), BLOCK)])
    scores = np.maximum(top + model["bias"], 0) @ model["out"] + model["base"]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(windows, labels, classes, seed=3):
    """Fit the network to labelled windows by Adam; classes weigh the same whatever their size."""
    rng, model = np.random.default_rng(seed), start_model(classes, seed)
    weight = len(labels) / (classes * np.maximum(np.bincount(labels, minlength=classes), 1))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    steps = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for lo in range(0, len(order), BATCH):
            some = order[lo:lo + BATCH]
            # Texts can be much shorter than a window, so some windows are cut short.
            x = np.where(np.arange(WINDOW) < rng.choice([WINDOW, WINDOW, 48, 16], len(some))[:, None], windows[some], 0)
            top, at = features(model, x, places=True)
            hidden = np.maximum(top + model["bias"], 0)
            scores = hidden @ model["out"] + model["base"]
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), labels[some]] -= 1
            error *= (weight[labels[some]] / len(some))[:, None]
            back = (error @ model["out"].T) * (hidden > 0)
            grads = {"out": hidden.T @ error, "base": error.sum(0), "bias": back.sum(0)}
            for n, width in enumerate(WIDTHS):
                grad = np.zeros_like(model[f"filter{width}"])
                part = back[:, n * FILTERS:(n + 1) * FILTERS]
                for i in range(width):
                    byte = np.take_along_axis(x, at[n] + i, 1)
                    np.add.at(grad[i], (byte, np.arange(FILTERS)[None, :]), part)
                grads[f"filter{width}"] = grad
            steps += 1
            for k, grad in grads.items():
                first, second = moments[k]
                first += 0.1 * (grad - first)
                second += 0.001 * (grad * grad - second)
                model[k] -= (STEP * (first / (1 - 0.9 ** steps)) / (np.sqrt(second / (1 - 0.999 ** steps)) + 1e-8)
                             ).astype(np.float32)
    return model


def predictor(shared):
    """Arrow UDF body: texts -> struct of label and score; ``shared`` broadcasts (labels, model)."""
    def run(columns):
        labels, model = shared.value
        names = np.array(labels, dtype=object)
        for column in columns:
            parts = []
            for lo, hi in tk.row_blocks(column, tk.BLOCK_BYTES):
                windows, row, size = windows_of(column.slice(lo, hi - lo))
                shares = np.zeros((hi - lo, len(labels)))
                if len(windows):
                    np.add.at(shares, row, probabilities(model, windows) * size[:, None])
                shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-9)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(names[shares.argmax(axis=1)], pa.string()), pa.array(np.minimum(shares.max(axis=1), 1.0))],
                    names=["label", "score"]))
            yield pa.concat_arrays(parts) if parts else pa.array(
                [], pa.struct([("label", pa.string()), ("score", pa.float64())]))
    return run

"""Sums, products and projections of vectors, computed inside Spark tasks."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows handled at once.
BLOCK = 4096
LARGEST_LONG = float(2 ** 63 - 1)


def blocks(batches, column="x"):
    """(record batch, its vectors as rows of whole numbers) of at most BLOCK rows each."""
    for batch in batches:
        for lo in range(0, batch.num_rows, BLOCK):
            part = batch.slice(lo, BLOCK)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def moments(prepare):
    """mapInArrow function: per task, the sum of the outer products of (1, prepared vector), row by row.

    Whole numbers stay exact, as doubles hold them up to 2^53.
    """
    def run(batches):
        total = 0.0
        for _, vectors in blocks(batches):
            values = prepare(vectors)
            values = np.concatenate([np.ones((len(values), 1)), values], axis=1)
            total = total + values.T @ values
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                names=["i", "products"])
    return run


def shifted(center):
    """Vectors less a whole centre, as doubles."""
    return lambda vectors: (vectors - center).astype(np.float64)


def projected(center, mean, axes):
    """Vectors less the whole centre and the rest of their mean, on the given axes."""
    return lambda vectors: ((vectors - center) - mean) @ axes


def whitened_rows(center, sums, count, axes, explained, error):
    """mapInArrow function: one row per vector and component.

    ``sums`` holds the sums of the ``count`` vectors less the centre, as whole numbers.
    """
    project = projected(center, sums / count, axes)
    components = axes.shape[1]

    def run(batches):
        for batch, vectors in blocks(batches):
            apart = count * (vectors - center) - sums
            near = (apart.astype(np.float64) ** 2).sum(axis=1) < LARGEST_LONG * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~near)
            rows = np.repeat(np.arange(len(vectors)), components)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(vectors))),
                 pa.array(np.full(len(rows), count, np.int64)), deviation.take(pa.array(rows)),
                 pa.array(project(vectors).ravel()), pa.array(np.tile(explained, len(vectors))),
                 pa.array(np.full(len(rows), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run

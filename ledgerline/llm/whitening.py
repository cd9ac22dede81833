"""Whitened embeddings: leading principal components scaled to unit variance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import whitening_kernels as kernels
from ledgerline.llm.spectrum import leading_eigenpairs

#: Entries are read as whole steps of 1/STEPS above -OFFSET / STEPS.
STEPS, OFFSET = 64, 1_000_000
#: Entries beyond this have no whole steps in a double.
LARGEST = 2.0 ** 46
COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on the leading eigenvectors of their covariance, with unit variance on each.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Every
    entry becomes a whole number of steps.  Mean and covariance are those of
    the distinct vectors, so copies weigh nothing.  Returns one row per vector
    and component: ``n`` (distinct vectors), ``deviation`` (squared distance of
    n times the vector from the sum of all, exact; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (the largest difference between the whitened vectors'
    covariance, measured on them, and the identity).

    Vectors that are null or hold a null, NaN, infinite or huge entry
    are left out, as are those of another length than most have (the longer
    one if two are as frequent).  Components without variance are left
    out, so vectors that are all equal, or none, give no rows.  Repeated rows
    are returned as often as they come.
    """
    found = _steps(vectors)
    lengths = found.groupBy(F.size("x").alias("size")).count()
    size = lengths.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    if not size:
        return vectors.sparkSession.createDataFrame([], COLUMNS)
    found = found.where(F.size("x") == size)
    distinct = found.select("x").distinct().checkpoint()

    center = np.full(size, OFFSET)
    count, sums, _ = _moments(distinct, kernels.shifted(center))
    center = center + np.floor(sums / count).astype(np.int64)
    # Around a whole centre next to the mean all products are small whole numbers, hence exact.
    count, sums, products = _moments(distinct, kernels.shifted(center))
    mean = sums / count
    covariance = products / count - np.outer(mean, mean)
    total = float(np.trace(covariance))
    values, axes = leading_eigenpairs(covariance, components)
    real = values > size * np.finfo(float).eps * total
    values, axes = values[real], axes[:, real]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], COLUMNS)
    axes = axes / np.sqrt(values)
    _, sums_white, products_white = _moments(distinct, kernels.projected(center, mean, axes))
    measured = products_white / count - np.outer(sums_white / count, sums_white / count)
    error = float(np.abs(measured - np.eye(len(values))).max())
    return found.mapInArrow(
        kernels.whitened_rows(center, np.rint(sums).astype(np.int64), int(count), axes, values / total, error), COLUMNS)


def _steps(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable vectors, with entries in whole steps."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(c.between(-LARGEST, LARGEST), F.lit(False)))
    return (vectors.where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET).alias("x")))


def _moments(vectors: DataFrame, prepare) -> tuple[float, np.ndarray, np.ndarray]:
    """Number, sum and summed outer products of the prepared vectors.

    Tasks send one matrix each, Spark adds them up, and the sums that reach the
    driver are as many as a vector's entries squared.
    """
    sums = (vectors.mapInArrow(kernels.moments(prepare), "i int, products array<double>")
            .select("i", F.posexplode("products").alias("j", "product"))
            .groupBy("i", "j").agg(F.sum("product").alias("total")).toPandas())
    size = int(sums["i"].max()) + 1
    table = np.zeros((size, size))
    table[sums["i"], sums["j"]] = sums["total"]
    return table[0, 0], table[0, 1:], table[1:, 1:]

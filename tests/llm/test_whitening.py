"""Whitening against a direct eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerline.llm.spectrum import eigenvalues_above, leading_eigenpairs
from ledgerline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


@pytest.mark.parametrize("values", [[0.0], [2.0, 2.0], [3, 3, 3, 1, 0, 0], [5, 1, -1, -1, -7], list(range(1, 41)),
                                    [1 + 1e-9, 1, 1 - 1e-9, 1e-9]])
def test_leading_eigenpairs(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = leading_eigenpairs(matrix, 16)
    assert np.allclose(found, sorted(values, reverse=True)[:16], atol=1e-13 * max(map(abs, values), default=0))
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * max(1, *map(abs, values)))
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13)
    assert eigenvalues_above(matrix, 1.5) == sum(v > 1.5 for v in values)


def test_whitened_vectors_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) + 40).astype(np.float32)
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[7].tolist(), None, None) for i in range(50)] + [rows[3], rows[3]]
    odd = [(1, None), (2, [None] * 20), (3, [math.nan] * 20), (4, [math.inf] + [0.0] * 19), (5, [1.0]), (6, []),
           (7, [3e38] * 20)]
    docs = spark.createDataFrame(rows + [(-i, v, None, None) for i, v in odd], SCHEMA)
    found = whiten(docs).toPandas()
    assert len(found) == len(rows) * 16 and found.vec_id.min() == 0

    x = np.floor(64.0 * vectors.astype(float)).astype(np.int64) + 1_000_000
    assert len(np.unique(x, axis=0)) == 300
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    want = (x - x.sum(axis=0) / 300) @ axes / np.sqrt(values)
    got = found[found.vec_id < 300].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    white = got.whitened.to_numpy().reshape(300, 16)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)
    assert got.deviation.tolist() == [int(d) for d in ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1) for _ in range(16)]
    assert np.allclose(got.explained.to_numpy()[:16], values / np.trace(np.cov(x.T.astype(float), bias=True)))
    assert set(found.n) == {300} and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(same).collect() == [] and whiten(same.limit(0)).collect() == []
    assert whiten(same.limit(0)).columns == whiten(same).columns
    line = same.union(spark.createDataFrame([(3, [3.0, 2.0])], same.schema))
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in whiten(line).collect()) == [
        (1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]

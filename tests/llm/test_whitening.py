"""Whitening against plain linear algebra, on small and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerline.llm import queries, whitening


def test_positive_pivots_count_eigenvalues():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 8, 30):
        half = rng.standard_normal((size, size))
        matrix = half + half.T
        values = np.linalg.eigvalsh(matrix)
        assert all(whitening.above(matrix, s) == (values > s).sum() for s in rng.uniform(values[0] - 1, values[-1] + 1, 20))
    assert whitening.above(np.array([[0.0, 1], [1, 0]]), 0) == 1


@pytest.mark.parametrize("variances", [[3, 2, 1], [5, 5, 5, 4, 1, 1], [1, 0, 0, 0, 0], [0, 0], [2, 2 + 1e-9, 2, 1, 1, 1, 1]])
def test_leading_vectors(variances):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(variances),) * 2))[0]
    matrix = turn * np.array(variances, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading(matrix, 4)
    assert np.allclose(values, sorted(variances, reverse=True)[:4], atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.diag((values > 1e-12).astype(float)), atol=1e-12)


def test_job_matches_plain_algebra(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((200, 6)) * [3, 2, 1.5, 1, .5, .1] + 9).astype(np.float32).tolist()
    vectors += vectors[:1] * 90
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [math.nan] * 6), (903, [math.inf] + [0.0] * 5)]
    spark.createDataFrame(rows + odd + [(None, vectors[5])], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_vectors(spark, str(tmp_path)).collect()
    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * 291 and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    for r in found:
        if r.vec_id is not None:
            row = x[r.vec_id]
            want = (row - sums / n) @ axes[:, -r.component] / math.sqrt(values[-r.component])
            assert abs(abs(r.whitened) - abs(want)) < 1e-9 and abs(r.explained - values[-r.component] / values.sum()) < 1e-9
            assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 6), ([[], [1.0]], 2), ([[3e9, 1.0], [-3e9, 2.0]], 4)])
def test_job_on_few_vectors(spark, tmp_path, vectors, rows):
    """No vector, one repeated vector, vectors of two lengths, and entries whose squares exceed 64 bits."""
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert len(queries.whitened_vectors(spark, str(tmp_path)).collect()) == rows

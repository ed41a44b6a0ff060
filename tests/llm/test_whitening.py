"""Whitened embeddings against NumPy's eigenvectors of the whole covariance matrix."""

import math

import numpy as np
import pytest

from idharvest.llm import eigen, whitening

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def _frame(spark, vectors, parts=3):
    rows = [(i, v, "the user's own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@pytest.mark.parametrize("size", [1, 2, 3, 40])
@pytest.mark.parametrize("kind", ["any", "flat", "equal"])
def test_leading_eigenvectors(size, kind):
    rows = np.random.default_rng(size).standard_normal((size * 3, size))
    if kind == "flat":
        rows[:, size // 2 :] = 0
    matrix = np.eye(size) * 3 if kind == "equal" else rows.T @ rows
    values, vectors = eigen.leading(matrix, 4)
    scale = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * scale)


def test_whitened_vectors_agree_with_numpy(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).round(2).tolist()
    odd = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    frame = _frame(spark, vectors + vectors[:40] * 3 + odd)
    model = whitening.fit(frame)
    rows = whitening.transform(frame, model).select("row.vec_id", "row.whitened", "deviation", "whitened").toPandas()
    assert len(rows) == 420

    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    first = rows[rows.vec_id < 300].sort_values("vec_id")
    assert model.n == n and model.sums == sums.tolist()
    assert np.allclose(np.abs(np.stack(first.iloc[:, 3])), np.abs(want), atol=1e-9)
    assert first.deviation.astype(object).map(int).tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert model.identity_error < 1e-9
    assert set(rows.iloc[:, 1]) == {"the user's own"}


def test_no_vectors_one_vector_and_huge_entries(spark):
    assert whitening.fit(_frame(spark, [None, []])) is None
    alone = _frame(spark, [[1.0, 2.0]] * 3)
    rows = whitening.transform(alone, whitening.fit(alone)).collect()
    assert [(int(r.deviation), r.whitened) for r in rows] == [(0, [])] * 3
    huge = _frame(spark, [[2.0**50, 1.0], [0.0, 1.0], [3e38, -3e38]])
    model = whitening.fit(huge)
    assert model.sums == [2**58 + 2**63 - 1, 512 - 2**63]
    found = {r.row.vec_id: r.deviation for r in whitening.transform(huge, model).collect()}
    x, total = [0, 256], model.sums
    exact = sum((3 * a - s) ** 2 for a, s in zip(x, total))
    assert found[1] is None if exact >= 10**38 else int(found[1]) == exact

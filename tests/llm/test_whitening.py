"""Eigenpairs and whitened vectors against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from ravelin.llm.feast import count_above, largest_components
from ravelin.llm.whitening import fit_whitening, identity_error, usable, whiten


def matrix_with(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    made = turn @ np.diag(values) @ turn.T
    return (made + made.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.repeat([1.0, 2, 5, 5.0001], 8), np.exp(-np.arange(50.0)), np.ones(20),
    np.r_[np.zeros(30), 1, 2, 3], [4.0], [3.0, 3.0]])
@pytest.mark.parametrize("count", [1, 12, 100])
def test_largest_components(values, count):
    matrix = matrix_with(np.asarray(values, float))
    found, vectors = largest_components(matrix, count)
    dense = np.linalg.eigvalsh(matrix)[::-1]
    wanted = dense[dense > 1e-11 * dense[0]][:count]
    assert len(found) >= len(wanted)
    assert np.allclose(found[:len(wanted)], wanted, rtol=1e-6, atol=1e-13 * dense[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * dense[0])


def test_inertia_counts():
    matrix = matrix_with([1.0, 2, 2, 7])
    assert [count_above(matrix, s) for s in (0, 1.5, 3, 8)] == [4, 3, 1, 0]
    assert largest_components(np.zeros((3, 3)), 2)[0].size == 0


def table(spark, vectors, kind="long"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"vec_id long, v array<{kind}>")


def test_whitened_vectors_equal_dense_ones(spark):
    rng = np.random.default_rng(5)
    x = np.rint(rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 20) + 1_000_000
    df = table(spark, x.astype(int).tolist()).repartition(5)
    model = fit_whitening(df, "v", 6)
    assert model.n == 400 and model.sums.tolist() == x.sum(axis=0).tolist()
    out = whiten(df, "v", model)
    assert identity_error(out) < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    dense = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    got = np.array([r.whitened for r in out.orderBy("vec_id").collect()])
    assert np.allclose(got * np.sign((got * dense).sum(axis=0)), dense, atol=1e-8)


def test_odd_vectors(spark):
    df = table(spark, [None, [], [1.0, None], [1.0, float("nan")], [float("-inf"), 0.0], [1.0, 2.0]], "double")
    assert [r.vec_id for r in df.filter(usable(df.v)).collect()] == [5]


def test_equal_vectors_have_no_components(spark):
    df = table(spark, [[3, 4]] * 5).selectExpr("*", "vec_id as Whitened")
    model = fit_whitening(df, "v")
    assert len(model.values) == 0
    assert [r.whitened for r in whiten(df, "v", model).collect()] == [[]] * 5


def test_empty_table(spark):
    df = table(spark, [[1, 2]]).limit(0)
    model = fit_whitening(df, "v")
    assert model.n == 0 and whiten(df, "v", model).collect() == []

"""Whitening against numpy's eigenvectors and against matrices with known polynomials.

All vectors in this module are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np

from skyledger.llm.whitening import characteristic_polynomial, components, largest_roots, learn, roots_above, whiten

SCHEMA = "vec_id long, embedding array<float>, x int, whitened string"


def test_polynomial_and_roots_are_exact(spark):
    basis = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], dtype=object)
    for values in ([9, 9, 4, 0], [10**15 + 1, 10**15, 3, 2], [5, 5, 5, 5]):
        matrix = basis.T @ np.diag(np.array(values, dtype=object)) @ basis
        expected = [1]
        for v in values:
            expected = [a - 4 * v * b for a, b in zip([0, *expected], [*expected, 0])]
        polynomial = characteristic_polynomial(spark, matrix)
        assert polynomial == expected
        assert [roots_above(polynomial, p) for p in (-1, 0, 16)] == [sum(4 * v > p for v in values) for p in (-1, 0, 16)]
        roots = largest_roots(polynomial, 4, int(np.trace(matrix)))
        assert [round(r) for r in roots] == [4 * v for v in values if v]
        found = components(matrix, roots)
        assert np.allclose(found @ found.T, np.eye(len(roots)), atol=1e-14)
        for root, vector in zip(roots, found):
            assert np.allclose(matrix.astype(float) @ vector, float(root) * vector, rtol=1e-12, atol=float(roots[0]) * 1e-14)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 0.3).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000 + i, values[7].tolist()) for i in range(150)]
    odd = [None, [], [1.0], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    table = spark.createDataFrame([(*r, 1, "w") for r in rows + [(-1, v) for v in odd]], SCHEMA).repartition(5)
    model = learn(table)
    x = np.floor(values.astype(np.float64) * 256).astype(np.int64)
    variances, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    variances, vectors = variances[::-1][:4], vectors[:, ::-1][:, :4].T
    assert model.vectors == 400 and model.sums == x.sum(axis=0).tolist() and model.identity_error < 1e-10
    assert np.allclose(model.variances, variances) and np.allclose(np.abs((model.components * vectors).sum(axis=1)), 1)
    assert np.allclose(model.explained, variances / np.trace(np.cov(x.T, bias=True)))
    found = {r.vec_id: r for r in whiten(table, model).collect()}
    assert set(found) == {r[0] for r in rows}
    for i, vector in rows:
        own = np.floor(np.array(vector, dtype=np.float64) * 256).astype(np.int64)
        assert int(found[i].deviation) == int(((400 * own - x.sum(axis=0)) ** 2).sum())
        assert np.allclose(found[i].whitened, model.components @ (own - x.mean(axis=0)) / np.sqrt(variances), atol=1e-9)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, ""), (3, None, 0, "")], SCHEMA)
    assert [(r.vec_id, int(r.deviation), r.whitened) for r in whiten(table, learn(table)).orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])]
    for nothing in (table.limit(0), table.where("vec_id = 3")):
        assert learn(nothing) is None and whiten(nothing, None).count() == 0

"""Whitening against numpy's eigenvalues and exact whole-number sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leadframe.llm import whitening
from leadframe.llm.spectrum import count_above, leading_eigenpairs


def symmetric(values: list[float], seed: int = 0) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 4.999999, 3.0, 2.0, 1.0], [7.0, 7.0, 7.0, 1.0, 0.0], [1e6, 1.0, 1e-3, 0.0, 0.0], [2.0], [1.0, 1.0, 1.0], list(np.linspace(1, 1.2, 64))])
def test_leading_eigenpairs(values):
    matrix = symmetric(values)
    found, vectors = leading_eigenpairs(matrix, 4)
    expected = sorted((v for v in values if v > 0), reverse=True)[:4]
    assert np.allclose(found, expected, rtol=1e-10, atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values) * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)


def test_eigenpairs_of_plain_and_zero_matrices():
    found, vectors = leading_eigenpairs(np.diag([1.0, 3.0, 2.0]), 2)
    assert np.allclose(found, [3, 2]) and np.allclose(np.abs(vectors), [[0, 0], [1, 0], [0, 1]])
    assert len(leading_eigenpairs(np.zeros((3, 3)), 2)[0]) == len(leading_eigenpairs(np.zeros((0, 0)), 2)[0]) == 0


def test_count_above_with_paired_pivots():
    matrix = np.array([[0.0, 1.0, 0.0], [1.0, 0.0, 2.0], [0.0, 2.0, 0.0]])
    eigenvalues = np.linalg.eigvalsh(matrix)
    for shift in np.linspace(-3, 3, 41) + 0.001:
        assert count_above(matrix, shift) == (eigenvalues > shift).sum()


def test_whitening_equals_numpy(spark):
    """Random vectors with copies and odd ones, made up for the test."""
    draw = np.random.default_rng(1)
    good = [(int(i), v.tolist()) for i, v in enumerate(draw.normal(size=(300, 6)) * [3, 2.5, 2, 1.5, 1, 0.1])]
    good += [(1000 + i, good[0][1]) for i in range(50)] + [(7, good[7][1]), (None, good[8][1]), (2000, [-0.0, 0.001, -0.001, 0.0, 1.0, 2.0]), (2001, [1.0, 2.0])]
    odd = [(3000, None), (3001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3002, [math.nan] * 6), (3003, [math.inf] + [0.0] * 5)]
    rows = spark.createDataFrame([(i, v, "c", 1) for i, v in good + odd], "vec_id long, embedding array<double>, x string, whitened int").repartition(3)
    found = whitening.whiten(rows).collect()
    assert len(found) == 4 * len(good)

    whole = [tuple(math.floor(256 * c) for c in v + [0] * (6 - len(v))) for _, v in good]
    fit = np.array(sorted(set(whole)), dtype=object)
    n, total = len(fit), fit.sum(axis=0)
    centred = (fit - total / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = {(i, x): sum((n * a - s) ** 2 for a, s in zip(x, total)) for (i, _), x in zip(good, whole)}
    by_id = {(i, k + 1): (x, (np.array(x) - total / n).astype(float) @ vectors[:, k] / np.sqrt(values[k])) for (i, _), x in zip(good, whole) for k in range(4)}
    signs = {}
    for r in found:
        x, coordinate = by_id[r.vec_id, r.component]
        assert r.n == n and r.deviation == expected[r.vec_id, x]
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-12)
        assert r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs(coordinate), abs=1e-9)
        if abs(coordinate) > 1e-6:
            signs.setdefault(r.component, set()).add(np.sign(r.whitened * coordinate))
    assert all(len(s) == 1 for s in signs.values())


def test_vectors_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_job_has_long_deviations(spark, sf001):
    found = whitening.whitening_job(spark, sf001)
    assert dict(found.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    assert found.where("deviation is null or identity_error > 1e-9").count() == 0 and found.count() == 4 * 500

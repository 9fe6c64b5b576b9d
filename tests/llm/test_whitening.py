"""Whitening against NumPy's eigenvectors, and exact algebra against plain computations; all vectors are made up."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from alertlake.llm import characteristic, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, n int"


def rows_of(vectors):
    return [(i, v, "own", 1) for i, v in enumerate(vectors)]


def plain_polynomial(matrix):
    """Coefficients by the traces of powers (Faddeev and LeVerrier), lowest power first."""
    n = len(matrix)
    step, found = [[Fraction(0)] * n for _ in range(n)], [Fraction(1)]
    for k in range(1, n + 1):
        shifted = [[step[i][j] + found[-1] * (i == j) for j in range(n)] for i in range(n)]
        step = [[sum(matrix[i][m] * shifted[m][j] for m in range(n)) for j in range(n)] for i in range(n)]
        found.append(-sum(step[i][i] for i in range(n)) / k)
    return [int(c) for c in reversed(found)]


@pytest.mark.parametrize("rank", [1, 3, 6])
def test_characteristic_polynomial_is_exact(rank):
    rng = random.Random(rank)
    factor = [[rng.randint(-10**6, 10**6) * (rng.random() < 0.6) for _ in range(rank)] for _ in range(6)]
    matrix = [[sum(a * b for a, b in zip(x, y)) for y in factor] for x in factor]
    moduli = characteristic.primes(characteristic.coefficient_bits(matrix))
    assert len(set(moduli)) == len(moduli) and all(pow(2, p - 1, p) == 1 for p in moduli)
    found = characteristic.combine({p: characteristic.residue(matrix, p) for p in moduli})
    assert found == plain_polynomial(matrix)
    pairs = characteristic.largest_pairs(matrix, found, 8)
    values = np.linalg.eigvalsh(np.array(matrix, float))[::-1]
    assert len(pairs) <= rank and np.allclose([r for r, _ in pairs], values[: len(pairs)], rtol=1e-9)
    for root, vector in pairs:
        assert np.allclose(np.array(matrix, float) @ vector, root * vector, atol=1e-9 * values[0])


def test_equal_and_nearly_equal_roots():
    equal = [[5, 0, 0, 0], [0, 5, 0, 0], [0, 0, 5, 0], [0, 0, 0, 1]]
    found = characteristic.largest_pairs(equal, plain_polynomial(equal), 4)
    assert [r for r, _ in found] == [5, 5, 5, 1]
    vectors = np.array([v for _, v in found])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15)
    size = 10**24
    near = [[size, 1, 0], [1, size, 0], [0, 0, 7]]
    vectors = [v for _, v in characteristic.largest_pairs(near, plain_polynomial(near), 3)]
    assert np.allclose(np.abs(vectors), [[math.sqrt(0.5)] * 2 + [0], [math.sqrt(0.5)] * 2 + [0], [0, 0, 1]], atol=1e-15)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(0, 0.1, (900, 12)) * np.linspace(1, 2, 12)).astype(np.float32)
    good[:, 5] = 0.25
    good[:300] = good[0]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [0.5] * 7]
    vectors = spark.createDataFrame(rows_of([*good.tolist(), *odd]), SCHEMA).repartition(5)
    got = whitening.whitened_rows(vectors).collect()
    x = np.floor(1024 * good.astype(float)).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.zeros((n, 8))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == ((n * x[r.vec_id] - sums) ** 2).sum() and r.identity_error < 1e-12
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
    assert len(got) == 8 * n
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-9) and np.allclose(np.abs((found * want).sum(axis=0)), n)


def test_vectors_without_variance_or_of_great_length(spark):
    frame = spark.createDataFrame(rows_of([[1.0, 2.0]] * 3), SCHEMA)
    assert whitening.whitened_rows(frame).count() == whitening.whitened_rows(frame.limit(0)).count() == 0
    large = whitening.whitened_rows(spark.createDataFrame(rows_of([[1e30, 2.0], [-1e30, 2.0], [0.0, 2.5]]), SCHEMA)).collect()
    by_place = {(r.vec_id, r.component): abs(r.whitened) for r in large}
    assert by_place[0, 1] == pytest.approx(math.sqrt(1.5)) and by_place[2, 2] == pytest.approx(math.sqrt(2))
    assert {r.deviation for r in large if r.vec_id < 2} == {None}

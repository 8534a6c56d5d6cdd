"""Whitening against plain linear algebra, with repeated, odd and repeated-root vectors."""

from __future__ import annotations

import numpy as np
import pytest

from linetally.llm import whitening


def _rows(vectors) -> list[tuple]:
    return [(k, v if v is None else [x if x is None else float(x) for x in v], 1.5) for k, v in enumerate(vectors)]


SCHEMA = "vec_id long, embedding array<float>, whitened double"


def _check(spark, vectors, size: int, most: int = 16) -> None:
    df = spark.createDataFrame(_rows(vectors), SCHEMA).repartition(3)
    got = whitening.whiten_vectors(df, most=most).collect()
    usable = {k: [int(np.floor(np.float64(np.float32(x)) * 64)) + 1_000_000 for x in v] for k, v in enumerate(vectors)
              if v is not None and len(v) == size and all(x is not None and abs(x) * 64 < whitening.TOO_LARGE for x in v)}
    fitted = np.array(sorted(set(map(tuple, usable.values()))), float)
    n, mean = len(fitted), fitted.mean(0)
    covariance = (fitted - mean).T @ (fitted - mean) / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    many = min(most, int((values > 1e-9 * values[0]).sum()))
    found = {k: np.zeros(many) for k in usable}
    assert len(got) == many * len(usable)
    for r in got:
        x = usable[r.vec_id]
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x, fitted.sum(0), strict=True))
        assert r.explained == pytest.approx(values[r.component - 1] / covariance.trace(), rel=1e-9)
        found[r.vec_id][r.component - 1] = r.whitened
    # Over distinct vectors, whitened values have the identity as covariance and keep lengths under the components' inverse.
    distinct = np.array(list({tuple(usable[k]): found[k] for k in usable}.values()))
    assert distinct.T @ distinct / n == pytest.approx(np.eye(many), abs=1e-9)
    place = {tuple(usable[k]): found[k] for k in usable}
    scores = np.array([place[tuple(int(v) for v in x)] for x in fitted])
    back = (fitted - mean).T @ scores / n  # covariance times component, over its root
    assert covariance @ back == pytest.approx(back * values[:many], rel=1e-7, abs=1e-7 * values[0])


def test_whitens_odd_and_repeated_vectors(spark):
    draw = np.random.default_rng(4)
    base = (draw.normal(size=(80, 20)) * np.linspace(3, 0.2, 20)).tolist()
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf"), *[0.0] * 19], [1.0] * 7, [1e30] * 20]
    _check(spark, base + base[:30] + odd + [base[0]] * 40, 20)


def test_repeated_roots_and_large_entries(spark):
    corners = [[s * 2.0 * (i == k) for i in range(6)] for k in range(6) for s in (1, -1)]
    _check(spark, corners, 6)
    draw = np.random.default_rng(1)
    _check(spark, (draw.normal(size=(30, 3)) * 1e5).tolist(), 3)


def test_fewer_directions_than_entries(spark):
    line = [[k * 1.0, k * 2.0, 5.0] for k in range(9)]
    _check(spark, line, 3)


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        assert whitening.whiten_vectors(spark.createDataFrame(_rows(vectors), SCHEMA)).count() == 0


def test_polynomial_has_exact_coefficients(spark):
    draw = np.random.default_rng(9)
    a = draw.integers(-50, 50, (7, 5)).astype(object)
    matrix = a @ a.T  # two roots are 0
    # Each coefficient follows from a trace, by exact division.
    want, power = [1], np.zeros((7, 7), object)
    for k in range(1, 8):
        power = matrix @ (power + want[-1] * np.eye(7, dtype=int).astype(object))
        want.append(-power.trace() // k)
    got = whitening.characteristic_polynomial(spark, matrix)
    assert got == want and got[-2:] == [0, 0]
    assert whitening.roots_beyond(got, 0) == 5


def test_roots_are_counted_as_often_as_they_occur():
    polynomial = [int(c) for c in np.poly([3, 3, 3, 2, 0])]
    assert [whitening.roots_beyond(polynomial, x) for x in (-1, 0, 1, 2, 3)] == [5, 4, 4, 3, 0]
    assert whitening.largest_roots(polynomial, 9, 4) == [48, 48, 48, 32]

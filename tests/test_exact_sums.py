"""Sums and means per label that do not depend on partitioning."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from conftest import points
from vecclass.operators import centroids as C
from vecclass.operators.exact_sums import whole_parts


def test_parts_add_up_to_the_number():
    values = np.array([[0.1, -1e17, 5e-324, 1.7976931348623157e308, 0.0, -(2.0**-40)]])
    total = [Fraction(0)] * values.shape[1]
    for power, parts in whole_parts(values):
        assert np.abs(parts).max() < 1 << 32
        total = [t + int(p) * Fraction(2) ** (32 * power) for t, p in zip(total, parts[0], strict=True)]
    assert total == [Fraction(v) for v in values[0]]


def test_sums_and_centroids_are_exact_for_any_partitioning(spark):
    rng = np.random.default_rng(1)
    rows = [(str(i % 3), tuple(rng.normal(size=3) * 10.0 ** rng.integers(-10, 18, 3))) for i in range(600)]
    rows += [("huge", (1e17, 1e-10, -1e300)), ("huge", (1.0, 1.0, 1.0)), ("huge", (-1e17, 0.0, 1e300)), ("zero", (0.0, 0.0, 0.0))]
    want = {}
    for label, vector in rows:
        n, sums = want.get(label, (0, [Fraction(0)] * 3))
        want[label] = n + 1, [s + Fraction(v) for s, v in zip(sums, vector, strict=True)]
    for n_parts in (1, 7, 50):
        df = points(spark, rows).repartition(n_parts)
        assert {r.label: (r.n, r.sums) for r in C.class_vector_sums(df, 3).collect()} == {
            label: (n, [float(s) for s in sums]) for label, (n, sums) in want.items()
        }
        assert {r.label: (r.n, r.centroid) for r in C.class_centroids(df, 3).collect()} == {
            label: (n, [float(s / n) for s in sums]) for label, (n, sums) in want.items()
        }


def test_long_vectors_and_empty_tables(spark):
    df = points(spark, [("a", np.arange(5000.0)), ("a", np.ones(5000)), ("b", np.zeros(5000))])
    got = {r.label: r.sums for r in C.class_vector_sums(df, 5000).collect()}
    assert got == {"a": [i + 1.0 for i in range(5000)], "b": [0.0] * 5000}
    assert C.class_centroids(df.limit(0), 5000).collect() == []


def test_numbers_that_are_not_finite_are_an_error(spark):
    with pytest.raises(Exception, match="finite"):
        C.class_vector_sums(points(spark, [("a", (1.0, float("nan")))]), 2).collect()

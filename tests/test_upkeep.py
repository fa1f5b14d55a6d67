"""Drift of arriving values against NumPy, and ties between old and new neighbours."""

from __future__ import annotations

import numpy as np
import pytest

from vecclass.operators import drift
from vecclass.operators.drift import value_drift
from vecclass.plans.upkeep import nearest_of_both

POINTS = "features array<double>"


def _gap(a, b):
    """Largest difference of the two cumulative shares over all values."""
    x = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), x, "right") / len(a) - np.searchsorted(np.sort(b), x, "right") / len(b)).max()


def test_drift_of_many_equal_values(spark):
    # Made-up sites: one holds a third of all arrivals' values at zero, one only a single point.
    rng = np.random.default_rng(3)
    known = np.round(rng.normal(size=(400, 2)), 1)
    sites = {"a": np.where(rng.random((300, 2)) < 0.6, 0.0, rng.normal(1, 1, (300, 2))), "b": np.array([[5.0, -0.0]])}
    arrived = spark.createDataFrame([(s, v.tolist()) for s, rows in sites.items() for v in rows], "site string, " + POINTS)
    got = {(r.site, r.pos): r for r in value_drift(spark.createDataFrame([(v.tolist(),) for v in known], POINTS), arrived, "site", 2).collect()}
    assert len(got) == 4
    for (site, pos), row in got.items():
        mine, usual = sites[site][:, pos], known[:, pos]
        assert row.n == len(mine)
        assert row.drift == pytest.approx(_gap(mine, usual))
        assert row["shift"] == pytest.approx((mine.mean() - usual.mean()) / (usual.max() - usual.min()))


def test_drift_at_the_edges(spark):
    same = spark.createDataFrame([("a", [1.0]), ("a", [1.0])], "site string, " + POINTS)
    row = value_drift(same.select("features"), same, "site", 1).first()
    assert (row.n, row.drift) == (2, 0.0) and np.isnan(row["shift"])
    assert value_drift(same.select("features"), same.where("false"), "site", 1).isEmpty()
    assert np.isnan(value_drift(same.where("false").select("features"), same, "site", 1).first().drift)


def test_old_neighbours_win_ties(spark):
    schema = "query_id long, train_id long, label string, dist double, rank int"
    old = spark.createDataFrame([(1, 9, "a", 1.0, 1), (1, 10, "b", 2.0, 2)], schema)
    new = spark.createDataFrame([(1, 3, "c", 1.0, 1), (1, 4, "d", 1.5, 2), (2, 3, "c", 0.0, 1)], schema)
    got = nearest_of_both(old, new, 2).select("query_id", "label", "rank").collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1), (1, "c", 2), (2, "c", 1)]


def test_no_range_of_values_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(drift, "RANGE_VALUES", 200, raising=False)
    staged, stage = [], drift.stage
    monkeypatch.setattr(drift, "stage", lambda df, name: staged.append(stage(df, name)) or staged[-1])
    known = spark.createDataFrame([(v.tolist(),) for v in np.random.default_rng(5).normal(size=(4_000, 2))], POINTS)
    arrived = known.limit(100).selectExpr("'a' AS site", "features")
    assert value_drift(known, arrived, "site", 2).count() == 2
    assert max(r["count"] for r in staged[0].groupBy("_part").count().collect()) < 600

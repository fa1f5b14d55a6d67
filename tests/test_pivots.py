"""The pruned search gives the rows of a full comparison, ties included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import points
from vecclass.operators import neighbors, pivots

DIM = 4


def _clustered(n, seed, groups=12):
    rng = np.random.default_rng(seed)
    return np.round(rng.normal(size=(groups, DIM))[np.arange(n) % groups] * 20 + rng.normal(size=(n, DIM)), 1)


def _brute(train, queries, k):
    out = []
    for q, x in enumerate(queries):
        d = np.sqrt(sum((x[j] - train[:, j]) ** 2 for j in range(DIM)))
        out += [(q, int(t), float(d[t]), r) for r, t in enumerate(np.lexsort((np.arange(len(train)), d))[:k], 1)]
    return sorted(out)


def _rows(found):
    return sorted((r.query_id, r.train_id, r.dist, r.rank) for r in found.collect())


@pytest.mark.parametrize("k", [1, 5, 40])
def test_equals_full_comparison(spark, scratch, monkeypatch, k):
    monkeypatch.setattr(pivots, "PART_POINTS", 30)
    monkeypatch.setattr(pivots, "PART_QUERIES", 7)
    train, queries = _clustered(900, 1), _clustered(60, 2)
    train[100:300] = train[7]  # one vector many times over
    queries[:20] = train[7]
    index = pivots.write_index(points(spark, [("a", v) for v in train]), f"{scratch}/index", DIM)
    found, compared = pivots.search_index(index, points(spark, [(None, v) for v in queries]), k)
    assert _rows(found) == _brute(train, queries, k)
    assert compared < 900 * 60


def test_fewer_points_than_asked_for_and_no_queries(spark, scratch):
    train = points(spark, [("a", [1, 2, 3, 4]), ("b", [1, 2, 3, 5])])
    index = pivots.write_index(train, f"{scratch}/index", DIM)
    assert [r.train_id for r in pivots.search_index(index, train.where("id = 1"), 5)[0].orderBy("rank").collect()] == [1, 0]
    assert pivots.search_index(index, train.limit(0), 5)[0].count() == 0
    with pytest.raises(ValueError, match="empty"):
        pivots.write_index(train.limit(0), f"{scratch}/other", DIM)


def test_share_of_pairs_falls_as_the_table_grows(spark, scratch):
    queries = points(spark, [(None, v) for v in _clustered(50, 3, 40)])
    shares = []
    for n in (400, 6_400):
        index = pivots.write_index(points(spark, [("a", v) for v in _clustered(n, 4, 40)]), f"{scratch}/{n}", DIM)
        shares.append(pivots.search_index(index, queries, 5)[1] / (n * 50))
    assert shares[1] < shares[0] / 2


def test_a_later_search_opens_only_the_shelves_it_needs(spark, scratch, monkeypatch):
    monkeypatch.setattr(pivots, "SHELF_CELLS", 2)
    train = _clustered(3_000, 5)
    pivots.write_index(points(spark, [("a", v) for v in train]), f"{scratch}/index", DIM)
    index = pivots.read_index(spark, f"{scratch}/index")
    opened = []
    look = pivots._look
    monkeypatch.setattr(pivots, "_look", lambda index, sent, *a: opened.extend(r.cell // 2 for r in sent.collect()) or look(index, sent, *a))
    found, _ = pivots.search_index(index, points(spark, [(None, train[0])]), 5)
    assert _rows(found) == _brute(train, train[:1], 5)
    assert len(set(opened)) < index.points.select("shelf").distinct().count() / 2


def test_large_query_tables_use_the_index(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_BROADCAST_QUERIES", 10)
    train, queries = _clustered(500, 6), _clustered(40, 7)
    found = neighbors.knn_join(points(spark, [(None, v) for v in queries]), points(spark, [("a", v) for v in train]), 3, DIM)
    assert _rows(found) == _brute(train, queries, 3)
    assert found.where(F.col("label") != "a").count() == 0


def test_queries_travel_only_to_cells_that_can_hold_a_neighbour(spark, scratch, monkeypatch):
    rng = np.random.default_rng(8)
    train = np.repeat(rng.normal(size=(400, DIM)), 10, axis=0)  # ten of each, so the nearest are at distance 0
    table = points(spark, [("a", v) for v in train])
    index = pivots.write_index(table, f"{scratch}/index", DIM)
    sent = []
    look = pivots._look
    monkeypatch.setattr(pivots, "_look", lambda index, rows, *a: sent.append(rows.count()) or look(index, rows, *a))
    found, _ = pivots.search_index(index, table, 5)
    assert found.where("dist > 0").count() == 0
    assert sum(sent) < 1.5 * len(train)


def test_a_query_travels_at_most_once_to_every_shelf(spark, scratch, monkeypatch):
    rng = np.random.default_rng(9)
    train, queries = rng.normal(size=(3_000, DIM)), 3 * rng.normal(size=(50, DIM))  # neighbours lie in many cells
    index = pivots.write_index(points(spark, [("a", v) for v in train]), f"{scratch}/index", DIM)
    sent = []
    look = pivots._look
    monkeypatch.setattr(pivots, "_look", lambda index, rows, *a: sent.extend(r.id for r in rows.collect()) or look(index, rows, *a))
    found, _ = pivots.search_index(index, points(spark, [(None, v) for v in queries]), 40)
    assert _rows(found) == _brute(train, queries, 40)
    assert np.bincount(sent).max() <= index.points.select("shelf").distinct().count()

"""Exact search against a NumPy brute force, independence from blocking, and plan shape."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import points
from vecclass.operators import centroids as C
from vecclass.operators import neighbors as N
from vecclass.plans.models import KnnClassifier, NearestCentroidClassifier


def brute_knn(train, queries, k):
    """Nearest k per query by (distance, id), distances summed in dimension order."""
    out = {}
    for qid, qv in queries:
        ds = []
        for tid, label, tv in train:
            acc = 0.0
            for a, b in zip(qv, tv):
                acc += (a - b) * (a - b)
            ds.append((float(np.sqrt(acc)), tid, label))
        ds.sort()
        out[qid] = [(tid, label) for _, tid, label in ds[:k]]
    return out


def _random_points(rng, n, dim, labels, grid):
    return [(labels[rng.integers(len(labels))], tuple(rng.integers(0, grid, dim).tolist())) for _ in range(n)]


@settings(max_examples=6, deadline=None)
@given(
    seed=st.integers(0, 10_000),
    k=st.integers(1, 7),
    blocks=st.sampled_from([1, 3, 50]),
    broadcast=st.booleans(),
)
def test_knn_join_matches_brute_force(spark, seed, k, blocks, broadcast):
    rng = np.random.default_rng(seed)
    # Coordinates on a small grid make equal distances common, so tie rules are exercised.
    train_rows = _random_points(rng, 60, 3, ["a", "b", "10", "2"], 4)
    query_rows = _random_points(rng, 12, 3, ["a"], 4)
    train, queries = points(spark, train_rows), points(spark, query_rows, start=1000)
    got = N.knn_join(
        queries.select("id", "features"),
        train,
        k,
        3,
        train_block_rows=blocks,
        query_block_rows=5,
        broadcast_queries=broadcast,
    )
    rows = got.orderBy("query_id", "rank").collect()
    have = {}
    for r in rows:
        have.setdefault(r.query_id, []).append((r.train_id, r.label))
    want = brute_knn(
        [(i, lab, v) for i, (lab, v) in enumerate(train_rows)],
        [(1000 + i, v) for i, (_, v) in enumerate(query_rows)],
        k,
    )
    assert have == want
    assert all(r.rank == i % k + 1 for i, r in enumerate(rows)) or k > 60


def test_search_does_not_depend_on_blocking(spark):
    rng = np.random.default_rng(7)
    train = points(spark, [(str(rng.integers(5)), tuple(rng.normal(size=4))) for _ in range(300)])
    queries = points(spark, [("q", tuple(rng.normal(size=4))) for _ in range(40)], start=10_000).select("id", "features")
    a = N.knn_join(queries, train, 5, 4, train_block_rows=1000, broadcast_queries=False).collect()
    b = N.knn_join(queries, train, 5, 4, train_block_rows=7, query_block_rows=3, broadcast_queries=False).collect()
    c = N.knn_join(queries, train.repartition(13), 5, 4, train_block_rows=11, broadcast_queries=True).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) == sorted(map(tuple, c))


def test_rank_neighbors_numbers_every_pair(spark):
    train = points(spark, [("a", (0,)), ("b", (1,)), ("c", (1,)), ("d", (3,))])
    queries = points(spark, [("q", (1,))], start=9).select("id", "features")
    got = [(r.train_id, r.rank) for r in N.rank_neighbors(queries, train, 1).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2), (0, 3), (3, 4)]


def test_knn_join_plans_a_group_limit(spark):
    train = points(spark, [("a", (0,)), ("b", (1,))])
    queries = points(spark, [("q", (1,))], start=9).select("id", "features")
    plan = N.knn_join(queries, train, 5, 1)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_nearest_centroid_does_not_shuffle_the_points(spark):
    train = points(spark, [("a", (0,)), ("b", (4,))])
    queries = points(spark, [("q", (1,)), ("q", (3,))], start=9)
    cents = C.class_centroids(train, 1)
    out = C.nearest_centroid(queries, cents, 1)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert "Exchange" not in plan
    assert [r.prediction for r in out.orderBy("id").collect()] == ["a", "b"]


def test_many_centroids_give_the_same_result(spark, monkeypatch):
    train = points(spark, [("b", (0,)), ("a", (4,)), ("c", (9,))])
    queries = points(spark, [("q", (2,)), ("q", (3,)), ("q", (8,))], start=9)
    cents = C.class_centroids(train, 1)
    few = C.nearest_centroid(queries, cents, 1).select("id", "prediction", "dist").orderBy("id").collect()
    monkeypatch.setattr(C, "MAX_CENTROID_BYTES", 8)
    many = C.nearest_centroid(queries, cents, 1).select("id", "prediction", "dist").orderBy("id").collect()
    assert few == many
    assert [r.prediction for r in few] == ["a", "a", "c"]


def test_vectors_of_thousands_of_numbers(spark):
    train = points(spark, [("a", (0.0,) * 3000), ("b", (1.0,) * 3000)])
    queries = points(spark, [("q", (0.9,) * 3000)], start=9)
    cents = C.class_centroids(train, 3000)
    assert C.nearest_centroid(queries, cents, 3000).first().prediction == "b"
    nearest = {r.label: r.dist for r in C.centroid_distances(queries, cents, 3000).collect()}
    assert nearest["b"] < nearest["a"]


def test_a_group_with_huge_values_leaves_no_trace_in_its_own_centroids(spark, monkeypatch):
    rows = [
        (1, 1, "a", [1e17]),
        (2, 1, "a", [1.0]),
        (3, 2, "a", [1.0]),
        (4, 2, "b", [9.0]),
        (5, 3, "b", [9.0]),
        (6, 1, "b", [8.0]),
    ]
    pts = spark.createDataFrame(rows, "id long, run long, label string, features array<double>")

    def scores():
        return {r.run: (r.n_correct, r.n_total) for r in C.leave_one_group_out(pts, "run", 1).collect()}

    # Without run 1: a = 1, b = 9.  Without run 2: a = 5e16, b = 8.5.  Without run 3: a = 3e16, b = 8.5.
    want = {1: (2, 3), 2: (1, 2), 3: (1, 1)}
    assert scores() == want
    monkeypatch.setattr(C, "_SUM_ROWS", 1)
    monkeypatch.setattr(C, "GROUP_POINTS", 1)
    assert scores() == want


@pytest.mark.parametrize("label, features", [("a", [1.0]), ("a", [1.0, None]), ("a", [1.0, float("nan")]), ("a", None), (None, [1.0, 2.0])])
def test_unusable_points_are_an_error(spark, label, features):
    schema = "id long, label string, features array<double>"
    good = spark.createDataFrame([(1, "a", [0.0, 0.0]), (2, "b", [1.0, 1.0])], schema)
    bad = spark.createDataFrame([(3, label, features)], schema)
    for model in (KnnClassifier(1, 2), NearestCentroidClassifier(2)):
        with pytest.raises(Exception, match="unusable vector|has no label"):
            model.fit(good.unionByName(bad))
        if label:
            with pytest.raises(Exception, match="2 finite numbers"):
                model.fit(good).transform(bad).collect()


def test_one_very_long_vector_does_not_widen_the_search(monkeypatch):
    import pyarrow as pa

    rng = np.random.default_rng(5)
    t, q = rng.normal(size=(2000, 8)), rng.normal(size=(50, 8))
    t[7] = 1e10
    measured = []
    exact = N._exact_pairs
    monkeypatch.setattr(N, "_exact_pairs", lambda *a: measured.append(len(a[2])) or exact(*a))
    train = pa.table({"id": np.arange(2000), "label": ["a"] * 2000, "features": list(t)})
    got = N.nearest_in_block(train, pa.table({"id": np.arange(50), "features": list(q)}), 5, 8, 0)
    want = np.argsort(((q[:, None] - t[None]) ** 2).sum(axis=2), axis=1)[:, :5]
    assert got.column("train_id").to_numpy().reshape(50, 5).tolist() == want.tolist()
    assert sum(measured) < 50 * 10


def test_empty_training_set_is_an_error(spark):
    queries = points(spark, [("q", (1,))]).select("id", "features")
    with pytest.raises(ValueError):
        N.knn_join(queries, points(spark, []), 3, 1)


def test_block_search_estimate_keeps_exact_neighbours():
    import pyarrow as pa

    rng = np.random.default_rng(3)
    # Large offsets make the matrix-product estimate lose digits; near-equal
    # distances make the final order depend on them.
    t = rng.integers(0, 3, size=(400, 28)).astype(float) + 1e6
    q = rng.integers(0, 3, size=(30, 28)).astype(float) + 1e6
    train = pa.table({"id": np.arange(400), "label": [str(i % 7) for i in range(400)], "features": list(t)})
    queries = pa.table({"id": np.arange(30) + 10_000, "features": list(q)})
    got = N.nearest_in_block(train, queries, 6, 28, 0).to_pydict()
    want = brute_knn(
        [(i, str(i % 7), tuple(t[i])) for i in range(400)], [(10_000 + i, tuple(q[i])) for i in range(30)], 6
    )
    have = {}
    for qid, tid, lab in zip(got["query_id"], got["train_id"], got["label"]):
        have.setdefault(qid, []).append((tid, lab))
    assert have == want


def test_votes_for_many_k_match_separate_votes(spark):
    rng = np.random.default_rng(3)
    rows = [(q, r, int(rng.integers(99)), str(rng.integers(4))) for q in range(60) for r in range(1, 10 if q % 7 else 4)]
    neighbors = spark.createDataFrame(rows, "query_id long, rank int, train_id long, label string")
    got = {r.query_id: r.predictions for r in N.votes_by_k(neighbors, [1, 2, 5, 9]).collect()}
    for k in (1, 2, 5, 9):
        votes = N.neighbor_votes(neighbors.where(f"rank <= {k}"))
        assert {r.query_id: r.prediction for r in N.majority_vote(votes).collect()} == {q: p[k] for q, p in got.items()}


def test_ranking_moves_no_pairs_and_both_ways_agree(spark, monkeypatch):
    rng = np.random.default_rng(3)
    train = points(spark, [(f"c{i % 3}", v) for i, v in enumerate(rng.integers(0, 3, size=(300, 4)))])
    queries = points(spark, [(None, v) for v in rng.integers(0, 3, size=(20, 4))])
    ranked = N.rank_neighbors(queries, train, 4)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Join" not in plan
    monkeypatch.setattr(N, "MAX_BROADCAST_QUERY_BYTES", 100)
    other = N.rank_neighbors(queries, train, 4)
    assert ranked.count() == 6_000
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, other.collect()))

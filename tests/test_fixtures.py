"""Small hand-made inputs with known answers: clusters, disagreement, ties, normalisers, scoring."""

from __future__ import annotations

import math

import pytest

from conftest import points
from vecclass.operators import centroids as C
from vecclass.operators import evaluate as E
from vecclass.operators import features as FT
from vecclass.operators import neighbors as N
from vecclass.plans.models import KnnClassifier, NearestCentroidClassifier

TWO_CLUSTERS = [
    ("a", (0, 0)), ("a", (0, 2)), ("a", (2, 0)), ("a", (2, 2)),
    ("b", (10, 10)), ("b", (10, 12)), ("b", (12, 10)), ("b", (12, 12)),
]
TWO_CLUSTER_TESTS = [("a", (1, 1)), ("b", (11, 11)), ("b", (3, 4)), ("a", (0, 1))]


def _preds(df):
    return [r.prediction for r in df.orderBy("id").collect()]


def test_two_clusters_centroids(spark):
    cents = {r.label: (r.n, r.centroid) for r in C.class_centroids(points(spark, TWO_CLUSTERS), 2).collect()}
    assert cents == {"a": (4, [1.0, 1.0]), "b": (4, [11.0, 11.0])}


@pytest.mark.parametrize("k", [3, 5])
def test_two_clusters_predictions(spark, k):
    train, test = points(spark, TWO_CLUSTERS), points(spark, TWO_CLUSTER_TESTS)
    knn = KnnClassifier(k, 2).fit(train).transform(test)
    ncc = NearestCentroidClassifier(2).fit(train).transform(test)
    assert _preds(knn) == ["a", "b", "a", "a"]
    assert _preds(ncc) == ["a", "b", "a", "a"]
    acc = E.accuracy(test.select("id", "label"), knn).first()
    assert (acc.n_correct, acc.n_total, acc.accuracy) == (3, 4, 0.75)


def test_three_nearest_of_one_point(spark):
    train, test = points(spark, TWO_CLUSTERS), points(spark, TWO_CLUSTER_TESTS)
    nb = N.knn_join(test.where("id = 2").select("id", "features"), train, 3, 2).orderBy("rank").collect()
    assert [r.train_id for r in nb] == [3, 1, 2]
    assert [r.dist for r in nb] == pytest.approx([math.sqrt(5), math.sqrt(13), math.sqrt(17)])
    assert [r.rank for r in nb] == [1, 2, 3]


def test_k_larger_than_training_lets_all_vote(spark):
    train, test = points(spark, TWO_CLUSTERS), points(spark, TWO_CLUSTER_TESTS)
    assert _preds(KnnClassifier(100, 2).fit(train).transform(test)) == ["a", "a", "a", "a"]


def test_classifiers_disagree(spark):
    train = points(spark, [("a", (0,)), ("a", (1,)), ("a", (20,)), ("b", (14,)), ("b", (15,)), ("b", (16,))])
    test = points(spark, [(None, (19,))])
    assert _preds(KnnClassifier(1, 1).fit(train).transform(test)) == ["a"]
    assert _preds(KnnClassifier(3, 1).fit(train).transform(test)) == ["b"]
    assert _preds(NearestCentroidClassifier(1).fit(train).transform(test)) == ["b"]


def test_ties(spark):
    train = points(spark, [("b", (1,)), ("a", (-1,))])
    test = points(spark, [(None, (0,))])
    assert _preds(KnnClassifier(1, 1).fit(train).transform(test)) == ["b"]
    assert _preds(KnnClassifier(2, 1).fit(train).transform(test)) == ["a"]
    assert _preds(NearestCentroidClassifier(1).fit(train).transform(test)) == ["a"]


def test_vote_ties_use_binary_string_order(spark):
    train = points(spark, [("2", (1,)), ("10", (-1,))])
    test = points(spark, [(None, (0,))])
    assert _preds(KnnClassifier(2, 1).fit(train).transform(test)) == ["10"]


def test_duplicates_and_self_matches_vote(spark):
    train = points(spark, [("x", (5,)), ("x", (5,)), ("y", (4,)), ("y", (4.5,)), ("y", (6,))])
    test = points(spark, [(None, (5,))])
    nb = N.knn_join(test.select("id", "features"), train, 3, 1).orderBy("rank").collect()
    assert [(r.train_id, r.dist) for r in nb] == [(0, 0.0), (1, 0.0), (3, 0.5)]


def test_l2_normalize(spark):
    df = points(spark, [("a", (3, 4)), ("a", (0, 0)), ("a", (-2, 0))])
    got = [r.features for r in FT.l2_normalize(df, 2).orderBy("id").collect()]
    assert got[0] == [0.6000000000000001, 0.8]
    assert all(math.isnan(x) for x in got[1])
    assert got[2] == [-1.0, 0.0]


def test_mean_range_normalize(spark):
    df = points(spark, [("a", (0, 10, 7)), ("b", (1, 20, 7)), ("c", (5, 30, 7))])
    got = [r.features for r in FT.mean_range_normalize(df, 3).orderBy("id").collect()]
    assert [g[:2] for g in got] == [[-0.4, -0.5], [-0.2, 0.0], [0.6, 0.5]]
    assert all(math.isnan(g[2]) for g in got)
    filled = [r.features[2] for r in FT.mean_range_normalize(df, 3, fill=0.0).collect()]
    assert filled == [0.0, 0.0, 0.0]


def test_training_statistics_applied_to_test_data(spark):
    train = points(spark, [("a", (0,)), ("a", (10,))])
    test = points(spark, [("a", (20,))])
    got = FT.mean_range_normalize(test, 1, stats=FT.stats_row(train, 1)).first().features
    assert got == [1.5]


def test_scale_keeps_nulls_and_lengths(spark):
    df = spark.createDataFrame(
        [(0, [1.0, None, float("inf")]), (1, None), (2, [])], "id long, features array<double>"
    )
    got = {r.id: r.features for r in FT.scale_vectors(df, 0.5).collect()}
    assert got[0][:2] == [0.5, None] and got[0][2] == float("inf")
    assert got[1] is None and got[2] == []


@pytest.mark.parametrize(
    "truth,preds,expected",
    [
        (["a", "b", "a", "b"], ["a", "b", "b"], 0.5),
        (["a"], ["a", "b"], 1.0),
        (["1"], ["1.0"], 0.0),
    ],
)
def test_accuracy(spark, truth, preds, expected):
    t = spark.createDataFrame(list(enumerate(truth)), "id long, label string")
    p = spark.createDataFrame(list(enumerate(preds)), "id long, prediction string")
    assert E.accuracy(t, p).first().accuracy == expected


def test_accuracy_of_empty_truth_is_nan(spark):
    t = spark.createDataFrame([], "id long, label string")
    p = spark.createDataFrame([(0, "a")], "id long, prediction string")
    row = E.accuracy(t, p).first()
    assert row.n_total == 0 and math.isnan(row.accuracy)


def test_invalid_arguments(spark):
    with pytest.raises(ValueError):
        KnnClassifier(0)
    empty = points(spark, [])
    with pytest.raises(ValueError):
        KnnClassifier(5, 2).fit(empty)
    with pytest.raises(ValueError):
        NearestCentroidClassifier(2).fit(empty)

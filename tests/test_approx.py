"""The approximate vote stays within its error bound of the exact vote."""

from __future__ import annotations

import os

from vecclass.operators.approx import knn_predict_approx
from vecclass.plans import tables


def test_approximate_vote_agrees_with_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {r.point_id: (r.label, r.prediction) for r in tables.knn_predict(spark, folder).collect()}
    approx = {r.point_id: (r.label, r.prediction) for r in tables.knn_predict_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[p][0] == exact[p][0] for p in exact)
    same = sum(approx[p][1] == exact[p][1] for p in exact)
    assert same >= 0.95 * len(exact)
    labelled = [p for p in exact if exact[p][0] is not None]
    acc_exact = sum(exact[p][1] == exact[p][0] for p in labelled) / len(labelled)
    acc_approx = sum(approx[p][1] == approx[p][0] for p in labelled) / len(labelled)
    assert acc_approx >= acc_exact - 0.02


def test_queries_in_sparse_cells_still_get_an_answer(spark):
    # Both class means lie far from their own points, so the nearest cell of a query may be empty.
    rows = [(i, "a" if i % 2 else "b", [10.0 * (i % 4), float(i)]) for i in range(12)]
    train = spark.createDataFrame(rows, "id long, label string, features array<double>")
    queries = spark.createDataFrame([(100 + i, None, [5.0 * i, 3.0]) for i in range(6)], "id long, label string, features array<double>")
    assert knn_predict_approx(queries, train, k=9, dim=2, probes=1).count() == 6

"""Reviews by nearest neighbours against NumPy, arriving text files, and the saved model."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecclass.plans import text
from vecclass.plans.models import KnnClassifier
from vecclass.sources.points import query_points, read_table, training_points
from vecclass.streaming import text_files


def _others(train, x, skip=None):
    """Distance and place of the 5 nearest rows of ``train``, which is in id order."""
    d = np.sqrt(((x - train) ** 2).sum(axis=1))
    order = np.argsort(d, kind="stable")
    order = order[order != skip][:5]
    return d[order], order


def test_saved_model_predicts_the_same(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    model = KnnClassifier().fit(training_points(read_table(spark, base, "train_points")))
    queries = query_points(read_table(spark, base, "query_points"))
    saved = model.save(f"{scratch}/model").transform(queries)
    assert sorted(map(tuple, saved.collect()), key=str) == sorted(map(tuple, model.transform(queries).collect()), key=str)


def test_text_stream_equals_the_batch_job(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    found = text_files.knn_predict_text_stream(spark, base).collect()
    places = text.L.parse_numbered(text._lines(spark, base, "test_lines")).select("id", "file_name", "line_no")
    want = text.knn_classify_text(spark, base).join(places, "id").select("file_name", "line_no", "label", "prediction")
    assert sorted(map(tuple, found)) == sorted(map(tuple, want.collect()))


def test_stopped_text_stream_goes_on_where_it_was(spark, scratch):
    # Made-up training lines and files.
    train = spark.createDataFrame([(0, "a", [0.0, 0.0]), (1, "b", [9.0, 9.0])], "id long, label string, features array<double>")
    landing = f"{scratch}/landing"
    os.mkdir(landing)

    def arrive(name, lines):
        with open(f"{scratch}/{name}", "w") as file:
            file.write("\n".join(lines))
        os.rename(f"{scratch}/{name}", f"{landing}/{name}")

    def run():
        lines = text_files.read_landing_folder(spark, landing, files_per_trigger=1)
        text_files.classify_arriving_lines(lines, train, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/checkpoint", k=1, dim=2)

    arrive("one.csv", ["a,0,1", "", "b,8,8", "b,x,8"])
    run()
    arrive("two.csv", ["c,1"])
    arrive("three.csv", ["b,0,0", "b,0,0"])
    run()
    run()
    name = F.element_at(F.split("file_name", "/"), -1)
    got = spark.read.parquet(f"{scratch}/out").select(name, "line_no", "label", "prediction").collect()
    assert sorted(map(tuple, got)) == [("one.csv", 1, "a", "a"), ("one.csv", 3, "b", "b"), ("three.csv", 1, "b", "a"), ("three.csv", 2, "b", "a")]
    bad = spark.read.parquet(f"{scratch}/bad").select(name, "line_no", "value", "reason").collect()
    assert sorted(map(tuple, bad)) == [("one.csv", 4, "b,x,8", "bad_field"), ("two.csv", 1, "c,1", "wrong_length")]

"""Cleaning and splitting text datasets, on lines made up for the tests and on the test tables."""

from __future__ import annotations

import math
import os

import pytest

from vecclass.plans import text
from vecclass.sources import lines as L


def _numbered(spark, values, dim):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return L.number_lines(L.parse_lines(spark.createDataFrame(rows, "file_name string, line_no long, value string"), dim))


def test_cleaning_unifies_labels_and_drops_repeats(spark):
    values = [" 7,1,-0", "7.0,1.0,0", "", "7.000e+00,1,2", "-0,1,2", "x ,1,2", "1e15,1,2", "7.5,1,2", "NaN,1,2", "7,1", "7,a,2", "7,1,NaN"]
    numbered = _numbered(spark, values, 2)
    kept = L.clean_lines(numbered).orderBy("id").collect()
    assert [(r.id, r.line) for r in kept] == [
        (0, "7,1.0,-0.0"),
        (2, "7,1.0,2.0"),
        (3, "0,1.0,2.0"),
        (4, "x,1.0,2.0"),
        (5, "1e15,1.0,2.0"),
        (6, "7.5,1.0,2.0"),
        (7, "NaN,1.0,2.0"),
    ]
    again = L.clean_lines(_numbered(spark, [r.line for r in kept], 2)).orderBy("id").collect()
    assert [r.line for r in again] == [r.line for r in kept]
    assert [(r.id, r.reason) for r in L.rejected(numbered).orderBy("id").collect()] == [
        (8, "wrong_length"),
        (9, "bad_field"),
        (10, "not_finite"),
    ]


def test_split_keeps_equal_vectors_together_and_meets_its_share(spark):
    values = [f"{i % 3},{i // 2}" for i in range(4000)] + ["1,0.0", "2,-0.0"]
    rows = L.split_lines(_numbered(spark, values, 1)).orderBy("id").collect()
    assert [r.value for r in rows] == values
    part = {}
    for r in rows:
        assert part.setdefault(float(r.value.split(",")[1]), r.part) == r.part
    assert abs(sum(p == "test" for p in part.values()) - 0.2 * len(part)) <= 2 * math.sqrt(len(part)) + 1
    other = L.split_lines(_numbered(spark, values, 1), seed=1).orderBy("id").collect()
    assert [r.part for r in other] != [r.part for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_return_each_usable_line(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    usable = {r.id for r in L.usable_lines(text._lines(spark, tables)).select("id").collect()}
    assert {r.id for r in text.split_train_test_text(spark, tables).collect()} == usable
    cleaned = [r.id for r in text.clean_text_datasets(spark, tables).where("dataset = 'train'").collect()]
    assert len(cleaned) == len(set(cleaned))
    assert set(cleaned) <= usable

"""Parsing, numbering and writing of labelled text."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import numpy as np
import pytest

from vecclass.functions.text import numbers_as_text
from vecclass.plans import jobs
from vecclass.sources import lines as L
from vecclass.sources.sinks import commit_folder, prediction_lines, write_predictions


def _lines(spark, values, name="f.csv"):
    rows = [(name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_parsing_rules(spark):
    values = [
        "1.000e+00,8.5e-01,-2",
        "a, 1.5 ,2",
        "a,1,2,,",
        "a",
        "a,NaN,1",
        "  \t",
        "a,,2",
        "label,x,y",
        " b,+3.,.5,-Infinity,Infinity",
        "c, 1",
        # A no-break space is not trimmed, so this field is not a number.
        "e,\u00a0 1",
        "d,1.5d",
    ]
    pts, rejects = L.read_labeled_lines(_lines(spark, values), dim=2)
    got = {r.line_no: (r.id, r.label, r.features) for r in pts.collect()}
    assert got[1] == (0, "1.000e+00", [0.85, -2.0])
    assert got[2] == (1, "a", [1.5, 2.0])
    assert got[3] == (2, "a", [1.0, 2.0])
    assert got[4] == (3, "a", [])
    assert got[5][1] == "a" and math.isnan(got[5][2][0]) and got[5][2][1] == 1.0
    assert got[9] == (7, " b", [3.0, 0.5, float("-inf"), float("inf")])
    assert got[10] == (8, "c", [1.0])
    bad = {r.line_no: (r.id, r.reason) for r in rejects.collect()}
    # The blank line 6 takes no id, so line 7 gets id 5.
    assert bad == {7: (5, "bad_field"), 8: (6, "bad_field"), 11: (9, "bad_field"), 12: (10, "bad_field")}


def test_line_faults_and_report(spark):
    values = ["a,1,2", "a,1", "a,NaN,2", "x,y,z", "", "a,1,2,3"]
    faults = {r.line_no: r.reason for r in L.bad_lines(_lines(spark, values), dim=2).collect()}
    assert faults == {2: "wrong_length", 3: "not_finite", 4: "bad_field", 6: "wrong_length"}
    rep = L.ingest_report(_lines(spark, values), dim=2).first()
    assert (rep.n_lines, rep.n_blank, rep.n_valid, rep.n_bad_field, rep.n_wrong_length, rep.n_not_finite) == (
        6, 1, 1, 1, 2, 1,
    )


def test_long_lines_do_not_overflow_the_parser(spark):
    values = ["a," + ",".join(["1.5"] * 5000), "b," + ",".join(["1.5"] * 4999) + ",x"]
    pts, rejects = L.read_labeled_lines(_lines(spark, values), dim=2)
    assert [len(r.features) for r in pts.collect()] == [5000]
    assert rejects.count() == 1


def test_row_index_follows_file_and_line_order_across_splits(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "w") as f:
        f.write("".join(f"{i}\n" for i in range(10)))
    with open(os.path.join(scratch, "b.txt"), "w") as f:
        f.write("".join(f"{i}\n" for i in range(10, 5000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        raw = L.read_text_lines(spark, scratch)
        numbered = L.number_lines(raw.withColumn("blank", L.is_blank("value")))
        rows = numbered.select("id", "value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 5000
    assert all(r.id == int(r.value) for r in rows)


def test_prediction_line_format(spark):
    df = spark.createDataFrame(
        [(0, "a", [1.0, 0.0001, 12345678.0, -0.5]), (1, "b", [0.0, -0.0, 1e7, 0.001])],
        "id long, prediction string, features array<double>",
    )
    got = {r.id: r.line for r in prediction_lines(df).collect()}
    assert got[0] == "(a,List(1.0, 1.0E-4, 1.2345678E7, -0.5))"
    assert got[1] == "(b,List(0.0, -0.0, 1.0E7, 0.001))"


def test_written_predictions_round_trip_in_id_order(spark, scratch):
    rows = [(i, str(i % 3), [float(i), i / 4.0]) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, prediction string, features array<double>").repartition(7)
    out = os.path.join(scratch, "preds")
    assert write_predictions(df, out) is True
    text = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as f:
                text += f.read().splitlines()
    assert text == [f"({i % 3},List({float(i)}, {i / 4.0}))" for i in range(200)]
    # A rerun leaves a complete folder as it is.
    assert write_predictions(df, out) is False


def test_existing_folder_not_written_by_a_run_is_refused(spark, scratch):
    target = os.path.join(scratch, "taken")
    os.makedirs(target)
    with open(os.path.join(target, "part-old"), "w") as f:
        f.write("old\n")
    with pytest.raises(FileExistsError):
        commit_folder(spark, target, lambda p: None)


def test_end_to_end_text_job(spark, scratch):
    train = os.path.join(scratch, "train")
    test = os.path.join(scratch, "test")
    os.makedirs(train)
    os.makedirs(test)
    with open(os.path.join(train, "t.txt"), "w") as f:
        f.write("a,0,0\na,0,2\na,2,0\na,2,2\nb,10,10\nb,10,12\nb,12,10\nb,12,12\n")
    with open(os.path.join(test, "q.txt"), "w") as f:
        f.write("a,1,1\nb,11,11\n\nb,3,4\na,0,1\nb,oops\n")
    knn_out, ncc_out = os.path.join(scratch, "knn"), os.path.join(scratch, "ncc")
    result = jobs.classify_text(
        L.read_text_lines(spark, train), L.read_text_lines(spark, test), knn_out, ncc_out, k=3, dim=2
    )
    got = {r.method: (r.n_correct, r.n_total) for r in result.collect()}
    # Four parseable test lines (the unparseable one is quarantined); three are right.
    assert got == {"knn": (3, 4), "ncc": (3, 4)}
    for out in (knn_out, ncc_out):
        assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_positional_join_pairs_rows_by_order(spark):
    from vecclass.sources.positions import positional_join

    left = spark.createDataFrame([(f"f{i:02d}", i, f"v{i}") for i in range(30)], "file string, n long, v string")
    right = spark.createDataFrame([(100 - i, f"w{i}") for i in range(25)], "k long, w string").repartition(4)
    got = positional_join(left, right, ["file", "n"], ["k"]).orderBy("id").collect()
    assert len(got) == 25
    # Right rows are ordered by k ascending, so row i of the right side is w(24 - i).
    assert [(r.v, r.w) for r in got[:3]] == [("v0", "w24"), ("v1", "w23"), ("v2", "w22")]


def test_attach_labels_keeps_vectors_without_a_label(spark):
    from vecclass.operators.evaluate import attach_labels

    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id long, features array<double>")
    labels = spark.createDataFrame([(1, "b")], "id long, label string")
    got = {r.id: r.label for r in attach_labels(vectors, labels).collect()}
    assert got == {0: None, 1: "b"}


def test_tab_separated_lines_with_the_label_last(spark):
    values = ["1.5\t2\ta", "3\t-4.0\tb\t", "x\t1\tc", "7\t d"]
    pts, rejects = L.read_labeled_lines(_lines(spark, values), dim=2, sep="\t", label_last=True)
    got = {r.line_no: (r.label, r.features) for r in pts.collect()}
    assert got == {1: ("a", [1.5, 2.0]), 2: ("b", [3.0, -4.0]), 4: (" d", [7.0])}
    assert [r.line_no for r in rejects.collect()] == [3]


def test_line_terminators_are_not_blank_space(spark):
    from vecclass.functions.text import is_blank, strip_trailing_commas

    df = spark.createDataFrame([(" \t",), ("\r",), ("b,1,2,\r",), ("b,1,,",)], "value string")
    got = df.select(is_blank("value"), strip_trailing_commas("value")).collect()
    assert [tuple(r) for r in got] == [(True, " \t"), (False, "\r"), (False, "b,1,2,\r"), (False, "b,1")]


def test_other_results_in_a_used_folder_are_refused(spark, scratch):
    import pytest
    from vecclass.sources.sinks import write_text_lines

    rows = [spark.createDataFrame([(0, "a"), (1, x)], "id long, line string") for x in ("b", "c")]
    assert write_text_lines(rows[0], f"{scratch}/out")
    assert not write_text_lines(rows[0], f"{scratch}/out")
    with pytest.raises(FileExistsError):
        write_text_lines(rows[1], f"{scratch}/out")


def _shortest_decimal(x: float) -> str:
    """Written from Python's shortest digits: plain from 0.001 to below 10^7, else with an exponent."""
    sign, digits, exponent = Decimal(repr(x)).as_tuple()
    if x == 0:
        return "-0.0" if sign else "0.0"
    text = "".join(map(str, digits)).rstrip("0")
    point = len(digits) + exponent
    if -3 < point <= 7:
        whole, rest = (text[:point].ljust(point, "0"), text[point:]) if point > 0 else ("0", "0" * -point + text)
        return "-" * sign + f"{whole}.{rest or '0'}"
    return "-" * sign + f"{text[0]}.{text[1:] or '0'}E{point - 1}"


def test_numbers_are_written_in_their_shortest_form(spark):
    rng = np.random.default_rng(5)
    values = [1e23, 2.0**-44, -1e23, 2e23, 0.0, -0.0, 0.001, 9999999.999999998, 1e7, 1e22, 0.1 + 0.2, 1 / 3, 1.7976931348623157e308]
    values += [2.0**e for e in range(-1000, 1000, 3)] + [float(f"{d}e{e}") for d in range(1, 10) for e in range(-300, 300, 7)]
    values += (rng.normal(size=5000) * 10.0 ** rng.integers(-6, 20, 5000)).tolist()
    df = spark.createDataFrame([(values,)], "features array<double>")
    got = df.select(numbers_as_text("features").alias("t")).first().t
    for text, value in zip(got, values, strict=True):
        shortest = _shortest_decimal(value)
        # Two decimals of the same length can stand for one number.
        assert text == shortest or (float(text) == value and len(text) == len(shortest)), shortest

"""The end-to-end text job: read labelled text, classify by kNN and nearest centroid, write, score.

``classify_text`` works on lines frames ``(file_name, line_no, value)``;
``run_text_job`` reads them from text files first.  Both write the kNN and the
nearest-centroid prediction lines to their own folders, each published whole or
not at all, and quarantine unparseable lines with file, line number and reason.
A rerun after a stop leaves complete folders as they are and writes the missing
ones.

Run from the command line::

    python -m vecclass.plans.jobs --train TRAIN_PATH --test TEST_PATH \\
        --knn-output KNN_DIR --ncc-output NCC_DIR [--k 5] [--quarantine DIR] \\
        [--dim 28] [--sep ','] [--label-last] [--min-partitions N]
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM
from vecclass.operators import evaluate as E
from vecclass.plans.models import KnnClassifier, NearestCentroidClassifier, method_rows
from vecclass.sources.lines import parse_numbered, read_text_lines
from vecclass.sources.sinks import stage, write_predictions, write_table


@dataclass
class ParsedText:
    """Numbered, parsed lines of one text input."""

    lines: DataFrame  # non-blank lines: id, file_name, line_no, value, label, parseable, features, fault

    @property
    def parsed(self) -> DataFrame:
        return self.lines.where(F.col("parseable"))

    @property
    def usable(self) -> DataFrame:
        return self.lines.where(F.col("fault").isNull()).select("id", "label", "features")

    @property
    def rejects(self) -> DataFrame:
        return self.lines.where(~F.col("parseable")).select(
            "file_name", "line_no", "id", "value", F.lit("bad_field").alias("reason")
        )


def parse_text(lines: DataFrame, dim: int = DEFAULT_DIM, sep: str = ",", label_last: bool = False) -> ParsedText:
    return ParsedText(parse_numbered(lines, dim, sep, label_last))


def knn_text_predictions(train: ParsedText, test: ParsedText, k: int = 5, dim: int = DEFAULT_DIM) -> DataFrame:
    """``id, label, prediction, features`` for test lines with a valid vector."""
    preds = KnnClassifier(k, dim).fit(train.usable).transform(test.usable)
    return preds.join(test.usable.select("id", "features"), "id")


def ncc_text_predictions(train: ParsedText, test: ParsedText, dim: int = DEFAULT_DIM) -> DataFrame:
    """``id, label, prediction, dist, features`` for test lines with a valid vector."""
    preds = NearestCentroidClassifier(dim).fit(train.usable).transform(test.usable)
    return preds.join(test.usable.select("id", "features"), "id")


def classify_text(
    train_lines: DataFrame,
    test_lines: DataFrame,
    knn_output: str | None,
    ncc_output: str | None,
    k: int = 5,
    quarantine_output: str | None = None,
    dim: int = DEFAULT_DIM,
    sep: str = ",",
    label_last: bool = False,
) -> DataFrame:
    """Classify every test line both ways, write both prediction folders and score them.

    Returns ``method, n_correct, n_total, accuracy`` with ``n_total`` the number of
    parseable test lines; test lines without a valid vector get no prediction and
    count as wrong.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    train = parse_text(train_lines, dim, sep, label_last)
    test = parse_text(test_lines, dim, sep, label_last)
    if quarantine_output:
        write_table(train.rejects.unionByName(test.rejects), quarantine_output, same=True)
    # Each prediction table is written once, then both saved as text and scored.
    knn = stage(knn_text_predictions(train, test, k, dim), "knn-text-predictions")
    ncc = stage(ncc_text_predictions(train, test, dim), "ncc-text-predictions")
    if knn_output:
        write_predictions(knn, knn_output)
    if ncc_output:
        write_predictions(ncc, ncc_output)
    truth = test.parsed.select("id", "label")
    return method_rows(knn=E.accuracy(truth, knn), ncc=E.accuracy(truth, ncc))


def run_text_job(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    knn_output: str,
    ncc_output: str,
    k: int = 5,
    quarantine_output: str | None = None,
    dim: int = DEFAULT_DIM,
    sep: str = ",",
    label_last: bool = False,
    min_partitions: int = -1,
) -> DataFrame:
    """Read training and test text files, in at least ``min_partitions`` partitions each, and run :func:`classify_text`."""
    return classify_text(
        read_text_lines(spark, train_path, min_partitions),
        read_text_lines(spark, test_path, min_partitions),
        knn_output,
        ncc_output,
        k,
        quarantine_output,
        dim,
        sep,
        label_last,
    )


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="kNN and nearest-centroid classification of labelled text files")
    p.add_argument("--train", required=True)
    p.add_argument("--test", required=True)
    p.add_argument("--knn-output", required=True)
    p.add_argument("--ncc-output", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--dim", type=int, default=DEFAULT_DIM, help="vector length a line must have")
    p.add_argument("--sep", default=",", help="field separator (default ',')")
    p.add_argument("--label-last", action="store_true", help="the label is the last field, not the first")
    p.add_argument("--min-partitions", type=int, default=-1, help="least number of partitions per text input")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("vecclass-text-job").getOrCreate()
    result = run_text_job(
        spark,
        args.train,
        args.test,
        args.knn_output,
        args.ncc_output,
        args.k,
        args.quarantine,
        args.dim,
        args.sep,
        args.label_last,
        args.min_partitions,
    )
    for row in result.collect():
        print(f"{row.method}: accuracy {row.accuracy} ({row.n_correct} of {row.n_total})")


if __name__ == "__main__":
    main()

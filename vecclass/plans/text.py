"""Jobs over the text-line tables ``train_lines`` and ``test_lines``.

Each table holds ``file_name, line_no, value``: one row per line of a labelled
text file.  Every function takes a Spark session and the folder holding the
tables and returns the job's result; quarantine and prediction folders are
written under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM
from vecclass.operators import centroids as C
from vecclass.operators import features as FT
from vecclass.plans import jobs
from vecclass.sources import lines as L
from vecclass.sources.points import read_table
from vecclass.sources.positions import positional_join as align
from vecclass.sources.sinks import prediction_lines, stage, write_predictions, write_table, write_text_lines
from vecclass.sources.workspace import new_folder

DIM = DEFAULT_DIM
K = 5


def _lines(spark: SparkSession, tables: str, name: str = "train_lines") -> DataFrame:
    return read_table(spark, tables, name).select("file_name", "line_no", "value")


def read_labeled_text(spark: SparkSession, tables: str) -> DataFrame:
    """Training lines as numbered labelled vectors; unparseable lines are quarantined."""
    points, rejects = L.read_labeled_lines(_lines(spark, tables), DIM)
    write_table(rejects, new_folder(spark, "train-lines-quarantine"))
    if points.isEmpty():
        raise ValueError("no parseable training line")
    return points.select("id", "file_name", "line_no", "label", "features")


def read_test_set(spark: SparkSession, tables: str) -> DataFrame:
    """Test lines as ``id, label, features``; unparseable lines are quarantined and leave id gaps."""
    points, rejects = L.read_labeled_lines(_lines(spark, tables, "test_lines"), DIM)
    write_table(rejects, new_folder(spark, "test-lines-quarantine"))
    return points.select("id", "label", "features")


def row_index(spark: SparkSession, tables: str) -> DataFrame:
    """Gap-free numbers for the non-blank training lines in file and line order."""
    places = _lines(spark, tables).select("file_name", "line_no", L.is_blank("value").alias("blank"))  # the text stays behind
    return L.number_lines(places).select("file_name", "line_no", "id")


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Training lines that cannot be classified, with the first reason; written to a quarantine table."""
    bad = L.bad_lines(_lines(spark, tables), DIM)
    out = new_folder(spark, "bad-lines")
    write_table(bad, out)
    return spark.read.parquet(out)


def ingest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per training file, lines counted by outcome."""
    return L.ingest_report(_lines(spark, tables), DIM)


def ncc_fit_text(spark: SparkSession, tables: str) -> DataFrame:
    """Class centroids learned straight from the training lines."""
    return C.class_centroids(L.usable_lines(_lines(spark, tables), DIM, numbered=False), DIM)


def feature_stats_text(spark: SparkSession, tables: str) -> DataFrame:
    """Per-dimension minimum, maximum and mean over the valid training lines."""
    return FT.feature_stats(L.usable_lines(_lines(spark, tables), DIM, numbered=False), DIM)


def mean_range_normalize_text(spark: SparkSession, tables: str) -> DataFrame:
    """Valid training lines normalised per dimension to (x - mean) / (max - min)."""
    return FT.mean_range_normalize(L.usable_lines(_lines(spark, tables), DIM), DIM)


def _parsed(spark: SparkSession, tables: str) -> tuple[jobs.ParsedText, jobs.ParsedText]:
    return jobs.parse_text(_lines(spark, tables), DIM), jobs.parse_text(_lines(spark, tables, "test_lines"), DIM)


def knn_classify_text(spark: SparkSession, tables: str) -> DataFrame:
    """5-nearest-neighbour predictions for the test lines, written as prediction lines; unparseable lines are quarantined."""
    train, test = _parsed(spark, tables)
    write_table(train.rejects.unionByName(test.rejects), new_folder(spark, "lines-quarantine"))
    preds = stage(jobs.knn_text_predictions(train, test, K, DIM), "knn-text-predictions")
    write_predictions(preds, new_folder(spark, "knn-predictions"))
    return preds.select("id", "label", "prediction")


def ncc_classify_text(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest-centroid predictions for the test lines, written as prediction lines; unparseable lines are quarantined."""
    train, test = _parsed(spark, tables)
    write_table(train.rejects.unionByName(test.rejects), new_folder(spark, "lines-quarantine"))
    preds = stage(jobs.ncc_text_predictions(train, test, DIM), "ncc-text-predictions")
    write_predictions(preds, new_folder(spark, "ncc-predictions"))
    return preds.select("id", "label", "prediction", "dist")


def write_predictions_text(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest-centroid predictions rendered as ``(prediction,List(v1, ...))`` lines and written in id order."""
    train, test = _parsed(spark, tables)
    rendered = stage(prediction_lines(jobs.ncc_text_predictions(train, test, DIM)), "ncc-prediction-lines")
    write_text_lines(rendered, new_folder(spark, "ncc-prediction-lines"))
    return rendered


def compare_classifiers_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main job over the text tables: both classifiers, both prediction folders, both accuracies."""
    return jobs.classify_text(
        _lines(spark, tables),
        _lines(spark, tables, "test_lines"),
        new_folder(spark, "knn-predictions"),
        new_folder(spark, "ncc-predictions"),
        K,
        new_folder(spark, "lines-quarantine"),
        DIM,
    )


def positional_join(spark: SparkSession, tables: str) -> DataFrame:
    """Both saved prediction folders lined up with the true test labels by position."""
    train, test = _parsed(spark, tables)
    order = ["file_name", "line_no"]
    paired, by = test.usable.select(F.col("id").alias("line"), "label"), ["line"]
    for name, predict in (("knn", jobs.knn_text_predictions), ("ncc", jobs.ncc_text_predictions)):
        folder = new_folder(spark, f"{name}-predictions")
        write_predictions(stage(predict(train, test, dim=DIM), f"{name}-text-predictions"), folder)
        saved = L.read_text_lines(spark, folder).select(
            *order, F.regexp_extract("value", r"^\(([^,]*),", 1).alias(f"{name}_prediction")
        )
        paired = align(paired, saved, by, order, name="pos").drop(*by, *order).withColumnRenamed("pos", "line")
    return paired.select(F.col("line").alias("pos"), "label", "knn_prediction", "ncc_prediction")


def clean_text_datasets(spark: SparkSession, tables: str, min_partitions: int = -1) -> DataFrame:
    """Training and test lines without broken or repeated ones and with one spelling per class, written as text."""
    cleaned = []
    for name in ("train", "test"):
        parsed = L.parse_lines(_lines(spark, tables, f"{name}_lines"), DIM)
        numbered = L.number_lines(parsed, min_partitions)
        write_table(L.rejected(numbered), new_folder(spark, f"{name}-lines-quarantine"))
        kept = stage(L.clean_lines(numbered), f"clean-{name}-lines")
        write_text_lines(kept, new_folder(spark, f"clean-{name}-text"))
        cleaned.append(kept.select(F.lit(name).alias("dataset"), "id", "label", "line"))
    return cleaned[0].unionAll(cleaned[1])


def split_train_test_text(spark: SparkSession, tables: str, test_share: float = 0.2, seed: int = 0) -> DataFrame:
    """Training lines split into separate training and test text folders, no vector on both sides."""
    numbered = L.number_lines(L.parse_lines(_lines(spark, tables), DIM))
    write_table(L.rejected(numbered), new_folder(spark, "split-quarantine"))
    parts = stage(L.split_lines(numbered, test_share, seed), "split-lines")
    for name in ("train", "test"):
        write_text_lines(parts.where(F.col("part") == name), new_folder(spark, f"split-{name}-text"), text="value")
    return parts.select("id", "label", "part")

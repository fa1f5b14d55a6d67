"""Scoring predictions against true labels.

Truth and predictions are separate tables keyed by id.  Scoring starts from the
truth and left-joins the predictions, so a missing prediction counts as wrong
and a surplus one is ignored.  Labels compare verbatim.  Ratios over an empty
set are NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecclass.functions.vectors import NAN
from vecclass.sources.positions import number_rows


def ratio(num: str | Column, den: str | Column) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d == 0, F.lit(NAN)).otherwise(n.cast("double") / d.cast("double"))


def attach_labels(vectors: DataFrame, labels: DataFrame, id_col: str = "id", label: str = "label") -> DataFrame:
    """Pair every vector with its label from a separate ``id, label`` table (missing labels are null)."""
    return vectors.join(labels.select(id_col, label), id_col, "left")


def scored(truth: DataFrame, predictions: DataFrame, id_col: str = "id") -> DataFrame:
    """``id, label, prediction`` for every truth row; prediction null when missing."""
    preds = predictions.select(F.col(id_col).alias("_pid"), "prediction")
    return truth.join(preds, F.col(id_col) == F.col("_pid"), "left").select(id_col, "label", "prediction")


def accuracy(truth: DataFrame, predictions: DataFrame, id_col: str = "id") -> DataFrame:
    """One row: ``n_correct, n_total, accuracy``."""
    s = scored(truth, predictions, id_col)
    agg = s.agg(
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
        F.count(F.lit(1)).alias("n_total"),
    )
    return agg.select("n_correct", "n_total", ratio("n_correct", "n_total").alias("accuracy"))


def per_class_accuracy(truth: DataFrame, predictions: DataFrame, id_col: str = "id") -> DataFrame:
    """``label, n_total, n_correct, recall`` per true label."""
    s = scored(truth, predictions, id_col)
    agg = s.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"),
    )
    return agg.select("label", "n_total", "n_correct", ratio("n_correct", "n_total").alias("recall"))


def confusion(truth: DataFrame, predictions: DataFrame, id_col: str = "id") -> DataFrame:
    """``label, prediction, n``: counts of true against predicted label (prediction null when missing)."""
    return scored(truth, predictions, id_col).groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_auc(scores: DataFrame, id_col: str = "id") -> DataFrame:
    """``label, n_pos, n_neg, auc``: how well the scores for each label rank its members above other points.

    ``scores`` has one row per point and candidate ``label``: the point's id, its
    ``score`` for that label and whether it is a ``member``.  The area under the ROC
    curve follows from the members' ranks; equal scores share their middle rank.
    Labels without members give no row.
    """
    ranked = number_rows(scores, order_by=["score", id_col], group_by=["label"], name="_rank", start=1)
    ties = ranked.groupBy("label", "score").agg(
        F.count_if("member").alias("_pos"),
        F.count_if(~F.col("member")).alias("_neg"),
        ((F.min("_rank") + F.max("_rank")) / 2).alias("_mid"),
    )
    sums = ties.groupBy("label").agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(F.col("_pos") * F.col("_mid")).alias("_ranks")
    )
    wins = F.col("_ranks") - F.col("n_pos") * (F.col("n_pos") + 1) / 2
    auc = ratio(wins, F.col("n_pos").cast("double") * F.col("n_neg"))
    return sums.where("n_pos > 0").select("label", "n_pos", "n_neg", auc.alias("auc"))


def prediction_distribution(predictions: DataFrame) -> DataFrame:
    """``prediction, n, share``: how often each label is predicted."""
    counts = predictions.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
    total = predictions.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select("prediction", "n", ratio("n", "_total").alias("share"))


def agreement(knn: DataFrame, ncc: DataFrame, id_col: str = "id") -> DataFrame:
    """How often two classifiers agree, and how often each is right where they agree or differ.

    Both inputs have ``id, label, prediction`` for the same points.
    """
    a = knn.select(id_col, "label", F.col("prediction").alias("_a"))
    b = ncc.select(F.col(id_col).alias("_bid"), F.col("prediction").alias("_b"))
    both = a.join(b, F.col(id_col) == F.col("_bid"))
    same = F.col("_a") == F.col("_b")
    known = F.col("label").isNotNull()
    agg = both.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(same).alias("n_agree"),
        F.count_if(same & known).alias("n_labeled_agree"),
        F.count_if(same & known & (F.col("_a") == F.col("label"))).alias("n_correct_agree"),
        F.count_if(~same & known).alias("n_labeled_differ"),
        F.count_if(~same & known & (F.col("_a") == F.col("label"))).alias("n_knn_right_differ"),
        F.count_if(~same & known & (F.col("_b") == F.col("label"))).alias("n_ncc_right_differ"),
    )
    return agg.select(
        "n_points",
        "n_agree",
        ratio("n_agree", "n_points").alias("agreement"),
        "n_labeled_agree",
        "n_correct_agree",
        "n_labeled_differ",
        "n_knn_right_differ",
        "n_ncc_right_differ",
    )


def class_balance(train: DataFrame, queries: DataFrame) -> DataFrame:
    """``label, n_train, n_query, share_train, share_query`` over labels of either side."""
    t = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_train"))
    q = queries.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n_query"))
    both = t.join(q, "label", "full").na.fill(0, ["n_train", "n_query"])
    totals = both.agg(F.sum("n_train").alias("_tt"), F.sum("n_query").alias("_tq"))
    return both.crossJoin(F.broadcast(totals)).select(
        "label",
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_query").cast("bigint").alias("n_query"),
        ratio("n_train", "_tt").alias("share_train"),
        ratio("n_query", "_tq").alias("share_query"),
    )

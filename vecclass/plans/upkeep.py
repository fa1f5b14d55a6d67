"""Keeping the classifiers in step with arriving points: when to recalibrate, when to retrain.

Training points are those of :func:`vecclass.plans.tables.knn_fit`; arrivals are the
distinct events of ``incoming_points`` with a valid vector, however late they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, vector_fault
from vecclass.operators import evaluate as E
from vecclass.operators import neighbors as N
from vecclass.operators.drift import value_drift
from vecclass.plans.models import NearestCentroidClassifier, method_rows
from vecclass.sources.points import distinct_by_key, query_points, read_table, training_points, truth
from vecclass.sources.positions import number_rows
from vecclass.sources.sinks import stage, write_table
from vecclass.sources.workspace import new_folder

K = 5
DIM = DEFAULT_DIM


def site_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per sending site and vector position, how far arriving values have moved away from the training data."""
    train = stage(training_points(read_table(spark, tables, "train_points"), DIM).select("features"), "training-vectors")
    arrived = distinct_by_key(read_table(spark, tables, "incoming_points"), "event_id").where(vector_fault("features", DIM).isNull())
    return value_drift(train, stage(arrived.select("site", "features"), "arrivals"), "site", DIM)


def nearest_of_both(old: DataFrame, new: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest neighbours over two training sets, from those found in each.

    At equal distances those of ``old`` come first, then the smaller id.
    """
    both = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    order = Window.partitionBy("query_id").orderBy("dist", "_new", "train_id")  # 2 k rows each
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("_new")


def _knn_labels(near: DataFrame) -> DataFrame:
    return N.majority_vote(N.neighbor_votes(near)).select(F.col("query_id").alias("id"), "prediction")


def _compare(known: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many points each of two models gets right, and whether the later one is no worse."""
    new = E.accuracy(known, after).select(F.col("n_correct").alias("n_correct_new"))
    both = E.accuracy(known, before).withColumnRenamed("n_correct", "n_correct_old").crossJoin(new)  # one row each
    return both.select("n_total", "n_correct_old", "n_correct_new", F.expr("n_correct_new >= n_correct_old").alias("adopted"))


def retrain_with_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Add labelled arrivals to the training data and adopt each new model that is no less accurate on the query table.

    An adopted model is written as a table: training points for kNN, numbered so that old
    ones win ties, and centroids for nearest centroid.  Otherwise none is written and the
    old model stays in use.
    """
    old = stage(training_points(read_table(spark, tables, "train_points"), DIM), "training-points")
    new = stage(training_points(read_table(spark, tables, "incoming_points"), DIM, key="event_id"), "labelled-arrivals")
    queries = stage(query_points(read_table(spark, tables, "query_points"), DIM), "query-points")
    known = truth(read_table(spark, tables, "query_points"))
    near = stage(N.knn_join(queries, old, K, DIM), "neighbours")
    near_both = nearest_of_both(near, N.knn_join(queries, new, K, DIM), K)
    centroids = NearestCentroidClassifier(DIM).fit(old)
    refitted = NearestCentroidClassifier(DIM).fit(old.unionByName(new))
    found = stage(
        method_rows(
            knn=_compare(known, _knn_labels(near), _knn_labels(near_both)),
            ncc=_compare(known, centroids.transform(queries), refitted.transform(queries)),
        ),
        "retraining",
    )
    adopted = {row.method for row in found.where("adopted").collect()}  # two rows at most
    if "knn" in adopted:
        points = old.withColumn("arrived", F.lit(False)).unionByName(new.withColumn("arrived", F.lit(True)))
        numbered = number_rows(points.withColumnRenamed("id", "source_id"), order_by=["arrived", "source_id"])
        write_table(numbered, new_folder(spark, "knn-model"))
    if "ncc" in adopted:
        write_table(refitted.centroids, new_folder(spark, "ncc-model"))
    return found

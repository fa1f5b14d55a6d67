"""Jobs over the typed point tables: ``train_points`` and ``query_points``.

Every function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Training points are the distinct rows with a label and a valid vector; query
points are the distinct rows with a valid vector.  ``k`` is 5 unless stated.
Jobs that publish tables write them under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, vector_fault
from vecclass.operators import centroids as C
from vecclass.operators import evaluate as E
from vecclass.operators import features as FT
from vecclass.operators import neighbors as N
from vecclass.operators.validate import point_verdicts, split_valid
from vecclass.plans.models import KnnClassifier, NearestCentroidClassifier, method_rows
from vecclass.sources.points import distinct_by_key, query_points, read_table, training_points, truth
from vecclass.sources.sinks import stage, write_table
from vecclass.sources.workspace import new_folder

K = 5
DIM = DEFAULT_DIM
# The values of k compared by the k sweep.
SWEEP_KS = (1, 3, 5, 7, 9, 15, 25)


def _train(spark: SparkSession, tables: str) -> DataFrame:
    return training_points(read_table(spark, tables, "train_points"), DIM)


def _staged_train(spark: SparkSession, tables: str) -> DataFrame:
    """Training points written once, for jobs that size and then search them."""
    return stage(_train(spark, tables), "training-points")


def _queries(spark: SparkSession, tables: str) -> DataFrame:
    return query_points(read_table(spark, tables, "query_points"), DIM)


def _truth(spark: SparkSession, tables: str) -> DataFrame:
    return truth(read_table(spark, tables, "query_points"))


def _as_point(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "point_id")


def _knn_predictions(spark: SparkSession, tables: str, k: int = K, train: DataFrame | None = None) -> DataFrame:
    train = train if train is not None else _train(spark, tables)
    return KnnClassifier(k, DIM).fit(train).transform(_queries(spark, tables))


def _ncc_predictions(spark: SparkSession, tables: str, train: DataFrame | None = None) -> DataFrame:
    train = train if train is not None else _train(spark, tables)
    return NearestCentroidClassifier(DIM).fit(train).transform(_queries(spark, tables))


def _both_predictions(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """kNN and NCC predictions from one staged copy of the training points."""
    train = stage(_train(spark, tables), "training-points")
    knn = KnnClassifier(K, DIM).fit(train, stage_model=False).transform(_queries(spark, tables))
    ncc = NearestCentroidClassifier(DIM).fit(train).transform(_queries(spark, tables))
    return knn, ncc


# --- fitting -------------------------------------------------------------------------


def knn_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the training table and publish the clean points the kNN search uses.

    Rejected rows go to their own table with the reason; an empty result fails.
    """
    clean, rejects = split_valid(read_table(spark, tables, "train_points"), DIM)
    clean = clean.select("point_id", "label", "features")
    out, bad = new_folder(spark, "knn-model"), new_folder(spark, "knn-rejects")
    write_table(clean, out)
    write_table(rejects, bad)
    model = spark.read.parquet(out)
    if model.isEmpty():
        raise ValueError("no training point remains after validation")
    return model


def ncc_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Learn and publish one centroid per class: ``label, n, centroid``."""
    model = NearestCentroidClassifier(DIM).fit(_train(spark, tables))
    out = new_folder(spark, "ncc-model")
    write_table(model.centroids, out)
    return spark.read.parquet(out)


# --- classification ------------------------------------------------------------------


def knn_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Majority vote of the 5 nearest training points per query point."""
    return _as_point(_knn_predictions(spark, tables))


def ncc_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Class of the nearest centroid per query point, with the distance to it."""
    return _as_point(_ncc_predictions(spark, tables)).select("point_id", "label", "prediction", "dist")


def knn_join(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest training points of each query point."""
    return N.knn_join(_queries(spark, tables), _staged_train(spark, tables), K, DIM)


def rank_neighbors(spark: SparkSession, tables: str) -> DataFrame:
    """Every training point ranked by distance from every query point."""
    return N.rank_neighbors(_queries(spark, tables), _staged_train(spark, tables), DIM)


def pairwise_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Distance from every query point to every training point."""
    return N.pairwise_distances(_queries(spark, tables), _train(spark, tables), DIM)


def neighbor_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Label counts among the 5 nearest training points of each query point."""
    return N.neighbor_votes(N.knn_join(_queries(spark, tables), _staged_train(spark, tables), K, DIM))


def knn_weighted_vote(spark: SparkSession, tables: str) -> DataFrame:
    """5-neighbour predictions with votes weighed by inverse distance, beside the unweighted ones."""
    queries = _queries(spark, tables)
    near = stage(N.knn_join(queries, _staged_train(spark, tables), K, DIM), "neighbours")
    plain = N.majority_vote(N.neighbor_votes(near)).select("query_id", F.col("prediction").alias("unweighted"))
    both = N.weighted_vote(near).join(plain, "query_id").withColumnRenamed("query_id", "point_id")
    points = queries.select(F.col("id").alias("point_id"), "label")
    return points.join(both, "point_id").select("point_id", "label", "prediction", "unweighted")


def conflicting_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Training vectors that occur with more than one label, so that no distance tells the classes apart."""
    same = _train(spark, tables).groupBy("features").agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("n_points"),
        F.sort_array(F.collect_set("label")).alias("labels"),
    )
    return same.where(F.size("labels") > 1).select("first_id", "n_points", "labels")


def attach_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Every arrived point with its true label, or the class of its nearest centroid where none is known."""
    events = read_table(spark, tables, "incoming_points").dropDuplicates(["event_id"])
    valid = events.where(vector_fault("features", DIM).isNull()).select("event_id", "label", "features")
    unknown = valid.where(F.col("label").isNull())
    guessed = NearestCentroidClassifier(DIM).fit(_train(spark, tables)).transform(unknown, id_col="event_id")
    known = valid.where(F.col("label").isNotNull()).select("event_id", "label", F.lit("true").alias("source"))
    labels = known.unionAll(guessed.select("event_id", "prediction", F.lit("predicted")))
    return valid.select("event_id", "features").join(labels, "event_id").select("event_id", "features", "label", "source")


def knn_tied_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Query points whose 5-neighbour vote ties at the top, and the label chosen."""
    votes = N.neighbor_votes(N.knn_join(_queries(spark, tables), _staged_train(spark, tables), K, DIM))
    return N.tied_votes(votes)


def centroid_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Distance from every query point to every class centroid."""
    cents = NearestCentroidClassifier(DIM).fit(_train(spark, tables)).centroids
    return _as_point(C.centroid_distances(_queries(spark, tables), cents, DIM))


def centroid_separation(spark: SparkSession, tables: str) -> DataFrame:
    """Distance between every two class centroids."""
    return C.centroid_separation(NearestCentroidClassifier(DIM).fit(_train(spark, tables)).centroids, DIM)


def nearest_centroid_margin(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest and second-nearest centroid per query point, and the margin."""
    cents = NearestCentroidClassifier(DIM).fit(_train(spark, tables)).centroids
    return _as_point(C.centroid_margin(_queries(spark, tables), cents, DIM))


def _unit_both(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    train = FT.l2_normalize(FT.drop_zero_vectors(_train(spark, tables), DIM), DIM)
    queries = FT.l2_normalize(FT.drop_zero_vectors(_queries(spark, tables), DIM), DIM)
    return train, queries


def _normalized_both(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    train = _train(spark, tables)
    stats = FT.stats_row(train, DIM)
    return (
        FT.mean_range_normalize(train, DIM, stats=stats, fill=0.0),
        FT.mean_range_normalize(_queries(spark, tables), DIM, stats=stats, fill=0.0),
    )


def ncc_predict_l2(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest centroid after scaling every vector to unit length."""
    train, queries = _unit_both(spark, tables)
    preds = NearestCentroidClassifier(DIM).fit(train).transform(queries)
    return _as_point(preds).select("point_id", "label", "prediction")


def ncc_predict_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest centroid after mean-range normalising both sides with training statistics."""
    train, queries = _normalized_both(spark, tables)
    preds = NearestCentroidClassifier(DIM).fit(train).transform(queries)
    return _as_point(preds).select("point_id", "label", "prediction")


def knn_predict_l2(spark: SparkSession, tables: str) -> DataFrame:
    """5-nearest-neighbour vote after scaling every vector to unit length."""
    train, queries = _unit_both(spark, tables)
    return _as_point(KnnClassifier(K, DIM).fit(train).transform(queries))


def knn_predict_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """5-nearest-neighbour vote after mean-range normalising both sides with training statistics."""
    train, queries = _normalized_both(spark, tables)
    return _as_point(KnnClassifier(K, DIM).fit(train).transform(queries))


# --- scoring -------------------------------------------------------------------------


def knn_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of 5-nearest-neighbour predictions against known query labels."""
    return E.accuracy(_truth(spark, tables), _knn_predictions(spark, tables))


def ncc_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of nearest-centroid predictions against known query labels."""
    return E.accuracy(_truth(spark, tables), _ncc_predictions(spark, tables))


def compare_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Both classifiers fitted on the training table and scored on the query table."""
    t = _truth(spark, tables)
    knn, ncc = _both_predictions(spark, tables)
    return method_rows(knn=E.accuracy(t, knn), ncc=E.accuracy(t, ncc))


def per_class_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Hit rate per true class for each classifier."""
    t = _truth(spark, tables)
    knn, ncc = _both_predictions(spark, tables)
    return method_rows(knn=E.per_class_accuracy(t, knn), ncc=E.per_class_accuracy(t, ncc))


def class_auc(spark: SparkSession, tables: str) -> DataFrame:
    """One-vs-rest ROC AUC per class: kNN scores a class by its votes, nearest centroid by closeness."""
    train, points = _staged_train(spark, tables), _queries(spark, tables).where(F.col("label").isNotNull())
    cents = NearestCentroidClassifier(DIM).fit(train).centroids
    votes = N.neighbor_votes(N.knn_join(points, train, K, DIM)).withColumnRenamed("query_id", "id")
    scores = C.centroid_distances(points, cents, DIM).join(votes, ["id", "label"], "left")
    truth = points.select("id", F.col("label").alias("_true"))
    scores = stage(scores.join(truth, "id").withColumn("member", F.col("label") == F.col("_true")), "class-scores")
    return method_rows(
        knn=E.class_auc(scores.select("id", "label", "member", F.coalesce("votes", F.lit(0)).alias("score"))),
        ncc=E.class_auc(scores.select("id", "label", "member", (-F.col("dist")).alias("score"))),
    )


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """True against predicted label counts for each classifier."""
    t = _truth(spark, tables)
    knn, ncc = _both_predictions(spark, tables)
    return method_rows(knn=E.confusion(t, knn), ncc=E.confusion(t, ncc))


def prediction_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """How often each classifier predicts each label over all query points."""
    knn, ncc = _both_predictions(spark, tables)
    return method_rows(knn=E.prediction_distribution(knn), ncc=E.prediction_distribution(ncc))


def classifier_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """How often the two classifiers agree and who is right where they differ."""
    knn, ncc = _both_predictions(spark, tables)
    return E.agreement(knn, ncc)


def knn_k_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy for several k from one search for the largest k."""
    neighbors = N.knn_join(_queries(spark, tables), _staged_train(spark, tables), max(SWEEP_KS), DIM)
    votes = N.votes_by_k(neighbors, list(SWEEP_KS))
    scored = _truth(spark, tables).join(votes, F.col("id") == F.col("query_id"), "left")
    per_k = scored.select("label", "predictions", F.explode(F.array(*[F.lit(k) for k in SWEEP_KS])).alias("k"))
    s = per_k.select("k", "label", F.element_at("predictions", F.col("k")).alias("prediction"))
    agg = s.groupBy("k").agg(
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"), F.count(F.lit(1)).alias("n_total")
    )
    return agg.select("k", "n_correct", "n_total", E.ratio("n_correct", "n_total").alias("accuracy"))


def accuracy_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Leave-one-run-out nearest-centroid accuracy, per acquisition run."""
    raw = distinct_by_key(read_table(spark, tables, "train_points"), "point_id")
    usable = F.col("label").isNotNull() & vector_fault("features", DIM).isNull()
    pts = raw.where(usable).select(F.col("point_id").alias("id"), "run_id", "label", "features")
    return C.leave_one_group_out(pts, "run_id", DIM)


# --- validation and features -----------------------------------------------------------


def validate_points(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict and the first fault for every distinct training point; invalid rows are quarantined."""
    verdicts = point_verdicts(read_table(spark, tables, "train_points"), DIM)
    write_table(verdicts.where(~F.col("valid")), new_folder(spark, "train-quarantine"))
    return verdicts


def scale_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct training vector multiplied by 0.5."""
    rows = distinct_by_key(read_table(spark, tables, "train_points"), "point_id")
    return FT.scale_vectors(rows.select("point_id", "label", "features"), 0.5)


def l2_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid training vector rescaled to unit length (label may be null)."""
    pts = query_points(read_table(spark, tables, "train_points"), DIM)
    return _as_point(FT.l2_normalize(pts, DIM))


def feature_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Vector lengths found in the training table."""
    return FT.feature_dimension(distinct_by_key(read_table(spark, tables, "train_points"), "point_id"), DIM)


def feature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum, maximum and mean of every dimension over the training points."""
    return FT.feature_stats(_train(spark, tables), DIM)


def feature_stats_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum, maximum and mean per class and dimension."""
    return FT.feature_stats_by(_train(spark, tables), ["label"], DIM)


def mean_range_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Training vectors mapped to (x - mean) / (max - min) per dimension."""
    return _as_point(FT.mean_range_normalize(_train(spark, tables), DIM))


def mean_range_normalize_test(spark: SparkSession, tables: str) -> DataFrame:
    """Query vectors normalised with the training statistics."""
    stats = FT.stats_row(_train(spark, tables), DIM)
    return _as_point(FT.mean_range_normalize(_queries(spark, tables), DIM, stats=stats))


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Training points per class label."""
    return C.class_counts(_train(spark, tables))


def class_vector_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Element-wise sums of the training vectors of each class."""
    return C.class_vector_sums(_train(spark, tables), DIM)


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Class mix of training and query points side by side."""
    return E.class_balance(_train(spark, tables), _queries(spark, tables))


def knn_predict_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 5-nearest-neighbour vote that searches only the nearest cells of each query."""
    from vecclass.operators.approx import knn_predict_approx as approx

    return _as_point(approx(_queries(spark, tables), _staged_train(spark, tables), K, DIM))

"""Classifiers with a ``fit(points) -> model`` / ``model.transform(points)`` interface.

Points frames have ``id, label, features``.  Fitting validates its input and
fails on an empty training set, a null label or a vector that is not ``dim``
finite numbers; transforming fails on such vectors and adds ``prediction``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, checked_vector
from vecclass.operators import centroids as C
from vecclass.operators import neighbors as N
from vecclass.operators import pivots as P
from vecclass.sources.sinks import stage


def _checked(points: DataFrame, dim: int) -> DataFrame:
    """``id, label, features``; reading it fails at a null label or an unusable vector."""
    label = F.coalesce("label", F.raise_error(F.lit("a training point has no label")).cast("string"))
    return points.select("id", label.alias("label"), checked_vector("features", dim).alias("features"))


class KnnClassifier:
    """Exact k-nearest-neighbour vote with Euclidean distance."""

    def __init__(self, k: int = 5, dim: int = DEFAULT_DIM):
        if k <= 0:
            raise ValueError("k must be positive")
        self.k, self.dim = k, dim

    def fit(self, points: DataFrame, stage_model: bool = True) -> KnnModel:
        """Keep the training points as the model.

        With ``stage_model`` the points are written once to the shared checkpoint
        folder, so the size checks and the search read that copy rather than
        recomputing the validation and de-duplication behind ``points``.
        """
        train = _checked(points, self.dim)
        if stage_model:
            train = stage(train, "knn-model")
        if train.isEmpty():
            raise ValueError("the training set is empty")
        return KnnModel(train, self.k, self.dim)


class KnnModel:
    """The training points themselves, with ``k``."""

    def __init__(self, train: DataFrame, k: int, dim: int):
        self.train, self.k, self.dim = train, k, dim

    def neighbors(self, queries: DataFrame, k: int | None = None) -> DataFrame:
        return N.knn_join(queries.select("id", "features"), self.train, k or self.k, self.dim)

    def votes(self, queries: DataFrame) -> DataFrame:
        return N.neighbor_votes(self.neighbors(queries))

    def transform(self, queries: DataFrame) -> DataFrame:
        """``id, label, prediction`` per query point."""
        return N.knn_predict(queries, self.train, self.k, self.dim)


    def save(self, path: str) -> IndexedKnnModel:
        """Write the training points as an index at ``path``, from which later jobs read only what they need."""
        P.write_index(self.train, path, self.dim)
        return IndexedKnnModel(self.train.sparkSession, path, self.k)


class IndexedKnnModel:
    """A saved :class:`KnnModel`: the same predictions without reading or comparing all training points."""

    def __init__(self, spark: SparkSession, path: str, k: int = 5):
        self.index, self.k = P.read_index(spark, path), k

    def neighbors(self, queries: DataFrame, k: int | None = None) -> DataFrame:
        return P.search_index(self.index, queries, k or self.k)[0]

    def transform(self, queries: DataFrame) -> DataFrame:
        """``id, label, prediction`` per query point."""
        winners = N.majority_vote(N.neighbor_votes(self.neighbors(queries))).select(F.col("query_id").alias("id"), "prediction")
        return queries.select("id", "label").join(winners, "id")


class NearestCentroidClassifier:
    """Label of the nearest class mean, Euclidean distance, ties to the smaller label."""

    def __init__(self, dim: int = DEFAULT_DIM):
        self.dim = dim

    def fit(self, points: DataFrame, stage_model: bool = True) -> NearestCentroidModel:
        """Learn the centroids in one aggregation; with ``stage_model`` they are written once."""
        cents = C.class_centroids(_checked(points, self.dim), self.dim)
        if stage_model:
            cents = stage(cents, "ncc-model")
        if cents.isEmpty():
            raise ValueError("the training set is empty")
        return NearestCentroidModel(cents, self.dim)


class NearestCentroidModel:
    """``centroids``: ``label, n, centroid`` per class."""

    def __init__(self, centroids: DataFrame, dim: int):
        self.centroids, self.dim = centroids, dim

    def transform(self, points: DataFrame, id_col: str = "id") -> DataFrame:
        """``id``, the other non-vector columns, ``prediction`` and ``dist`` (to the predicted centroid)."""
        return C.nearest_centroid(points, self.centroids, self.dim, id_col=id_col)


def method_rows(**scores: DataFrame) -> DataFrame:
    """Stack one-row score tables into ``method, ...`` rows, in argument order."""
    frames = [df.select(F.lit(name).alias("method"), *df.columns) for name, df in scores.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

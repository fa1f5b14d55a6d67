"""Nearest-centroid classification: class sizes, sums, centroids and distances.

Centroids come from exact sums, so they do not depend on how the points are
partitioned, and the shuffle carries a few rows per label and map task however
skewed the labels are.  The centroid table has one row per label; before it is
broadcast its size is checked; beyond the limit the nearest centroid comes from
the blocked neighbour search, with the centroids as its training points.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, euclidean
from vecclass.operators.exact_sums import exact_totals
from vecclass.operators.neighbors import as_matrix, knn_join, nearest_in_block
from vecclass.sources.positions import number_rows
from vecclass.sources.sinks import stage

# The nearest centroid is found in Python workers; ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest centroid table sent whole to every task: rows, and bytes of vectors.
MAX_BROADCAST_CENTROIDS = 200_000
MAX_CENTROID_BYTES = 64 * 1024 * 1024
# Points of one group judged together when each group is left out in turn.
GROUP_POINTS = 50_000
# Rows of per-group sums, over all labels, that are added up together.
_SUM_ROWS = 100_000


def class_counts(points: DataFrame) -> DataFrame:
    """``label, n``: points per label."""
    return points.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def _per_dim(fn: str, dim: int, name: str, features: str = "features"):
    """One aggregate expression: ``array(fn(features[0]), ..., fn(features[dim-1]))``."""
    return F.expr(f"array({', '.join(f'{fn}(`{features}`[{i}])' for i in range(dim))})").alias(name)


def class_vector_sums(points: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``label, n, sums``: element-wise vector sums per label, the same however the points are spread."""
    return exact_totals(points, dim)


def class_centroids(points: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``label, n, centroid``: element-wise mean vector per label, the same however the points are spread."""
    return exact_totals(points, dim, mean=True, name="centroid")


def _small(centroids: DataFrame, limit: int) -> bool:
    return centroids.limit(limit + 1).count() <= limit


def centroid_distances(
    points: DataFrame, centroids: DataFrame, dim: int = DEFAULT_DIM, id_col: str = "id"
) -> DataFrame:
    """``id, label, dist``: distance from every point to every centroid."""
    cents = centroids.select(F.col("label").alias("_clabel"), F.col("centroid"))
    side = F.broadcast(cents) if _small(centroids, MAX_BROADCAST_CENTROIDS) else cents
    pairs = points.select(id_col, "features").crossJoin(side)
    return pairs.select(id_col, F.col("_clabel").alias("label"), euclidean("features", "centroid", dim).alias("dist"))


def centroid_points(centroids: DataFrame) -> DataFrame:
    """The centroids as points ``id, label, features``, numbered in label order so that ties go to the smaller label."""
    return number_rows(centroids.select("label", F.col("centroid").alias("features")), order_by=["label"])


def _with_ids(centroids: pa.Table) -> pa.Table:
    return centroids.append_column("id", pa.array(np.arange(centroids.num_rows)))


def _nearest(centroids, keep: list[str], dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function: ``keep`` columns, label and distance of the nearest centroid for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = centroids.value
        for batch in batches:
            rows = pa.table({"id": np.arange(batch.num_rows), "features": batch.column("features")})
            found = nearest_in_block(known, rows, 1, dim, 0).combine_chunks()
            if found.num_rows:
                best = [found.column(c).combine_chunks() for c in ("label", "dist")]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *best], names=[*keep, "prediction", "dist"])

    return run


def nearest_centroid(
    points: DataFrame,
    centroids: DataFrame,
    dim: int = DEFAULT_DIM,
    id_col: str = "id",
    keep: list[str] | None = None,
) -> DataFrame:
    """``keep`` columns plus ``prediction`` and ``dist``: the nearest centroid and its distance.

    ``keep`` defaults to every column of ``points`` except ``features`` and must
    include ``id_col``.  Ties go to the smaller label; vectors that are not ``dim``
    finite numbers are an error.

    The centroids, if within the checked size, are sent to every task, and the
    points are classified where they lie, one row each.
    """
    keep = keep if keep is not None else [c for c in points.columns if c != "features"]
    limit = min(MAX_BROADCAST_CENTROIDS, MAX_CENTROID_BYTES // (8 * dim))
    known = centroids.select("label", F.col("centroid").alias("features")).orderBy("label").limit(limit + 1).toArrow()
    if known.num_rows <= limit:
        schema = points.select(*keep).schema.add("prediction", "string").add("dist", "double")
        sent = points.sparkSession.sparkContext.broadcast(_with_ids(known))
        return points.select(*dict.fromkeys([*keep, "features"])).mapInArrow(_nearest(sent, keep, dim), schema)
    asked = points.select(F.col(id_col).alias("id"), "features")
    best = knn_join(asked, centroid_points(centroids), 1, dim).select(
        F.col("query_id").alias("_query"), F.col("label").alias("prediction"), F.col("dist").alias("_dist")
    )
    joined = points.join(best, F.col(id_col) == F.col("_query"))
    return joined.select(*keep, "prediction", F.col("_dist").alias("dist"))


def centroid_margin(points: DataFrame, centroids: DataFrame, dim: int = DEFAULT_DIM, id_col: str = "id") -> DataFrame:
    """Nearest and second-nearest centroid per point and the distance margin between them.

    The per-point list holds one entry per class, so it is bounded by the label count.
    """
    cents = centroids.select(F.col("label").alias("_clabel"), F.col("centroid"))
    side = F.broadcast(cents) if _small(centroids, MAX_BROADCAST_CENTROIDS) else cents
    pairs = points.select(id_col, "features").crossJoin(side)
    cand = F.struct(euclidean("features", "centroid", dim).alias("dist"), F.col("_clabel").alias("label"))
    ranked = pairs.groupBy(id_col).agg(F.sort_array(F.collect_list(cand)).alias("_r"))
    first, second = F.get(F.col("_r"), 0), F.get(F.col("_r"), 1)
    return ranked.select(
        id_col,
        first["label"].alias("prediction"),
        first["dist"].alias("dist_1"),
        second["label"].alias("second"),
        second["dist"].alias("dist_2"),
        (second["dist"] - first["dist"]).alias("margin"),
    )


def centroid_separation(centroids: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Distance between every two centroids, ``label_a < label_b``."""
    a = centroids.select(F.col("label").alias("label_a"), F.col("centroid").alias("_ca"))
    b = centroids.select(F.col("label").alias("label_b"), F.col("centroid").alias("_cb"))
    side = F.broadcast(b) if _small(centroids, MAX_BROADCAST_CENTROIDS) else b
    pairs = a.join(side, F.col("label_a") < F.col("label_b"))
    return pairs.select("label_a", "label_b", euclidean("_ca", "_cb", dim).alias("dist"))


def _sums_of_others(by: str, dim: int) -> Callable[[pa.Table], pa.Table]:
    """Replace every row's ``_n`` and ``_sums`` by the totals of all other rows.

    What comes before and after a row is added, never subtracted from a total, so
    a row with huge values leaves no trace in its own result.
    """

    def without_own(values: np.ndarray) -> np.ndarray:
        out = np.zeros_like(values)
        out[1:] += np.cumsum(values[:-1], axis=0)
        out[:-1] += np.cumsum(values[:0:-1], axis=0)[::-1]
        return out

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(by)
        n = without_own(table.column("_n").to_numpy())
        sums = without_own(as_matrix(table.column("_sums"), dim))
        table = table.set_column(table.column_names.index("_n"), "_n", pa.array(n))
        return table.set_column(table.column_names.index("_sums"), "_sums", pa.array(list(sums), pa.list_(pa.float64())))

    return run


def _judge(group: str, dim: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """One row per part of a group: its points, and those whose nearest centroid has their label."""

    def run(key: tuple, points: pa.Table, centroids: pa.Table) -> pa.Table:
        rows = pa.table({"id": np.arange(points.num_rows), "features": points.column("features")})
        known = _with_ids(centroids.select(["label", "features"]).sort_by("label"))
        found = nearest_in_block(known, rows, 1, dim, 0).column("label").to_pylist()
        right = sum(a == b for a, b in zip(found, points.column("label").to_pylist(), strict=False))
        return pa.table({group: pa.array([key[0].as_py()], key[0].type), "n_total": [points.num_rows], "n_correct": [right]})

    return run


def leave_one_group_out(points: DataFrame, group: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Nearest-centroid accuracy per group, each group classified by centroids of all other groups.

    Sums per group and label are made in one pass over the points; the centroid of a
    label without a group comes from the sums of the other groups.  A label that only
    occurs in one group cannot be predicted for it.  Large groups are judged in
    parts.  Returns ``group, n_total, n_correct, accuracy``.
    """
    per = stage(
        points.groupBy(group, "label").agg(F.count(F.lit(1)).alias("_n"), _per_dim("sum", dim, "_sums")),
        "group-label-sums",
    )
    # Groups are dealt into buckets: others of the same bucket, plus all other buckets.
    bucket = F.pmod(F.xxhash64(group), F.lit(1 + per.count() // _SUM_ROWS)).alias("_bucket")
    rows = per.select(group, "label", bucket, "_n", "_sums")
    near = rows.groupBy("label", "_bucket").applyInArrow(_sums_of_others(group, dim), rows.schema)
    whole = rows.groupBy("label", "_bucket").agg(F.sum("_n").alias("_n"), _per_dim("sum", dim, "_sums", "_sums"))
    far = whole.groupBy("label").applyInArrow(_sums_of_others("_bucket", dim), whole.schema)
    far = far.withColumnsRenamed({"_n": "_fn", "_sums": "_fs"})
    others = near.join(far, ["label", "_bucket"]).select(
        group, "label", (F.col("_n") + F.col("_fn")).alias("_on"), F.zip_with("_sums", "_fs", lambda a, b: a + b).alias("_os")
    )
    total = per.groupBy("label").agg(F.sum("_n").alias("_n"), _per_dim("sum", dim, "_sums", "_sums"))
    grid = per.select(group).distinct().crossJoin(total).join(others, [group, "label"], "left")
    n = F.coalesce("_on", "_n")
    mean = F.transform(F.coalesce("_os", "_sums"), lambda x: x / n)
    parts = per.groupBy(group).agg(F.ceil(F.sum("_n") / GROUP_POINTS).alias("_parts")).where("_parts > 1")
    n_parts = F.coalesce("_parts", F.lit(1))
    centroids = (
        grid.where(n > 0)
        .join(parts, group, "left")
        .select(group, "label", mean.alias("features"), F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)).alias("_part"))
    )
    dealt = points.join(parts, group, "left").select(
        group, "label", "features", F.pmod(F.xxhash64("id"), n_parts).alias("_part")
    )
    schema = points.select(group).schema.add("n_total", "long").add("n_correct", "long")
    judged = dealt.groupBy(group, "_part").cogroup(centroids.groupBy(group, "_part")).applyInArrow(_judge(group, dim), schema)
    agg = judged.groupBy(group).agg(F.sum("n_total").alias("n_total"), F.sum("n_correct").alias("n_correct"))
    return agg.withColumn("accuracy", F.col("n_correct").cast("double") / F.col("n_total").cast("double"))

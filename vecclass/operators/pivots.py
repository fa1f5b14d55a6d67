"""Exact nearest neighbours from a stored index that rules out most of the training table.

Training points are kept in cells, each around a pivot: a training vector drawn by a hash
of its id.  An index folder has two tables:

* ``points``: ``shelf, cell, r, id, label, features``, sorted by cell; ``r`` is the distance
  to the pivot.  Neighbouring cells share a shelf, a folder of its own, so a reader that
  needs a few cells opens only their shelves.
* ``cells``: ``cell, shelf, pivot, n, near, far``: the pivot, the number of points and the
  least and greatest ``r``.

A query first searches the shelf nearest to it, which bounds its k-th distance.  By the
triangle inequality no point of a cell is closer than ``distance to the pivot - far`` or
``near - distance to the pivot``.  Nor does a point lie beyond the plane halfway between its
own pivot and the query's nearest one, so the distance to that plane counts as well.  Only
cells where all this is within the bound are searched too.  A query travels once to every
shelf that has such cells, however many, and carries its bound, so that only neighbours
within it come back.  The result equals that of comparing all pairs, ties included.

The number of cells grows with the square root of the table, so the share of pairs that is
compared falls as the table grows.  There are few shelves, so that few copies of a query
travel; only a table too large for them gets more.  Shelves with very many points or
queries are split.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM
from vecclass.operators.neighbors import (
    CANDIDATE_SCHEMA,
    _empty_candidates,
    _merge_best,
    _query_table,
    as_matrix,
    cut_candidates,
    nearest_in_block,
)
from vecclass.sources.sinks import commit_folder, stage
from vecclass.sources.workspace import new_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All pivots are sent to every task.
MAX_PIVOT_BYTES = 64 * 1024 * 1024
# The least number of cells on a shelf, and the number of shelves unless they would hold too many points.
SHELF_CELLS = 32
SHELVES = 32
# Points and queries that meet in one task.
PART_POINTS = 250_000
PART_QUERIES = 250_000
# Rounding of measured distances, relative to the distances compared.
_SLACK = 1e-9
_DISTANCES = 2_000_000
# Queries of a task that are searched at once.
_ASKED = 20_000


@dataclass
class PivotIndex:
    """A stored index: its points, and what every search needs to know about the cells."""

    points: DataFrame
    shelf: np.ndarray
    pivots: np.ndarray
    n: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _side_by_side(vectors: np.ndarray) -> np.ndarray:
    """An order in which near vectors mostly follow each other, by halving at medians."""
    done, left = [], [np.arange(len(vectors))]
    while left:
        rows = left.pop()
        if len(rows) <= 2:
            done.append(rows)
            continue
        values = vectors[rows][:, int(np.argmax(vectors[rows].var(axis=0)))]
        order = rows[np.argsort(values, kind="stable")]
        left += [order[len(order) // 2 :], order[: len(order) // 2]]
    return np.concatenate(done)


def _draw_pivots(train: DataFrame, wanted: int, n: int, dim: int) -> np.ndarray:
    share = (wanted + 6 * math.sqrt(wanted) + 20) / n
    drawn = train.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("features").toArrow()
    vectors = np.unique(as_matrix(drawn.column("features"), dim), axis=0)
    if not len(vectors):
        vectors = as_matrix(train.limit(1).toArrow().column("features"), dim)
    vectors = np.random.default_rng(1).permutation(vectors)[:wanted]
    return vectors[_side_by_side(vectors)]


def write_index(train: DataFrame, path: str, dim: int = DEFAULT_DIM, cells: int | None = None) -> PivotIndex:
    """Write the training points (``id, label, features``) as an index folder at ``path``, which must be new."""
    spark, n = train.sparkSession, train.count()
    if not n:
        raise ValueError("the training set is empty")
    wanted = min(cells or math.ceil(2 * math.sqrt(n)), MAX_PIVOT_BYTES // (8 * dim))
    pivots = _draw_pivots(train, wanted, n, dim)
    on_shelf = max(SHELF_CELLS, math.ceil(len(pivots) / max(SHELVES, math.ceil(2 * n / PART_POINTS))))
    listed = pa.array(list(pivots), pa.list_(pa.float64()))
    known = spark.sparkContext.broadcast(
        pa.table({"id": np.arange(len(pivots)), "label": pa.nulls(len(pivots), pa.string()), "features": listed})
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = pa.table({"id": np.arange(batch.num_rows), "features": batch.column("features")})
                found = nearest_in_block(known.value, rows, 1, dim, 0).combine_chunks()
                cell, r = (found.column(c).combine_chunks() for c in ("train_id", "dist"))
                yield pa.RecordBatch.from_arrays([cell.cast(pa.int32()), r, *batch.columns], names=["cell", "r", *batch.schema.names])

    placed = train.select("id", "label", "features").mapInArrow(place, "cell int, r double, id long, label string, features array<double>")
    shelved = placed.withColumn("shelf", F.floor(F.col("cell") / on_shelf).cast("int"))
    # By id within a cell, so that a cell with very many points is written by several tasks.
    ordered = shelved.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id")
    commit_folder(spark, f"{path}/points", lambda p: ordered.write.partitionBy("shelf").parquet(p))
    sizes = spark.read.parquet(f"{path}/points").groupBy("cell").agg(F.count("id").alias("n"), F.min("r").alias("near"), F.max("r").alias("far"))
    centres = spark.createDataFrame([(i, i // on_shelf, p) for i, p in enumerate(pivots.tolist())], "cell int, shelf int, pivot array<double>")
    commit_folder(spark, f"{path}/cells", lambda p: centres.join(sizes, "cell").coalesce(1).write.parquet(p))
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> PivotIndex:
    """An index written by :func:`write_index`."""
    cells = spark.read.parquet(f"{path}/cells").orderBy("cell").toArrow()
    size = int(cells.column("cell")[-1].as_py()) + 1
    pivots = np.full((size, len(cells.column("pivot")[0])), np.nan)  # cells without points take no part
    at = cells.column("cell").to_numpy()
    pivots[at] = as_matrix(cells.column("pivot"), pivots.shape[1])
    shelf, n, near, far = np.zeros(size, np.int32), np.zeros(size, np.int64), np.full(size, np.inf), np.full(size, -np.inf)
    shelf[at], n[at], near[at], far[at] = (cells.column(c).to_numpy() for c in ("shelf", "n", "near", "far"))
    return PivotIndex(spark.read.parquet(f"{path}/points"), shelf, pivots, n, near, far)


def _between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances from every row of ``a`` to every row of ``b``."""
    away = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        away += np.subtract.outer(a[:, i], b[:, i]) ** 2
    return away


def _beyond_plane(square: np.ndarray, pivots: np.ndarray, n: np.ndarray, far: np.ndarray) -> np.ndarray:
    """The least distance from each query to each cell's side of the plane between the cell's pivot and the query's nearest.

    ``square`` has the squared distances from queries to pivots, infinite for cells without points.
    """
    nearest = square.argmin(axis=1)
    homes, which = np.unique(nearest, return_inverse=True)
    apart = np.sqrt(_between(pivots[homes], pivots))[which]
    own = square[np.arange(len(square)), nearest][:, None]
    rounding = _SLACK * (square + own + np.where(n > 0, far, 0) ** 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        least = (square - own - rounding) / (2 * apart)
    return np.where((apart > 0) & np.isfinite(least), least, 0.0)


def _least(square: np.ndarray, pivots: np.ndarray, n: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """The least distance that each query can have to a point of each cell."""
    away = np.sqrt(square)
    with np.errstate(invalid="ignore"):
        least = np.maximum(away - far, near - away) - _SLACK * (away + np.where(n > 0, far, 0))
    return np.where(n > 0, np.maximum(least, _beyond_plane(square, pivots, n, far)), np.inf)


_SENT = "id long, features array<double>, bound double, cells array<int>, pairs long"


def _send(known, k: int, dim: int, home: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where each query (``id, features, bound``) must go: a cell of each shelf, its nearest or all others that may improve its result.

    ``pairs`` counts the points in cells that the bound does not rule out.  A query that goes nowhere leaves its vector out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shelf, pivots, n, near, far = known.value
        starts = np.flatnonzero(np.r_[True, shelf[1:] != shelf[:-1]])
        step = max(1, _DISTANCES // len(pivots))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                some = batch.slice(start, step)
                square = np.where(n > 0, _between(as_matrix(some.column("features"), dim), pivots), np.inf)
                order = np.argsort(square, axis=1, kind="stable")
                before = np.cumsum(n[order], axis=1) - n[order]
                first = np.zeros(square.shape, bool)
                np.put_along_axis(first, order, (before < k) & (n[order] > 0), axis=1)
                needed = np.logical_or.reduceat(first, starts, axis=1)
                pairs = np.zeros(len(square), np.int64)
                if not home:
                    open_cells = _least(square, pivots, n, near, far) <= some.column("bound").to_numpy()[:, None]
                    open_cells &= n > 0
                    pairs = open_cells @ n
                    needed = ~needed & np.logical_or.reduceat(open_cells, starts, axis=1)
                copies = needed.sum(axis=1)
                cells = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(copies)].astype(np.int32)), pa.array(starts[np.nonzero(needed)[1]].astype(np.int32))
                )
                vectors = some.column("features").take(pa.array(np.arange(len(copies)), mask=copies == 0))
                columns = [some.column("id"), vectors, some.column("bound"), cells, pa.array(pairs)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "features", "bound", "cells", "pairs"])

    return run


def _search_shelf(known, k: int, dim: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``k`` of a shelf's points for each query, as far as they are within its bound.

    A query meets its nearest cell first and then only those that its bound, closer by then, does not rule out.
    """

    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not queries.num_rows or not points.num_rows:
            return _empty_candidates()
        points = points.sort_by("cell").combine_chunks()
        cells, first = np.unique(points.column("cell").to_numpy(), return_index=True)
        blocks = [points.slice(a, b - a) for a, b in pairwise([*first.tolist(), points.num_rows])]
        pivots, n, near, far = (values[cells] for values in known.value[1:])
        results = [_empty_candidates()]
        for start in range(0, queries.num_rows, _ASKED):
            some = queries.slice(start, _ASKED)
            q, bound = as_matrix(some.column("features"), dim), some.column("bound").to_numpy().copy()
            square = _between(q, pivots)
            least, nearest = _least(square, pivots, n, near, far), square.argmin(axis=1)
            best = np.full((len(q), k), np.inf)
            parts = []
            for own in (True, False):
                for c, block in enumerate(blocks):
                    rows = np.flatnonzero(nearest == c if own else (nearest != c) & (least[:, c] <= bound))
                    if not len(rows):
                        continue
                    found = nearest_in_block(block, _query_table(q[rows]), k, dim, 0)
                    at, dist = found.column("query_id").to_numpy(), found.column("dist").to_numpy()
                    closest = np.full((len(rows), k), np.inf)
                    closest[at, np.arange(len(at)) - np.searchsorted(at, at)] = dist
                    best[rows] = np.partition(np.hstack([best[rows], closest]), k - 1, axis=1)[:, :k]
                    bound[rows] = np.minimum(bound[rows], best[rows].max(axis=1))
                    kept = np.flatnonzero(dist <= bound[rows[at]])
                    labels = found.column("label").combine_chunks().take(pa.array(kept))
                    parts.append((rows[at[kept]], found.column("train_id").to_numpy()[kept], dist[kept], labels))
            rows, ids, dist, labels = _merge_best(parts, k)
            asked = some.column("id").to_numpy()[rows]
            columns = [pa.array(asked), pa.array(ids), labels, pa.array(dist), pa.array(np.zeros(len(rows), np.int32))]
            results.append(pa.table(columns, names=results[0].column_names))
        return pa.concat_tables(results)

    return run


def _look(index: PivotIndex, sent: DataFrame, known, k: int, dim: int) -> DataFrame:
    """The best ``k`` of every shelf for the queries sent to one of its cells."""
    spark = sent.sparkSession
    asked = {r["cell"]: r["count"] for r in sent.groupBy("cell").count().collect()}  # one row per shelf at most
    sizes = np.bincount(index.shelf, index.n)
    parts = [(int(index.shelf[c]), c, -(-int(sizes[index.shelf[c]]) // PART_POINTS), -(-m // PART_QUERIES)) for c, m in asked.items()]
    shelves = F.broadcast(spark.createDataFrame(parts, "shelf int, _cell int, _parts int, _turns int"))

    def copies(own: str, other: str, mine: str, theirs: str) -> list:
        """A row belongs to one part of its own side and meets every part of the other."""
        return [F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(mine), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(theirs)]

    kept = index.points.where(F.col("shelf").isin([p[0] for p in parts])) if parts else index.points.limit(0)
    points = kept.join(shelves, "shelf").select("shelf", "cell", "id", "label", "features", *copies("_parts", "_turns", "part", "turn"))
    goes = sent.join(shelves, F.col("cell") == F.col("_cell"))
    queries = goes.select("shelf", "id", "features", "bound", *copies("_turns", "_parts", "turn", "part"))
    by = ["shelf", "part", "turn"]
    return queries.groupBy(*by).cogroup(points.groupBy(*by)).applyInArrow(_search_shelf(known, k, dim), CANDIDATE_SCHEMA)


def search_index(index: PivotIndex, queries: DataFrame, k: int) -> tuple[DataFrame, int]:
    """``query_id, train_id, label, dist, rank`` for the ``k`` nearest points per query, and the number of pairs not ruled out.

    ``queries`` has ``id`` and ``features``; ids tell queries apart.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    dim = index.pivots.shape[1]
    known = queries.sparkSession.sparkContext.broadcast((index.shelf, index.pivots, index.n, index.near, index.far))
    asked = queries.select("id", "features")

    def send(rows: DataFrame, home: bool) -> tuple[DataFrame, DataFrame]:
        """One written row per query, and its copies for the shelves it goes to."""
        sent = stage(rows.mapInArrow(_send(known, k, dim, home), _SENT), "sent-queries")
        return sent, sent.select("id", "features", "bound", F.explode("cells").alias("cell"))

    _, first = send(asked.withColumn("bound", F.lit(float("inf"))), True)
    at_home = stage(cut_candidates(_look(index, first, known, k, dim), k, ["query_id"]).drop("rank"), "first-neighbours")
    worst = at_home.groupBy("query_id").agg(F.max("dist").alias("_far"), F.count(F.lit(1)).alias("_n"))
    bound = F.when(F.col("_n") >= k, F.col("_far")).otherwise(float("inf")).alias("bound")
    bounded = asked.join(worst, F.col("id") == F.col("query_id")).select("id", "features", bound)
    sent, others = send(bounded, False)
    top = cut_candidates(at_home.unionAll(_look(index, others, known, k, dim)), k, ["query_id"])
    open_pairs = sent.agg(F.sum("pairs")).first()[0] or 0
    return top.select("query_id", "train_id", "label", "dist", F.col("rank").cast("int").alias("rank")), open_pairs


def pivot_join(queries: DataFrame, train: DataFrame, k: int, dim: int = DEFAULT_DIM) -> DataFrame:
    """:func:`search_index` on an index made for this search alone."""
    return search_index(write_index(train, new_folder(train.sparkSession, "pivot-index"), dim), queries, k)[0]

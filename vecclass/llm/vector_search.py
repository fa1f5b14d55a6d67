"""Approximate search for the vectors with the largest inner products.

One extra coordinate gives all candidates the same length, so the largest inner
product is the smallest distance.  Vectors are projected to a few dimensions by
Gaussian, that is 2-stable, random directions: a projected distance, divided by the
true one, follows a chi-square law.  Candidates are kept in the cells of a kd-tree
over the projections.  A query takes candidates in the order of projected distance,
measures them exactly, and stops once the law makes it unlikely enough that anything
further away beats its worst result so far.

The work is shared out by cell.  Each query first searches its own cell, which
bounds its worst result; the stopping test then rules out most other cells, and the
query goes to the rest.  The tree is fitted on a bounded sample, and every vector is
indexed.  Cells with many vectors are split into parts that are searched separately, and
the queries sent to a part into turns, so no task holds more than one of each.

Equal vectors are searched for once, and of equal candidates only the smallest ids
that can appear in a result are kept; ties go to the smaller id.  Vectors that are
null, zero, of another length than most or hold null or non-finite numbers take no
part.  Of rows sharing an id one counts.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecclass.sources.sinks import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROJECTED = 8  # even, so that the chi-square distribution has a closed form
CERTAINTY = 0.97
SAMPLE = 20_000
CELL_ROWS = 2_000
# Many queries need most cells, and each needs a copy of the query: more cells than keep the tasks busy only add copies.
MAX_CELLS = 64
PART_ROWS = 50_000
TURN_QUERIES = 20_000
# Copies of queries made at once.
_COPIES = 5_000
_BLOCK = 256
_GAPS = 1_000_000  # projected distances held at once


def chi_square_limit(certainty: float, degrees: int = PROJECTED) -> float:
    """The value below which a chi-square number falls with the given probability; ``degrees`` is even."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < certainty else (low, middle)
    return high


class Tree:
    """A kd-tree over projected vectors whose leaves, the cells, are numbered from left to right."""

    def __init__(self, sample: np.ndarray, longest: float, cells: int, seed: int = 11) -> None:
        self.longest = longest
        self.directions = np.random.default_rng(seed).normal(size=(sample.shape[1] + 1, PROJECTED))
        depth = max(0, math.ceil(math.log2(max(cells, 1))))
        self.splits: list[tuple[np.ndarray, np.ndarray]] = []  # per level and node: dimension, value
        points = self.project(sample, candidates=True)
        where = np.zeros(len(points), int)
        low, high = np.full((1, PROJECTED), -np.inf), np.full((1, PROJECTED), np.inf)
        for level in range(depth):
            dims, values = np.zeros(1 << level, int), np.zeros(1 << level)
            for node in range(1 << level):
                inside = points[where == node]
                if len(inside):
                    dims[node] = int(np.argmax(inside.var(axis=0)))
                    values[node] = np.median(inside[:, dims[node]])
            self.splits.append((dims, values))
            where = self._down(points, where, dims, values)
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            node = np.arange(1 << level)
            high[2 * node, dims], low[2 * node + 1, dims] = values, values
        self.low, self.high = low, high

    @staticmethod
    def _down(points: np.ndarray, where: np.ndarray, dims: np.ndarray, values: np.ndarray) -> np.ndarray:
        return 2 * where + (points[np.arange(len(points)), dims[where]] > values[where])

    def project(self, vectors: np.ndarray, candidates: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)) if candidates else np.zeros(len(vectors))
        return np.hstack([vectors, rest[:, None]]) @ self.directions

    def cells(self, points: np.ndarray) -> np.ndarray:
        where = np.zeros(len(points), int)
        for dims, values in self.splits:
            where = self._down(points, where, dims, values)
        return where

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance from a point to every cell."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, float) for v in column]) if len(column) else np.empty((0, 0))


def _search(tree: Tree, limit: float, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search one part of a cell for the queries sent there; ``worst`` is each one's squared distance to beat."""

    def one(query: np.ndarray, gap: np.ndarray, worst: float, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        close = np.flatnonzero(gap <= limit * worst)
        order = close[np.argsort(gap[close], kind="stable")]
        base = float(query @ query) + tree.longest**2  # squared distance: base - 2 * inner product
        top_ids, top = np.empty(0, np.int64), np.empty(0)
        for at in range(0, len(order), _BLOCK):
            if gap[order[at]] > limit * worst:
                break
            block = order[at : at + _BLOCK]
            scores = vectors[block] @ query
            better = base - 2 * scores <= worst + 1e-9 * base  # others cannot enter the query's result
            if better.any():
                # Added up row by row: in a matrix product, equal vectors can differ in the last bit.
                sure = (vectors[block[better]] * query).sum(axis=1)
                top, top_ids = np.concatenate([top, sure]), np.concatenate([top_ids, ids[block[better]]])
                best = np.lexsort((top_ids, -top))[:k]
                top_ids, top = top_ids[best], top[best]
                if len(top) == k:
                    worst = min(worst, max(base - 2 * top[-1], 0.0))
        return top_ids, top

    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(points):
            ids, vectors = points["vec_id"].to_numpy(), _matrix(points["vector"])
            near = tree.project(vectors, candidates=True)
            asked, worst = _matrix(queries["vector"]), queries["worst"].to_numpy()
            places = tree.project(asked, candidates=False)
            step = max(1, _GAPS // len(ids))
            for at in range(0, len(asked), step):
                here = places[at : at + step]
                gaps = (here**2).sum(axis=1)[:, None] + (near**2).sum(axis=1) - 2 * here @ near.T
                found += [one(asked[at + i], gap, worst[at + i], ids, vectors) for i, gap in enumerate(gaps)]
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.DataFrame(
            {
                "query_id": np.repeat(queries["vec_id"].to_numpy(), [len(top) for _, top in found]),
                "vec_id": np.concatenate([top_ids for top_ids, _ in found]),
                "score": np.concatenate([top for _, top in found]),
            }
        )

    return run


FOUND = "query_id long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best per query; Spark cuts each task's rows to ``k`` before they travel."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector``: the rows that take part."""
    vector = F.col(vector_col).cast("array<double>").alias("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector).where("vector is not null and vec_id is not null")
    real = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(real).where(F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])


def nearest(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    certainty: float = CERTAINTY,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for rows where ``is_query`` holds, the ``k`` other rows found nearest.

    ``is_query`` is a condition on ``vec_id``.
    """
    spark = vectors.sparkSession
    rows = stage(usable(vectors, id_col, vector_col), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["n"])
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = math.sqrt(rows.agg(F.max(square)).first()[0])
    # One more than k, as a query does not count as its own neighbour.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    points = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    asking = rows.where(is_query)
    queries = stage(asking.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "queries")

    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    tree = Tree(_matrix(sample["vector"]), longest, min(MAX_CELLS, lengths["count"] // CELL_ROWS))
    limit = chi_square_limit(certainty)
    everywhere = len(tree.low)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = tree.cells(tree.project(_matrix(batch.column(1).to_pylist()), candidates=True))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=["vec_id", "vector", "cell"])

    placed = stage(points.select("vec_id", "vector").mapInArrow(place, "vec_id long, vector array<double>, cell long"), "cells")
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # at most MAX_CELLS rows
    parts = np.array([-(-sizes.get(c, 0) // PART_ROWS) for c in range(everywhere)])
    part_of = F.element_at(F.array(*[F.lit(max(1, int(p))) for p in parts]), (F.col("cell") + 1).cast("int"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_of))

    def needed(batch: pd.DataFrame, own: bool) -> np.ndarray:
        """Per query and cell, whether the query must search it: its own cell, or all others that the test cannot rule out."""
        asked = tree.project(_matrix(batch["vector"]), candidates=False)
        home = tree.cells(asked)[:, None] == np.arange(everywhere)
        if own:
            return home
        gaps = np.stack([tree.gaps(place) for place in asked])
        return ~home & (gaps <= limit * batch["worst"].to_numpy()[:, None])

    def count(own: bool):
        """How many queries each cell gets."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(everywhere, np.int64)
            for batch in batches:
                if len(batch):
                    total += needed(batch, own).sum(axis=0)
            yield pd.DataFrame({"cell": np.arange(everywhere), "n": total})

        return run

    def send(own: bool):
        """A copy of each query for every part of the cells it needs, a bounded number at a time."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    row, cell = np.nonzero(needed(batch, own))
                    n = parts[cell]
                    part = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    row, cell = np.repeat(row, n), np.repeat(cell, n)
                    for at in range(0, len(row), _COPIES):
                        some = slice(at, at + _COPIES)
                        yield batch.iloc[row[some]].assign(cell=cell[some], part=part[some])

        return run

    def look(asked: DataFrame, own: bool) -> DataFrame:
        asked = asked.select("vec_id", "vector", "worst")
        counts = asked.mapInPandas(count(own), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
        turns = {r["cell"]: -(-r["n"] // TURN_QUERIES) for r in counts}  # at most MAX_CELLS rows
        turns_of = F.element_at(F.array(*[F.lit(int(turns.get(c, 0))) for c in range(everywhere)]), (F.col("cell") + 1).cast("int"))
        sent = asked.mapInPandas(send(own), "vec_id long, vector array<double>, worst double, cell long, part long")
        sent = sent.withColumn("turn", F.pmod(F.xxhash64("vec_id"), turns_of))
        # A part meets every turn of its cell's queries; cells without queries drop out.
        points = placed.where(turns_of > 0).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), turns_of.cast("long") - 1)))
        by = ["cell", "part", "turn"]
        return sent.groupBy(*by).cogroup(points.groupBy(*by)).applyInPandas(_search(tree, limit, k + 1), FOUND)

    at_home = stage(look(queries.withColumn("worst", F.lit(float("inf"))), own=True), "found")
    full = _best(at_home, k + 1).groupBy("query_id").agg(F.min("score").alias("_least"), F.count(F.lit(1)).alias("_n"))
    bound = F.when(F.col("_n") > k, F.greatest(F.lit(0.0), square + longest**2 - 2 * F.col("_least")))
    bounded = queries.join(full, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", F.coalesce(bound, F.lit(float("inf"))).alias("worst")
    )
    best = _best(at_home.unionAll(look(stage(bounded, "bounded-queries"), own=False)), k + 1).drop("rank")
    # Back to every query that shares the vector.
    twins = asking.select("vector", F.col("vec_id").alias("_asked")).join(queries, "vector").select("_asked", F.col("vec_id").alias("query_id"))
    each = best.join(twins, "query_id").where("vec_id <> _asked").select(F.col("_asked").alias("query_id"), "vec_id", "score")
    return _best(each, k).select("query_id", "rank", "vec_id", "score")

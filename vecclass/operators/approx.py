"""Approximate k-nearest-neighbour classification by searching only nearby cells.

The training points are split into cells around the class centroids (each point
joins the cell of its nearest centroid).  A query is compared only with the
training points of its ``probes`` nearest cells, so the work per query falls
from the whole training table to roughly ``probes / cells`` of it.  Neighbours
in cells that were not probed can be missed; that is the bounded error this
trades for speed.

When the query table is within the checked size used by the exact search, the
queries (with the list of cells each one probes) and the centroids are sent to
every task, and each training partition is scanned where it lies: its rows are
assigned to cells in the task and every cell's rows meet only the queries that
probe that cell.  The training table is not shuffled.  Larger query tables use
a blocked join keyed by cell, with large cells split into blocks of bounded
size so that a dominant class never lands in one task.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM
from vecclass.operators import centroids as C
from vecclass.operators import neighbors as N
from vecclass.operators.neighbors import _merge_best, _query_table, as_matrix, nearest_in_block
from vecclass.sources.sinks import stage

# The cell search runs in Python workers; ship its code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cells searched per query.
DEFAULT_PROBES = 8
# Largest number of cells (classes) sent whole to every task; the probe lists are
# computed on the driver from the bounded query and centroid tables.
MAX_CELLS = 1024


def _nearest_cells(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre for every row (centres sorted by label: ties to the smaller)."""
    best = np.full(x.shape[0], np.inf)
    cell = np.zeros(x.shape[0], dtype=np.int64)
    for c in range(centres.shape[0]):
        diff = x - centres[c]
        d = np.einsum("ij,ij->i", diff, diff)
        closer = d < best
        best[closer] = d[closer]
        cell[closer] = c
    return cell


def _probe_lists(q: np.ndarray, centres: np.ndarray, probes: int) -> list[np.ndarray]:
    """For every cell, the positions of the queries that probe it."""
    d = np.stack([np.einsum("ij,ij->i", q - c, q - c) for c in centres], axis=1)
    order = np.argsort(d, axis=1, kind="stable")[:, :probes]
    lists = []
    for c in range(centres.shape[0]):
        lists.append(np.nonzero((order == c).any(axis=1))[0])
    return lists


def _cell_search(query_ids, query_matrix, centres, probe_lists, k: int, dim: int, chunk_rows: int):
    """``mapInArrow`` function: nearest ``k`` per query among the partition's rows in its probed cells."""

    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        qids, q, cents, lists = query_ids.value, query_matrix.value, centres.value, probe_lists.value
        tables = {}
        best = None
        pending, pending_rows = [], 0

        def query_table(c):
            if c not in tables:
                tables[c] = _query_table(q[lists[c]])
            return tables[c]

        def flush(parts):
            nonlocal best
            chunk = pa.concat_tables(parts).combine_chunks()
            x = as_matrix(chunk.column("features"), dim)
            cells = _nearest_cells(x, cents)
            steps = []
            for c in np.unique(cells):
                if lists[c].shape[0] == 0:
                    continue
                rows = np.nonzero(cells == c)[0]
                found = nearest_in_block(chunk.take(pa.array(rows)), query_table(c), k, dim, part)
                steps.append(
                    (
                        lists[c][found.column("query_id").to_numpy()],
                        found.column("train_id").to_numpy(),
                        found.column("dist").to_numpy(),
                        found.column("label").combine_chunks(),
                    )
                )
            if steps:
                best = _merge_best(steps if best is None else [best, *steps], k)

        for batch in batches:
            if batch.num_rows == 0:
                continue
            pending.append(pa.Table.from_batches([batch]))
            pending_rows += batch.num_rows
            if pending_rows >= chunk_rows:
                flush(pending)
                pending, pending_rows = [], 0
        if pending:
            flush(pending)
        if best is None:
            return
        rows, tids, dist, labels = best
        yield pa.RecordBatch.from_pydict(
            {
                "query_id": pa.array(qids[rows], pa.int64()),
                "train_id": pa.array(tids, pa.int64()),
                "label": labels,
                "dist": pa.array(dist, pa.float64()),
                "_blk": pa.array(np.full(rows.shape[0], part, dtype=np.int32)),
            }
        )

    return run


def knn_predict_approx(
    queries: DataFrame,
    train: DataFrame,
    k: int = 5,
    dim: int = DEFAULT_DIM,
    probes: int = DEFAULT_PROBES,
    block_rows: int = N.TRAIN_BLOCK_ROWS,
) -> DataFrame:
    """``id, label, prediction`` per query from the ``k`` nearest points of its nearest cells."""
    if k <= 0:
        raise ValueError("k must be positive")
    spark = train.sparkSession
    cents = stage(C.class_centroids(train, dim), "cell-centres")
    n_cells = cents.count()
    if n_cells == 0:
        raise ValueError("the training set is empty")
    n_query = queries.count()
    small = n_query <= N.MAX_BROADCAST_QUERIES and n_query * dim * 8 <= N.MAX_BROADCAST_QUERY_BYTES
    if small and n_cells <= MAX_CELLS:
        cands, groups = _scan_cells(spark, queries, train, cents, k, dim, probes, block_rows)
    else:
        cands, groups = _blocked_cells(spark, queries, train, cents, k, dim, probes, block_rows)
    top = stage(N.cut_candidates(cands, k, ["query_id"]).drop("_blk", "rank"), "near-cells")
    # Queries whose cells hold fewer than k points are searched everywhere.
    served = top.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(served, F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        everywhere = N.knn_join(short.select("id", "features"), train, k, dim).drop("rank")
        top = top.join(served, "query_id", "left_semi").unionByName(everywhere)
    winners = N.majority_vote(N.neighbor_votes(top))
    return queries.select("id", "label").join(winners, F.col("id") == F.col("query_id")).select(
        "id", "label", "prediction"
    )


def _scan_cells(spark, queries, train, cents, k, dim, probes, block_rows):
    # Both tables are bounded by the checks of the caller: at most MAX_CELLS centroids
    # and MAX_BROADCAST_QUERY_BYTES of query vectors.
    centre_rows = sorted(cents.select("label", "centroid").collect(), key=lambda r: r.label.encode("utf-8"))
    centres = np.array([r.centroid for r in centre_rows], dtype=np.float64)
    table = queries.select("id", "features").toArrow()
    q = as_matrix(table.column("features"), dim)
    sc = spark.sparkContext
    ids = sc.broadcast(table.column("id").to_numpy())
    matrix = sc.broadcast(q)
    b_centres = sc.broadcast(centres)
    lists = sc.broadcast(_probe_lists(q, centres, probes))
    t = train.select("id", "label", "features")
    parts = t.rdd.getNumPartitions()
    parallel = sc.defaultParallelism
    if parts < parallel:
        parts = 4 * parallel
        t = t.repartition(parts)
    fn = _cell_search(ids, matrix, b_centres, lists, k, dim, block_rows)
    return t.mapInArrow(fn, N.CANDIDATE_SCHEMA), parts


def _blocked_cells(spark, queries, train, cents, k, dim, probes, block_rows):
    assigned = C.nearest_centroid(train.select("id", "features"), cents, dim, keep=["id"])
    cells = stage(train.join(assigned.select("id", F.col("prediction").alias("_cell")), "id"), "cells")
    sizes = cells.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"))
    total = cells.count()
    parallel = spark.sparkContext.defaultParallelism
    per_block = max(1, min(block_rows, math.ceil(total / max(1, parallel))))
    sizes = sizes.withColumn("_subs", F.greatest(F.lit(1), F.ceil(F.col("_n") / per_block)).cast("int"))
    # The cell table has one row per class; numbering its blocks needs no partitioning.
    running = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    numbered = stage(
        sizes.withColumn("_base", (F.sum("_subs").over(running) - F.col("_subs")).cast("int")).select(
            "_cell", "_subs", "_base"
        ),
        "cell-blocks",
    )
    n_blocks = int(numbered.agg(F.sum("_subs")).first()[0])
    cell_tab = F.broadcast(numbered)
    t = cells.join(cell_tab, "_cell").select(
        F.lit(True).alias("_train"),
        "id",
        "label",
        "features",
        (F.col("_base") + F.pmod(F.xxhash64("id"), F.col("_subs"))).cast("int").alias("_blk"),
    )
    nearest = N.knn_join(queries.select("id", "features"), C.centroid_points(cents), probes, dim)
    probed = queries.select("id", "features").join(
        nearest.select(F.col("query_id").alias("id"), F.col("label").alias("_cell")), "id"
    )
    q = probed.join(cell_tab, "_cell").select(
        F.lit(False).alias("_train"),
        "id",
        F.lit(None).cast("string").alias("label"),
        "features",
        F.explode(F.sequence(F.col("_base"), F.col("_base") + F.col("_subs") - 1)).alias("_blk"),
    )
    return N.search_blocks(t.unionByName(q), n_blocks, k, dim), n_blocks

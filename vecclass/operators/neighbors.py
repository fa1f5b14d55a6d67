"""Exact k-nearest-neighbour search, neighbour ranking and voting.

Search has three shapes, chosen by the size of the query table or by the caller:

* **Query table within a checked size** (row count and bytes of vectors): the
  query vectors are sent once to every task and the training partitions are
  scanned where they lie, so the training table, the large side, is never
  shuffled.  Each task keeps a running nearest-``k`` list per query over its
  rows and emits at most ``k`` rows per query.
* **Larger query tables**: :func:`vecclass.operators.pivots.pivot_join` sends every
  query only to the cells of the training table that can hold a neighbour.
* **Given block sizes**: a blocked join.  Training points are hashed by id into
  ``TB`` blocks and query points into ``QB`` blocks; every training block meets
  every query block exactly once in a group, so each pair is compared once and
  no side is broadcast.  Block counts follow the table sizes, so every group
  stays bounded however large the tables grow.

Inside a task, NumPy pre-selects candidates with one matrix product and a
proven rounding bound, then measures the kept pairs exactly, adding squared
differences in dimension order (the same arithmetic as the Spark expression
used elsewhere).  The candidates are cut to the final ``k`` per query by a
window ``row_number`` over (distance, training id), which Spark plans with a
partial group limit before the shuffle, merging in levels when there are many
partitions or blocks.

Ties are deterministic: equal distances keep the smaller training id, and a tied
vote goes to the smallest label in binary string order.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, euclidean

# The search function runs in Python workers; ship its code with the task so that
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_SCHEMA = "query_id long, train_id long, label string, dist double, _blk int"

# Training rows per block; a block and one query block are held in memory together.
TRAIN_BLOCK_ROWS = 200_000
# Query rows per block.
QUERY_BLOCK_ROWS = 20_000
# Candidate groups merged at once when cutting candidates down to k per query.
MERGE_FAN_IN = 256
# Largest query table sent whole to every task (rows, and bytes of vectors).
MAX_BROADCAST_QUERIES = 200_000
MAX_BROADCAST_QUERY_BYTES = 64 * 1024 * 1024
# Below this many training points per query, ranks come from one window per query.
MAX_WINDOW_GROUP = 5_000_000
# Shuffle partitions of a blocked search; beyond it a partition holds several blocks.
MAX_PARTITIONS = 20_000
# Distance-matrix elements computed at once inside a group.
_CHUNK_ELEMENTS = 2_000_000
# Ranked rows handed to Spark at once.
_RANKED_ROWS = 100_000

def _slack(dim: int) -> float:
    """Bound on the rounding error of the matrix-product distance estimate, relative to
    ``|q|^2 + |t|^2``: four times the worst case for sums of ``dim`` products plus the
    exact distance's own rounding (about ``4 * (dim + 3)`` units in the last place)."""
    return 16 * (dim + 3) * 2.0**-53

# Blocks per core for the search, so an uneven partition costs little.
_BLOCKS_PER_CORE = 4


def _empty_candidates() -> pa.Table:
    return pa.table(
        {
            "query_id": pa.array([], pa.int64()),
            "train_id": pa.array([], pa.int64()),
            "label": pa.array([], pa.string()),
            "dist": pa.array([], pa.float64()),
            "_blk": pa.array([], pa.int32()),
        }
    )


def as_matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """The vectors of a column as rows of a matrix; all must hold ``dim`` finite numbers."""
    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    sizes = arr.value_lengths().to_numpy(zero_copy_only=False)
    if not (sizes == dim).all() or not np.isfinite(values).all():
        raise ValueError(f"every vector must hold {dim} finite numbers")
    return values.reshape(-1, dim)


def _exact_rows(q: np.ndarray, t_by_dim: np.ndarray, dim: int) -> np.ndarray:
    """Distances from every row of ``q`` to every training row, added in dimension order."""
    a = np.subtract.outer(q[:, 0], t_by_dim[0])
    np.multiply(a, a, out=a)
    d = np.empty_like(a)
    for j in range(1, dim):
        np.subtract.outer(q[:, j], t_by_dim[j], out=d)
        np.multiply(d, d, out=d)
        np.add(a, d, out=a)
    return np.sqrt(a, out=a)


def _exact_pairs(q: np.ndarray, t: np.ndarray, rows: np.ndarray, cols: np.ndarray, dim: int) -> np.ndarray:
    """Distances of the given (query row, training row) pairs, added in dimension order."""
    out = np.empty(len(rows))
    step = max(1, _CHUNK_ELEMENTS // dim)
    for at in range(0, len(rows), step):
        diff = q[rows[at : at + step]] - t[cols[at : at + step]]
        acc = diff[:, 0] * diff[:, 0]
        for j in range(1, dim):
            acc += diff[:, j] * diff[:, j]
        out[at : at + step] = np.sqrt(acc)
    return out


def nearest_in_block(train: pa.Table, queries: pa.Table, k: int, dim: int, blk: int) -> pa.Table:
    """Nearest ``k`` training rows of every query row, by (distance, training id).

    Candidates are pre-selected with one matrix product, using
    ``|q - t|^2 = |q|^2 + |t|^2 - 2 q.t``.  That estimate can differ from the
    exact distance by rounding, by at most ``_slack(dim) * (|q|^2 + |t|^2)``, a bound
    of its own for every pair.  A training row is kept if the least its distance can
    be is within the k-th smallest of what distances can be at most; this set contains
    the exact k nearest, ties included, and one very long vector does not widen it.  The
    kept pairs are then measured exactly, adding squared differences in
    dimension order, and ranked by that exact distance and the training id.
    """
    nt, nq = train.num_rows, queries.num_rows
    if nt == 0 or nq == 0:
        return _empty_candidates()
    t = as_matrix(train.column("features"), dim)
    q = as_matrix(queries.column("features"), dim)
    tid = train.column("id").to_numpy()
    qid = queries.column("id").to_numpy()
    labels = train.column("label").combine_chunks()
    kk = min(k, nt)
    tn = np.einsum("ij,ij->i", t, t)
    qn = np.einsum("ij,ij->i", q, q)
    estimate = bool(np.isfinite(tn).all() and np.isfinite(qn).all())
    t_by_dim = None if estimate else np.ascontiguousarray(t.T)
    slack = _slack(dim)
    step = max(1, _CHUNK_ELEMENTS // nt)
    out_q, out_t, out_d = [], [], []
    for s in range(0, nq, step):
        qc = q[s : s + step]
        m = qc.shape[0]
        if estimate:
            approx = qc @ t.T
            approx *= -2.0
            approx += qn[s : s + m, None]
            approx += (tn * (1 + slack))[None, :]  # at most, but for the query's share of the bound
            if nt > kk:
                kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
                approx -= (2 * slack * tn)[None, :]  # at least
                rows, cols = np.nonzero(approx <= (kth + 2 * slack * qn[s : s + m])[:, None])
            else:
                rows, cols = np.nonzero(np.ones((m, nt), dtype=bool))
            dist = _exact_pairs(qc, t, rows, cols, dim)
        else:
            full = _exact_rows(qc, t_by_dim, dim)
            if nt > kk:
                kth = np.partition(full, kk - 1, axis=1)[:, kk - 1]
                rows, cols = np.nonzero(full <= kth[:, None])
            else:
                rows, cols = np.nonzero(np.ones_like(full, dtype=bool))
            dist = full[rows, cols]
        order = np.lexsort((tid[cols], dist, rows))
        rows, cols, dist = rows[order], cols[order], dist[order]
        first = np.searchsorted(rows, rows, side="left")
        keep = (np.arange(rows.shape[0]) - first) < kk
        out_q.append(qid[s + rows[keep]])
        out_t.append(cols[keep])
        out_d.append(dist[keep])
    cols = np.concatenate(out_t)
    n = cols.shape[0]
    return pa.table(
        {
            "query_id": pa.array(np.concatenate(out_q), pa.int64()),
            "train_id": pa.array(tid[cols], pa.int64()),
            "label": labels.take(pa.array(cols)),
            "dist": pa.array(np.concatenate(out_d), pa.float64()),
            "_blk": pa.array(np.full(n, blk, dtype=np.int32)),
        }
    )


def _merge_best(parts: list[tuple], k: int) -> tuple:
    """Keep the ``k`` best (distance, training id) per query row across candidate lists."""
    rows = np.concatenate([p[0] for p in parts])
    tids = np.concatenate([p[1] for p in parts])
    dist = np.concatenate([p[2] for p in parts])
    labels = pa.concat_arrays([p[3] for p in parts])
    order = np.lexsort((tids, dist, rows))
    rows, tids, dist = rows[order], tids[order], dist[order]
    first = np.searchsorted(rows, rows, side="left")
    keep = np.nonzero((np.arange(rows.shape[0]) - first) < k)[0]
    return rows[keep], tids[keep], dist[keep], labels.take(pa.array(order[keep]))


def _query_table(q: np.ndarray) -> pa.Table:
    """Query matrix as an Arrow table whose ids are the row positions."""
    flat = pa.array(q.reshape(-1))
    feats = pa.FixedSizeListArray.from_arrays(flat, q.shape[1]).cast(pa.list_(pa.float64()))
    return pa.table({"id": pa.array(np.arange(q.shape[0]), pa.int64()), "features": feats})


def _stream_search(query_ids, query_matrix, k: int, dim: int, chunk_rows: int):
    """``mapInArrow`` function: the nearest ``k`` training rows of the partition for every query.

    ``query_ids`` and ``query_matrix`` are broadcast variables.  Training rows are
    taken in chunks of ``chunk_rows``; a running best list per query is merged
    with each chunk's, so the partition emits at most ``k`` rows per query.
    """

    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        qids = query_ids.value
        qtab = _query_table(query_matrix.value)
        best = None
        pending, pending_rows = [], 0

        def flush(tables):
            nonlocal best
            found = nearest_in_block(pa.concat_tables(tables), qtab, k, dim, part)
            step = (
                found.column("query_id").to_numpy(),
                found.column("train_id").to_numpy(),
                found.column("dist").to_numpy(),
                found.column("label").combine_chunks(),
            )
            best = step if best is None else _merge_best([best, step], k)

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


def _group_search(k: int, dim: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        blk = int(key[0].as_py())
        is_train = table.column("_train").to_numpy(zero_copy_only=False)
        train = table.filter(pa.array(is_train))
        queries = table.filter(pa.array(~is_train))
        return nearest_in_block(train, queries, k, dim, blk)

    return run


def _blocks(n_rows: int, block_rows: int, at_least: int = 1) -> int:
    return max(at_least, math.ceil(n_rows / block_rows))


def _most_queries(dim: int) -> int:
    return min(MAX_BROADCAST_QUERIES, MAX_BROADCAST_QUERY_BYTES // (8 * dim))


def _small_table(queries: DataFrame, dim: int) -> pa.Table:
    """At most one row past the limit: enough to tell whether the table is small, and all of it when it is."""
    return queries.select("id", "features").limit(_most_queries(dim) + 1).toArrow()


def knn_candidates(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    dim: int = DEFAULT_DIM,
    train_block_rows: int = TRAIN_BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    broadcast_queries: bool | None = None,
    query_table: pa.Table | None = None,
) -> tuple[DataFrame, int]:
    """Up to ``k`` nearest candidates per query from every training partition or block.

    ``queries`` has ``id, features``; ``train`` has ``id, label, features``.
    Returns the candidates and the number of groups they came from.

    When the query table is within a checked size (rows and bytes) it is sent
    once to every task, and the training partitions are scanned where they lie,
    with no shuffle of the training table.  Larger query tables use the blocked
    join (:func:`search_blocks`).  ``broadcast_queries`` forces either way.
    ``query_table`` holds the rows of ``queries`` if the caller has them already.
    """
    spark = queries.sparkSession
    n_train = train.count()
    if n_train == 0:
        raise ValueError("the training set is empty")
    parallel = spark.sparkContext.defaultParallelism
    table = None
    limit = _most_queries(dim)
    if broadcast_queries is not False:
        table = query_table if query_table is not None else _small_table(queries, dim)
        n_query = table.num_rows
    else:
        n_query = queries.count()
    small = n_query <= limit
    if broadcast_queries if broadcast_queries is not None else small:
        if not small:
            raise ValueError("the query table is too large to send to every task")
        if n_query == 0:
            return spark.createDataFrame([], CANDIDATE_SCHEMA), 1
        sc = spark.sparkContext
        ids = sc.broadcast(table.column("id").to_numpy())
        matrix = sc.broadcast(as_matrix(table.column("features"), dim))
        t = train.select("id", "label", "features")
        parts = t.rdd.getNumPartitions()
        if parts < parallel:
            # A small input in few files: spread the compute over all cores.
            parts = _BLOCKS_PER_CORE * parallel
            t = t.repartition(parts)
        cands = t.mapInArrow(_stream_search(ids, matrix, k, dim, train_block_rows), CANDIDATE_SCHEMA)
        return cands, parts
    if table is not None and not small:
        n_query = queries.count()
    tb = _blocks(n_train, train_block_rows, at_least=min(_BLOCKS_PER_CORE * parallel, max(1, n_train)))
    qb = _blocks(n_query, query_block_rows)
    t = train.select(
        F.lit(True).alias("_train"),
        "id",
        "label",
        "features",
        F.pmod(F.xxhash64("id"), F.lit(tb)).cast("int").alias("_tb"),
        F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("_qb"),
    )
    q = queries.select(
        F.lit(False).alias("_train"),
        "id",
        F.lit(None).cast("string").alias("label"),
        "features",
        F.explode(F.sequence(F.lit(0), F.lit(tb - 1))).alias("_tb"),
        F.pmod(F.xxhash64("id"), F.lit(qb)).cast("int").alias("_qb"),
    )
    blocks = t.unionByName(q).select("_train", "id", "label", "features", (F.col("_tb") * qb + F.col("_qb")).alias("_blk"))
    return search_blocks(blocks, tb * qb, k, dim), tb * qb


def search_blocks(blocks: DataFrame, n_blocks: int, k: int, dim: int = DEFAULT_DIM) -> DataFrame:
    """Nearest ``k`` training rows of every query row within each block.

    ``blocks`` has ``_train`` (true for training rows), ``id``, ``label``,
    ``features`` and an integer block number ``_blk``.
    """
    # The search is compute-bound, so parallelism follows the number of blocks rather than
    # the (small) number of bytes shuffled, up to a number of partitions Spark handles well.
    grouped = blocks.repartitionByRange(min(max(1, n_blocks), MAX_PARTITIONS), "_blk").groupBy("_blk")
    return grouped.applyInArrow(_group_search(k, dim), CANDIDATE_SCHEMA)


def cut_candidates(cands: DataFrame, k: int, by: list) -> DataFrame:
    w = Window.partitionBy(*by).orderBy("dist", "train_id")
    return cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def knn_join(queries: DataFrame, train: DataFrame, k: int, dim: int = DEFAULT_DIM, **blocking) -> DataFrame:
    """``query_id, train_id, label, dist, rank``: the ``k`` nearest training points per query.

    Rank runs from 1; equal distances keep the smaller training id; a training
    vector equal to the query has distance 0 and counts.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    if not blocking:
        table = _small_table(queries, dim)
        if table.num_rows > _most_queries(dim):
            from vecclass.operators.pivots import pivot_join

            return pivot_join(queries, train, k, dim)
        blocking = {"query_table": table}
    cands, groups = knn_candidates(queries, train, k, dim, **blocking)
    level = 1
    while groups > MERGE_FAN_IN:
        level *= MERGE_FAN_IN
        groups = math.ceil(groups / MERGE_FAN_IN)
        merged = cut_candidates(cands, k, ["query_id", (F.col("_blk") / level).cast("int")])
        cands = merged.drop("rank")
    top = cut_candidates(cands, k, ["query_id"])
    return top.select("query_id", "train_id", "label", "dist", F.col("rank").cast("int").alias("rank"))


def neighbor_votes(neighbors: DataFrame) -> DataFrame:
    """``query_id, label, votes``: unweighted label counts among each query's neighbours."""
    return neighbors.groupBy("query_id", "label").agg(F.count(F.lit(1)).alias("votes"))


def majority_vote(votes: DataFrame) -> DataFrame:
    """``query_id, prediction, top_votes``: most votes, ties to the smallest label."""
    best = votes.groupBy("query_id").agg(F.min(F.struct((-F.col("votes")).alias("neg"), F.col("label"))).alias("_b"))
    return best.select("query_id", F.col("_b.label").alias("prediction"), (-F.col("_b.neg")).alias("top_votes"))


def votes_by_k(neighbors: DataFrame, ks: list[int]) -> DataFrame:
    """``query_id, predictions``: the majority label for each number of neighbours in ``ks``, as a map.

    Each neighbour's label gets its running count along the rank.  Counts only grow, so
    the best count up to a rank is the vote of that many neighbours, ties to the smallest
    label.  A query with fewer neighbours than k lets all of them vote.
    """
    along = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    count = F.count(F.lit(1)).over(Window.partitionBy("query_id", "label").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    counted = neighbors.select("query_id", "rank", "label", (-count).alias("_votes"))
    led = counted.select("query_id", "rank", F.min(F.struct("_votes", "label")).over(along)["label"].alias("_leader"))
    winners = [F.max_by(F.when(F.col("rank") <= k, F.col("_leader")), F.when(F.col("rank") <= k, F.col("rank"))) for k in ks]
    return led.groupBy("query_id").agg(
        F.map_from_arrays(F.array(*[F.lit(k) for k in ks]), F.array(*winners)).alias("predictions")
    )


def weighted_vote(neighbors: DataFrame) -> DataFrame:
    """``query_id, prediction``: neighbours vote with weight 1 / distance.

    Where some neighbours are at distance 0, only these vote.  Totals within a
    relative 1e-9 of the largest are tied; the smallest tied label wins.
    """
    nearest = F.min("dist").over(Window.partitionBy("query_id"))
    # Relative to the nearest, so that very small or large distances keep their digits.
    weight = F.when(nearest > 0, nearest / F.col("dist")).otherwise((F.col("dist") == 0).cast("double"))
    totals = neighbors.select("query_id", "label", weight.alias("_w")).groupBy("query_id", "label").agg(F.sum("_w").alias("_w"))
    best = F.max("_w").over(Window.partitionBy("query_id"))
    tied = totals.withColumn("_best", best).where(F.col("_w") >= F.col("_best") * (1 - 1e-9))
    return tied.groupBy("query_id").agg(F.min("label").alias("prediction"))


def tied_votes(votes: DataFrame) -> DataFrame:
    """Queries whose top vote count is shared by two or more labels, and the label chosen."""
    top = F.max("votes").over(Window.partitionBy("query_id"))
    marked = votes.withColumn("_top", top)
    at_top = F.col("votes") == F.col("_top")
    summary = marked.groupBy("query_id").agg(
        F.max("_top").alias("top_votes"),
        F.count_if(at_top).cast("int").alias("n_tied"),
        F.min(F.when(at_top, F.col("label"))).alias("prediction"),
    )
    return summary.where(F.col("n_tied") >= 2)


def knn_predict(queries: DataFrame, train: DataFrame, k: int, dim: int = DEFAULT_DIM, **blocking) -> DataFrame:
    """``id, label, prediction`` for every query (label is the query's own, possibly null)."""
    votes = neighbor_votes(knn_join(queries.select("id", "features"), train, k, dim, **blocking))
    winners = majority_vote(votes)
    return queries.select("id", "label").join(winners, F.col("id") == F.col("query_id")).select(
        "id", "label", "prediction"
    )


def _pairs(queries: DataFrame, train: DataFrame, dim: int, carry: list[str]) -> DataFrame:
    q = queries.select(F.col("id").alias("query_id"), F.col("features").alias("_qf"))
    t = train.select(F.col("id").alias("train_id"), *carry, F.col("features").alias("_tf"))
    n_query = queries.limit(MAX_BROADCAST_QUERIES + 1).count()
    if n_query <= MAX_BROADCAST_QUERIES:
        pairs = t.crossJoin(F.broadcast(q))
    else:
        spark = queries.sparkSession
        tb = _blocks(train.count(), TRAIN_BLOCK_ROWS, at_least=spark.sparkContext.defaultParallelism)
        qb = _blocks(queries.count(), QUERY_BLOCK_ROWS)
        tq = t.select(
            "*",
            F.pmod(F.xxhash64("train_id"), F.lit(tb)).alias("_tb"),
            F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("_qb"),
        )
        qq = q.select(
            "*",
            F.explode(F.sequence(F.lit(0), F.lit(tb - 1))).alias("_tb"),
            F.pmod(F.xxhash64("query_id"), F.lit(qb)).alias("_qb"),
        )
        pairs = tq.join(qq, ["_tb", "_qb"])
    return pairs.select("query_id", "train_id", *carry, euclidean("_qf", "_tf", dim).alias("dist"))


def pairwise_distances(queries: DataFrame, train: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``query_id, train_id, dist`` for every (query, training) pair.

    The query side is broadcast when its row count is within a checked limit;
    otherwise both sides are hashed into blocks and joined on the block numbers,
    so each pair still meets exactly once.
    """
    return _pairs(queries, train, dim, [])


def _rank_all(train, dim: int):
    """``mapInArrow`` function: all training points in order of distance from every query of the partition.

    ``train`` is a broadcast variable: ids in ascending order, labels, and the vectors by dimension.
    """

    def run(batches):
        ids, labels, by_dim = train.value
        step = max(1, _CHUNK_ELEMENTS // len(ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                some = batch.slice(start, step)
                dist = _exact_rows(as_matrix(some.column("features"), dim), by_dim, dim)
                for query, away in zip(some.column("id").to_pylist(), dist, strict=True):
                    order = np.argsort(away, kind="stable")  # equal distances keep the order of ids
                    for at in range(0, len(order), _RANKED_ROWS):
                        rows = order[at : at + _RANKED_ROWS]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "query_id": pa.array(np.full(len(rows), query, np.int64)),
                                "train_id": pa.array(ids[rows]),
                                "label": labels.take(pa.array(rows)),
                                "dist": pa.array(away[rows]),
                                "rank": pa.array(np.arange(at + 1, at + 1 + len(rows), dtype=np.int32)),
                            }
                        )

    return run


def rank_neighbors(queries: DataFrame, train: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Every training point ranked by distance from every query, from 1, ties by training id.

    A training table within a checked size is sent once to every task, which ranks it for its
    own queries, so no pair is moved or sorted outside the task that makes it.  For a larger
    one the pairs are shuffled by query.
    """
    from vecclass.sources.positions import number_rows

    most = MAX_BROADCAST_QUERY_BYTES // (8 * dim)
    table = train.select("id", "label", "features").limit(most + 1).toArrow()
    if 0 < table.num_rows <= most:
        table = table.sort_by("id")
        by_dim = np.ascontiguousarray(as_matrix(table.column("features"), dim).T)
        sc = train.sparkSession.sparkContext
        known = sc.broadcast((table.column("id").to_numpy(), table.column("label").combine_chunks(), by_dim))
        asked = queries.select("id", "features").repartition(_BLOCKS_PER_CORE * sc.defaultParallelism)
        return asked.mapInArrow(_rank_all(known, dim), "query_id long, train_id long, label string, dist double, rank int")
    pairs = _pairs(queries, train, dim, ["label"])
    if train.limit(MAX_WINDOW_GROUP + 1).count() <= MAX_WINDOW_GROUP:
        w = Window.partitionBy("query_id").orderBy("dist", "train_id")
        ranked = pairs.withColumn("rank", F.row_number().over(w))
    else:
        ranked = number_rows(pairs, order_by=["dist", "train_id"], group_by=["query_id"], name="rank", start=1)
    return ranked.select("query_id", "train_id", "label", "dist", F.col("rank").cast("int").alias("rank"))

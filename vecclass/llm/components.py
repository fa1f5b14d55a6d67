"""Connected components of a graph given as edges, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecclass.sources.sinks import stage


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: every node's larger (or not larger) neighbours move to its smallest neighbour.

    Smallest neighbours come from a grouped minimum that combines before the
    shuffle, and join back to the edges, where a node with very many edges can be split.
    """
    if larger:
        seen = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = F.col("b") > F.col("a")
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        moved = F.lit(True)
    lowest = seen.groupBy("a").agg(F.min("b").alias("_m"))
    joined = seen.join(lowest, "a").withColumn("_m", F.least("_m", "a"))
    out = joined.where(moved).select(F.col("b").alias("a"), F.col("_m").alias("b"))
    if not larger:
        out = out.unionAll(lowest.select("a", F.col("_m").alias("b")))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) but the roots themselves.

    The root is the smallest node of the component.  Rounds of alternating star
    steps shorten all paths at once, so their number grows with the logarithm of
    the longest path; each round's edges are written out, so a lost executor does
    not restart the earlier ones.  Self-loops and repeated edges are allowed.
    """
    state = stage(edges.where("a <> b").distinct(), "edges")
    mark = None
    while True:
        found = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = found
        state = stage(_hang(_hang(state, larger=True), larger=False), "edges")

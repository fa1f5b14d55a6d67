"""Gap-free row positions in a total order, computed without a single-task sort.

Spark DataFrames have no row order.  To number rows 0, 1, 2, ... in the order of
some columns (optionally restarting per group), the rows are range-partitioned
and sorted on those columns, each row records its place inside its partition, and
the partition is pinned with a reliable checkpoint so that a re-run cannot move
rows between partitions.  A small table of per-partition (and per-group) counts
then gives every partition its starting offset.  Work is spread over all
partitions; only the count table, one row per partition and group, is shared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecclass.sources.workspace import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    name: str = "id",
    start: int = 0,
    min_partitions: int = -1,
) -> DataFrame:
    """Add ``name``: the row's 0-based position (plus ``start``) in ``order_by`` order.

    With ``group_by``, positions restart in every group.  ``order_by`` together
    with ``group_by`` must identify rows uniquely for the numbering to be stable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [*group_by, *order_by]
    # As many ranges as the input has splits (each about one file split in size),
    # and at least one per core and ``min_partitions``.
    n = max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism, min_partitions)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_seq"), _LOCAL_BITS)
    ranged = ranged.withColumn("_part", part).withColumn(
        "_local", F.col("_seq") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    )
    spans = ranged.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    spans = spans.select("_part", *group_by, "_offset", "_first")
    # Without groups there is one row per range, few enough for every task.
    out = ranged.join(spans if group_by else F.broadcast(spans), ["_part", *group_by])
    pos = F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)
    return out.withColumn(name, pos.cast("bigint")).drop("_seq", "_part", "_local", "_offset", "_first")


def positional_join(
    left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str], name: str = "id"
) -> DataFrame:
    """Pair row *i* of ``left`` with row *i* of ``right``, each in its own order.

    Both sides are numbered from 0 with :func:`number_rows` and joined on the
    number, whatever their partitioning; surplus rows of the longer side are
    dropped.  The result has ``name`` and the columns of both sides (which must
    not share other names).
    """
    a = number_rows(left, order_by=left_order, name=name)
    b = number_rows(right, order_by=right_order, name=name)
    return a.join(b, name, "inner")

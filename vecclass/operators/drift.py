"""How far the values of arriving vectors have moved away from known ones.

For every position of the vectors, the arrivals of a group are compared with all known
points by the largest gap between the two cumulative distributions (the two-sample
Kolmogorov-Smirnov statistic).  Equal values are counted batch by batch before anything is
sorted, so a value that most rows share costs few rows.  Values are then cut into ranges, as
many as the tables need; running counts inside a range start from the totals of the ranges
before it, so neither a position nor a group is ever sorted in one task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, NAN
from vecclass.operators.evaluate import ratio
from vecclass.operators.features import feature_stats, feature_stats_by
from vecclass.sources.sinks import stage


cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values in one range, which one task sorts.
RANGE_VALUES = 500_000


def _count_batches(by: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the equal values per position, and per group if ``by`` names one, of every batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features")
                sizes = features.value_lengths().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(sizes)), sizes)
                pos = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                values = features.flatten().to_numpy(zero_copy_only=False) + 0.0  # makes -0.0 equal to 0.0
                columns = {c: batch.column(c).take(pa.array(row)) for c in by}
                table = pa.table(columns | {"pos": pa.array(pos.astype(np.int32)), "_x": pa.array(values)})
                counted = table.group_by([*by, "pos", "_x"], use_threads=False).aggregate([([], "count_all")])
                yield from counted.select([*by, "pos", "_x", "count_all"]).rename_columns([*by, "pos", "_x", "_count"]).to_batches()

    return run


def _value_counts(points: DataFrame, by: list[str], name: str) -> DataFrame:
    kinds = "".join(f"`{c}` {points.schema[c].dataType.simpleString()}, " for c in by)
    rows = points.select(*by, "features")
    return rows.mapInArrow(_count_batches(by), f"{kinds}pos int, _x double, _count long").withColumnRenamed("_count", name)


def _ranges(known: DataFrame, arrived: DataFrame) -> int:
    """Ranges of values: at least one per core, and so many that each stays within ``RANGE_VALUES``."""
    spark = known.sparkSession
    values = sum(t.agg(F.sum(F.size("features"))).first()[0] or 0 for t in (known, arrived))
    least = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(least, math.ceil(values / RANGE_VALUES))


def _ranged_counts(known: DataFrame, arrived: DataFrame, by: str, ranges: int) -> DataFrame:
    """``by, pos, _x, _n, _known, _part``: how often each value occurs in each batch, written in ranges of values."""
    counts = _value_counts(arrived, [by], "_n").unionByName(_value_counts(known, [], "_known"), allowMissingColumns=True)
    return stage(
        counts.na.fill(0, ["_n", "_known"]).repartitionByRange(ranges, "pos", "_x").withColumn("_part", F.spark_partition_id()),
        "value-counts",
    )


def _before(counts: DataFrame, keys: list[str], count: str, name: str) -> DataFrame:
    """Per range and ``keys`` the sum of ``count`` over all earlier ranges."""
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy("_part", *keys).agg(F.sum(count).alias("_sum"))
    return sums.select("_part", *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(name))


def distribution_gaps(known: DataFrame, arrived: DataFrame, by: str) -> DataFrame:
    """``by, pos, n, drift``: largest gap between the shares of values up to any number, from 0 to 1.

    Both tables have valid ``features``; ``by`` is a column of ``arrived`` without nulls.
    Without known points ``drift`` is NaN; without arrivals there are no rows.
    """
    ranges = _ranges(known, arrived)
    counts = _ranged_counts(known, arrived, by, ranges)
    in_range = Window.partitionBy("_part", "pos")
    # Dealt out by range once for all windows, in as many partitions as there are ranges.
    running = counts.repartition(ranges, "_part", "pos").withColumns(
        {
            "_known_upto": F.sum("_known").over(in_range.orderBy("_x")),
            "_known_here": F.sum("_known").over(Window.partitionBy("_part", "pos", "_x")),
            "_upto": F.sum("_n").over(Window.partitionBy("_part", "pos", by).orderBy("_x")),
            "_here": F.sum("_n").over(Window.partitionBy("_part", "pos", by, "_x")),
        }
    ).where("_n > 0")
    placed = running.join(_before(counts, ["pos"], "_known", "_known_before"), ["_part", "pos"])
    placed = placed.repartition(ranges, "_part", "pos", by).join(
        _before(counts.where("_n > 0"), ["pos", by], "_n", "_n_before"), ["_part", "pos", by]
    )
    sizes = arrived.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    total = known.agg(F.count(F.lit(1)).alias("_total"))
    upto, known_upto = F.col("_upto") + F.col("_n_before"), F.col("_known_upto") + F.col("_known_before")
    # Between two values of a group only the known share grows, so the gap is widest at a value or just before one.
    at = F.abs(ratio(upto, "n") - ratio(known_upto, "_total"))
    just_before = F.abs(ratio(upto - F.col("_here"), "n") - ratio(known_upto - F.col("_known_here"), "_total"))
    gaps = placed.join(sizes, by).crossJoin(F.broadcast(total))  # one row
    return gaps.groupBy(by, "pos", "n").agg(F.max(F.greatest(at, just_before)).alias("drift"))


def value_drift(known: DataFrame, arrived: DataFrame, by: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """:func:`distribution_gaps` with ``shift``: how far the mean moved, as a share of the known range of values.

    ``shift`` is NaN where all known values are equal.
    """
    usual = feature_stats(known, dim).select("pos", "min", "max", F.col("mean").alias("_usual"))
    means = feature_stats_by(arrived, [by], dim).select(by, "pos", "mean").join(F.broadcast(usual), "pos")  # a row per position
    span = F.col("max") - F.col("min")
    shift = F.when(span == 0, F.lit(NAN)).otherwise((F.col("mean") - F.col("_usual")) / span)
    return distribution_gaps(known, arrived, by).join(means.select(by, "pos", shift.alias("shift")), [by, "pos"]).select(
        by, "pos", "n", "drift", "shift"
    )

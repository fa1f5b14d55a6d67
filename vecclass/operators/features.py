"""Feature statistics and transforms over point tables.

Statistics are computed with one aggregation whose per-dimension expressions are
unrolled, so a single scan with map-side partial aggregation produces them; the
result is a handful of rows.  Normalisers join that one-row statistics table to
the points with a broadcast, which is safe because its size is fixed by the
dimension.  Vectors longer than ``MAX_UNROLLED`` are cut into stretches first, so
that expressions stay small however long the vectors are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, MAX_UNROLLED, norm_sql, quote, scale

# Positions of a long vector that are summed up in one row.
STRETCH = 64


def scale_vectors(df: DataFrame, factor: float, features: str = "features") -> DataFrame:
    """Multiply every vector by a constant; any length, null vectors and elements kept."""
    return df.withColumn(features, scale(features, factor))


def l2_normalize(points: DataFrame, dim: int = DEFAULT_DIM, features: str = "features") -> DataFrame:
    """Rescale valid vectors to unit length as ``v * (1 / |v|)``; zero vectors become NaN."""
    n = norm_sql(features, dim)
    inv = F.expr(f"CASE WHEN {n} = 0 THEN double('NaN') ELSE 1.0D / {n} END")
    q = quote(features)
    scaled = F.expr(f"array({', '.join(f'{q}[{i}] * `_inv`' for i in range(dim))})")
    out = points.withColumn("_inv", inv).withColumn(features, scaled)
    return out.select(*points.columns)


def drop_zero_vectors(points: DataFrame, dim: int = DEFAULT_DIM, features: str = "features") -> DataFrame:
    v = F.col(features)
    return points.where(F.exists(v, lambda x: x != 0))


def feature_dimension(df: DataFrame, dim: int = DEFAULT_DIM, features: str = "features") -> DataFrame:
    """Vector lengths in a table: row count, null vectors, min/max length and rows of length ``dim``."""
    v = F.col(features)
    length = F.when(v.isNotNull(), F.size(v))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null_features"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
        F.count_if(length == dim).alias("n_len_%d" % dim),
    )


def _stat_struct(features: str, dim: int):
    """One aggregate expression: ``struct(_min0, _max0, _mean0, ..., _mean{dim-1})``."""
    q = quote(features)
    fields = []
    for i in range(dim):
        fields += [f"'_min{i}', min({q}[{i}])", f"'_max{i}', max({q}[{i}])", f"'_mean{i}', avg({q}[{i}])"]
    return F.expr(f"named_struct({', '.join(fields)})").alias("_stats")


def _unpivot_stats(wide: DataFrame, dim: int, keys: list[str]) -> DataFrame:
    rows = ", ".join(
        f"named_struct('pos', {i}, 'min', _stats._min{i}, 'max', _stats._max{i}, 'mean', _stats._mean{i})"
        for i in range(dim)
    )
    exploded = wide.select(*keys, F.expr(f"explode(array({rows}))").alias("_s"))
    return exploded.select(*keys, "_s.pos", "_s.min", "_s.max", "_s.mean")


def _long_stats(points: DataFrame, by: list[str], dim: int, features: str) -> DataFrame:
    """Per group and position ``pos, min, max, mean`` of long vectors, one aggregated row per stretch."""
    # Zeros fill the last stretch; their positions are left out below.
    filled = f"concat({quote(features)}, array_repeat(0D, {-dim % STRETCH}))"
    cut = f"transform(sequence(0, {dim - 1}, {STRETCH}), i -> slice({filled}, i + 1, {STRETCH}))"
    pieces = points.select(*by, F.posexplode(F.expr(cut)).alias("_stretch", "_piece"))
    wide = pieces.groupBy(*by, "_stretch").agg(_stat_struct("_piece", STRETCH))
    pos = (F.col("_stretch") * STRETCH + F.col("pos")).alias("pos")
    return _unpivot_stats(wide, STRETCH, [*by, "_stretch"]).select(*by, pos, "min", "max", "mean").where(F.col("pos") < dim)


def stats_row(points: DataFrame, dim: int = DEFAULT_DIM, features: str = "features") -> DataFrame:
    """One row of statistics for :func:`mean_range_normalize`.

    It has ``_min{i}``, ``_max{i}`` and ``_mean{i}`` for every dimension, or for long
    vectors one array ``_stats`` in the order of positions.
    """
    if dim > MAX_UNROLLED:
        each = F.sort_array(F.collect_list(F.struct("pos", "min", "max", "mean")))
        return _long_stats(points, [], dim, features).agg(each.alias("_stats"))
    return points.agg(_stat_struct(features, dim)).select("_stats.*")


def feature_stats(points: DataFrame, dim: int = DEFAULT_DIM, features: str = "features") -> DataFrame:
    """Per dimension ``pos, min, max, mean`` over all points."""
    return feature_stats_by(points, [], dim, features)


def feature_stats_by(
    points: DataFrame, by: list[str], dim: int = DEFAULT_DIM, features: str = "features"
) -> DataFrame:
    """Per group and dimension ``pos, min, max, mean``."""
    if dim > MAX_UNROLLED:
        return _long_stats(points, by, dim, features)
    return _unpivot_stats(points.groupBy(*by).agg(_stat_struct(features, dim)), dim, by)


def mean_range_normalize(
    points: DataFrame,
    dim: int = DEFAULT_DIM,
    stats: DataFrame | None = None,
    fill: float | None = None,
    features: str = "features",
) -> DataFrame:
    """Map element i to ``(x_i - mean_i) / (max_i - min_i)``.

    ``stats`` (from :func:`stats_row`) defaults to the statistics of ``points``
    itself; pass the training statistics to scale test data the same way.  A
    dimension with ``max = min`` gives NaN, or ``fill`` when given.
    """
    stats = stats if stats is not None else stats_row(points, dim, features)
    joined = points.crossJoin(F.broadcast(stats))
    q = quote(features)
    const = "double('NaN')" if fill is None else f"CAST({float(fill)!r} AS DOUBLE)"
    if dim > MAX_UNROLLED:
        span = "(_stats[i].max - _stats[i].min)"
        normalized = F.expr(f"transform({q}, (x, i) -> CASE WHEN {span} = 0 THEN {const} ELSE (x - _stats[i].mean) / {span} END)")
    else:
        elems = [
            f"CASE WHEN _max{i} - _min{i} = 0 THEN {const} ELSE ({q}[{i}] - _mean{i}) / (_max{i} - _min{i}) END"
            for i in range(dim)
        ]
        normalized = F.expr(f"array({', '.join(elems)})")
    out_cols = [normalized.alias(c) if c == features else F.col(c) for c in points.columns]
    return joined.select(*out_cols)

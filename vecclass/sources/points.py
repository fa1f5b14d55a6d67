"""Typed point tables: training points, query points and arriving points.

A *points* frame has ``(id, label, features array<double>)``.  The typed tables
may hold exact repeats of a row; rows sharing the key are copies, so repeats are
removed by key, which Spark does with a partial (map-side) aggregation before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, vector_fault


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key; rows sharing a key are exact copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def training_points(
    train: DataFrame, dim: int = DEFAULT_DIM, key: str = "point_id", dedupe: bool = True
) -> DataFrame:
    """Distinct rows with a non-null label and a valid vector, as ``(id, label, features)``."""
    rows = distinct_by_key(train, key) if dedupe else train
    return rows.where(F.col("label").isNotNull() & vector_fault("features", dim).isNull()).select(
        F.col(key).alias("id"), "label", "features"
    )


def query_points(
    queries: DataFrame, dim: int = DEFAULT_DIM, key: str = "point_id", dedupe: bool = True
) -> DataFrame:
    """Distinct rows with a valid vector (label may be null), as ``(id, label, features)``."""
    rows = distinct_by_key(queries, key) if dedupe else queries
    label = F.col("label") if "label" in rows.columns else F.lit(None).cast("string")
    return rows.where(vector_fault("features", dim).isNull()).select(
        F.col(key).alias("id"), label.alias("label"), "features"
    )


def truth(queries: DataFrame, key: str = "point_id", dedupe: bool = True) -> DataFrame:
    """Distinct rows with a known label, valid vector or not, as ``(id, label)``."""
    rows = distinct_by_key(queries, key) if dedupe else queries
    return rows.where(F.col("label").isNotNull()).select(F.col(key).alias("id"), "label")

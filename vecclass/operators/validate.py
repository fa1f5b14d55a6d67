"""Verdicts on points: which rows can train or be classified, and why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM, vector_fault
from vecclass.sources.points import distinct_by_key


def point_verdicts(train: DataFrame, dim: int = DEFAULT_DIM, key: str = "point_id") -> DataFrame:
    """One row per distinct key: ``key, label, valid, reason``.

    ``reason`` is the first of ``null_label``, ``null_features``, ``wrong_length``,
    ``null_element`` and ``not_finite`` that applies; ``valid`` is true exactly
    when there is none.  Spaces or a ``.0`` in a label are not faults.
    """
    reason = F.when(F.col("label").isNull(), F.lit("null_label")).otherwise(vector_fault("features", dim))
    return (
        distinct_by_key(train, key)
        .select(key, "label", reason.alias("reason"))
        .select(key, "label", F.col("reason").isNull().alias("valid"), "reason")
    )


def split_valid(train: DataFrame, dim: int = DEFAULT_DIM, key: str = "point_id") -> tuple[DataFrame, DataFrame]:
    """``(clean, rejects)``: distinct rows able to train, and the others with their reason."""
    reason = F.when(F.col("label").isNull(), F.lit("null_label")).otherwise(vector_fault("features", dim))
    checked = distinct_by_key(train, key).withColumn("reason", reason)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    rejects = checked.where(F.col("reason").isNotNull())
    return clean, rejects

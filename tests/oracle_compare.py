"""Comparison of a Spark result with a DuckDB result as multisets of rows.

Floating-point values are compared with a relative tolerance, because sums over
many rows depend on the order in which partitions are added.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import duckdb

TABLES = (
    "train_points",
    "query_points",
    "incoming_points",
    "train_lines",
    "test_lines",
)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _coarse(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.4g}")
    if isinstance(v, (list, tuple)):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_rows: Sequence, duck_rows: Sequence, rel: float = 1e-9, limit: int = 5) -> list:
    """Pairs of rows that differ after sorting both sides; empty when the results agree."""
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: repr(_coarse(r)))
    b = sorted((tuple(r) for r in duck_rows), key=lambda r: repr(_coarse(r)))
    if len(a) != len(b):
        return [("row counts", len(a), len(b))]
    out = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    return out[:limit]

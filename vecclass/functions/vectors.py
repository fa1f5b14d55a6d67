"""Column expressions over dense vectors held as ``array<double>``.

Vectors of a fixed, known dimension are handled with unrolled element
expressions so that Spark keeps them inside whole-stage code generation;
higher-order functions are used only where the length is arbitrary.

The unrolled expressions are written as one SQL expression each: building the
same tree from hundreds of small Python column operations costs seconds of
driver time per query, while the parsed SQL gives the identical plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimension declared for the point tables this library is normally used with.
DEFAULT_DIM = 28

# Longest vector whose elements are written out one by one in an expression.
MAX_UNROLLED = 256

# Reasons a vector cannot be used by a classifier, in the order they are checked.
VECTOR_FAULTS = ("null_features", "wrong_length", "null_element", "not_finite")

INF = float("inf")
NAN = float("nan")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sum_of(terms: list[str]) -> str:
    """``t0 + t1 + ...`` added left to right, in the order given."""
    return " + ".join(terms)


def vector_fault_sql(features: str, dim: int = DEFAULT_DIM) -> str:
    v = quote(features)
    return (
        f"CASE WHEN {v} IS NULL THEN 'null_features' "
        f"WHEN size({v}) <> {dim} THEN 'wrong_length' "
        f"WHEN exists({v}, x -> x IS NULL) THEN 'null_element' "
        f"WHEN exists({v}, x -> isnan(x) OR abs(x) = double('Infinity')) THEN 'not_finite' END"
    )


def vector_fault(features: str, dim: int = DEFAULT_DIM) -> Column:
    """First reason the vector is unusable, or null when it is valid.

    A valid vector is non-null, has exactly ``dim`` elements, and every element
    is non-null and finite.
    """
    return F.expr(vector_fault_sql(features, dim))


def squared_distance_sql(a: str, b: str, dim: int = DEFAULT_DIM) -> str:
    """Sum of squared element differences, added in dimension order."""
    qa, qb = quote(a), quote(b)
    if dim > MAX_UNROLLED:
        return f"aggregate(zip_with({qa}, {qb}, (x, y) -> (x - y) * (x - y)), 0D, (s, v) -> s + v)"
    return sum_of([f"(({qa}[{i}] - {qb}[{i}]) * ({qa}[{i}] - {qb}[{i}]))" for i in range(dim)])


def euclidean(a: str, b: str, dim: int = DEFAULT_DIM) -> Column:
    """Euclidean distance between two valid vectors of length ``dim``."""
    return F.expr(f"sqrt({squared_distance_sql(a, b, dim)})")


def norm_sql(v: str, dim: int = DEFAULT_DIM) -> str:
    q = quote(v)
    if dim > MAX_UNROLLED:
        return f"sqrt(aggregate({q}, 0D, (s, x) -> s + x * x))"
    return f"sqrt({sum_of([f'({q}[{i}] * {q}[{i}])' for i in range(dim)])})"


def scale(v: str | Column, factor: float | Column) -> Column:
    """Multiply every element by ``factor``; any length, nulls kept."""
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    return F.transform(as_col(v), lambda x: x * f)


def checked_vector(features: str, dim: int = DEFAULT_DIM) -> Column:
    """The vector itself; the query fails at one that is not ``dim`` finite numbers."""
    fault = vector_fault_sql(features, dim)
    return F.expr(f"CASE WHEN ({fault}) IS NULL THEN {quote(features)} ELSE raise_error(concat('unusable vector: ', {fault})) END")

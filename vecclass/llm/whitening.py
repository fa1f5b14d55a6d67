"""Embeddings turned into uncorrelated numbers of variance one.

Entries are rounded down to steps of 1/64, so that vectors become whole numbers and all
sums over them are exact, in whatever order tasks add them.  The covariance comes from
every different vector once.  To multiply all dimensions with each other, each task
writes the binary digits of a dimension side by side, one bit per vector: the number of
ones that two such bit rows share, weighted by the places of the digits, adds up to the
exact product.  The sums are centred as whole numbers before the eigenvectors are taken,
so that a large common offset costs no precision.

Vectors that are null or hold null or non-finite entries are left out, and so are those
of another length than most and those with entries too large for whole numbers (2**50 and
more).  Equal vectors and rows sharing an id each keep their row.  Directions without
variance have a null ``whitened``.  A ``deviation`` beyond 64 bits is null.  An empty table
gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS = 64
COMPONENTS = 16
_LIMB = 30
_ROWS = 16_384
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, steps: int = STEPS) -> DataFrame:
    """``vec_id, x``: usable vectors as whole numbers of steps of ``1 / steps``."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("_v")).where(F.size("_v") > 0)
    rows = rows.where(F.forall("_v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**50)))
    sizes = rows.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = sizes["n"] if sizes else 0
    return rows.where(F.size("_v") == length).select("vec_id", F.transform("_v", lambda c: F.floor(c * steps)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def bit_rows(x: np.ndarray) -> np.ndarray:
    """``[dimension, digit, word]``: the binary digits of every column of ``x`` (from 0 on), 64 rows to a word."""
    digits = max(1, int(x.max()).bit_length())
    padded = np.zeros((x.shape[1], -(-len(x) // 64) * 64), np.uint64)
    padded[:, : len(x)] = x.T
    rows = [np.packbits((padded >> np.uint64(i)).astype(np.uint8) & 1, axis=1).view(np.uint64) for i in range(digits)]
    return np.stack(rows, axis=1)


def cross_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The column sums of ``x`` and the sums of all products of two columns, exact, as Python integers."""
    low = x.min(axis=0)
    bits = bit_rows(x - low)
    dims, digits, _ = bits.shape
    place = np.array([1 << i for i in range(digits)], object)
    sums = np.bitwise_count(bits).sum(axis=2, dtype=np.int64) @ place
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        for a in range(digits):
            shared = np.bitwise_count(bits[i, a] & bits[i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (shared @ place) * (1 << a)
        products[i:, i] = products[i, i:]
    low = low.astype(object)
    shifted = np.outer(low, sums)
    return sums + len(x) * low, products + shifted + shifted.T + len(x) * np.outer(low, low)


def _limbs(numbers: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Integers of any size as ``position, limb, value``; values of the same limb may be added."""
    for at, number in enumerate(numbers.tolist()):
        limb = 0
        while number not in (0, -1):
            yield at, limb, number & ((1 << _LIMB) - 1)
            number, limb = number >> _LIMB, limb + 1
        if number:
            yield at, limb, number


def exact_scatter(x: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, column sums and sums of products of the vectors ``x``, as Python integers."""
    upper = np.triu_indices(dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + dims + len(upper[0]), object)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = _matrix(batch.column(0).slice(at, _ROWS))
                sums, products = cross_sums(rows)
                total += np.concatenate([[len(rows)], sums, products[upper]])
        columns = zip(*_limbs(total), strict=True) if total[0] else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["at", "limb", "value"])

    parts = x.select("x").mapInArrow(run, "at long, limb long, value long")
    total: defaultdict[int, int] = defaultdict(int)
    for at, limb, value in parts.groupBy("at", "limb").agg(F.sum("value")).collect():  # a few rows per pair of dimensions
        total[at] += value << (_LIMB * limb)
    found = np.array([total[i] for i in range(1 + dims + len(upper[0]))], object)
    products = np.zeros((dims, dims), object)
    products[upper] = found[1 + dims :]
    return found[0], found[1 : 1 + dims], np.triu(products) + np.triu(products, 1).T


def principal_components(n: int, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The covariance, its eigenvalues, largest first, and the eigenvectors as columns."""
    centred = n * products - np.outer(sums, sums)  # n**2 times the covariance, still exact
    covariance = (centred / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    return covariance, values[::-1], vectors[:, ::-1]


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, steps: int = STEPS
) -> DataFrame:
    """One row per usable vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``n`` counts the different vectors.  ``deviation`` is the squared distance to their
    mean, times ``(n * steps) ** 2``.  ``explained`` is the component's share of all
    variance, ``identity_error`` how far the covariance of ``whitened`` is from the
    identity at most.
    """
    rows = whole_vectors(vectors, id_col, vector_col, steps)
    first = rows.select(F.size("x")).first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    n, sums, products = exact_scatter(rows.select("x").distinct(), first[0])
    covariance, values, directions = principal_components(n, sums, products)
    count = min(components, first[0])
    real = values[:count] > max(values[0], 0) * len(values) * np.finfo(float).eps
    turn = directions[:, :count] / np.sqrt(np.where(real, values[:count], np.nan))
    error = np.abs(turn.T @ covariance @ turn - np.eye(count))[real][:, real].max(initial=0.0)
    explained = values[:count] / np.trace(covariance) if real.any() else np.zeros(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            largest = max(int(np.abs(x).max()) * n, int(np.abs(sums).max()))
            exact = np.int64 if 4 * largest**2 * len(sums) < 1 << 63 else object
            apart = x.astype(exact) * n - sums.astype(exact)
            deviation = [d if d < 1 << 63 else None for d in (apart * apart).sum(axis=1).tolist()]
            turned = (apart / n).astype(float) @ turn
            repeat = np.repeat(np.arange(len(x)), count)
            columns = [
                batch.column(0).take(pa.array(repeat)),
                pa.array(np.tile(np.arange(1, count + 1), len(x)).astype(np.int32)),
                pa.array(np.full(len(repeat), n)),
                pa.array(deviation, pa.int64()).take(pa.array(repeat)),
                pa.array(turned.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(repeat), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, WHITENED)

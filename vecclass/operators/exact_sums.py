"""Sums and means of vectors per label, free of rounding errors.

Adding doubles rounds at every step, so the usual sum depends on how rows are spread
over tasks, and a huge value can wipe out small ones.  Here every number is split into
whole multiples of powers of 2^32.  These are added as integers, in any order, and
each total is rounded once, at the end.  The result is the double nearest to the true
sum or mean, whatever the partitioning.

Each task sends one row per label and power, so a label that holds most rows costs no
more to combine than others.  Rows carry stretches of at most ``STRETCH`` positions,
which lets vectors be thousands of numbers long.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM
from vecclass.operators.neighbors import as_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 32
STRETCH = 256
# Numbers split at once, and numbers of running totals held by a task before it sends them on.
_AT_ONCE = 1 << 20
_HELD = 1 << 22

_PARTIAL = "label string, n long, power int, stretch int, parts array<long>"


def whole_parts(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``power, parts``: finite numbers as the sum of ``parts * 2^(32 * power)``, without a remainder."""
    if not np.isfinite(values).all():
        raise ValueError("only finite numbers can be added up")
    power = (math.frexp(np.abs(values).max(initial=0.0))[1] - 1) // BITS
    while values.any():
        parts = np.trunc(np.ldexp(values, -BITS * power))
        values = values - np.ldexp(parts, BITS * power)
        yield power, parts.astype(np.int64)
        power -= 1


def _add_up(dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function: the totals of a task's rows per label and power."""

    def send(counts: dict, totals: dict) -> pa.RecordBatch:
        rows = [{"label": label, "n": n} for label, n in counts.items()]
        for (label, power), parts in totals.items():
            for stretch in range(-(-dim // STRETCH)):
                piece = parts[stretch * STRETCH : (stretch + 1) * STRETCH]
                rows.append({"label": label, "n": 0, "power": power, "stretch": stretch, "parts": piece})
        kinds = {"label": pa.string(), "n": pa.int64(), "power": pa.int32(), "stretch": pa.int32(), "parts": pa.list_(pa.int64())}
        return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        totals: dict = {}
        step = max(1, _AT_ONCE // dim)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                coded = rows.column(0).dictionary_encode(null_encoding="encode")
                codes, labels = coded.indices.to_numpy(), coded.dictionary.to_pylist()
                order = np.argsort(codes, kind="stable")
                present, starts, sizes = np.unique(codes[order], return_index=True, return_counts=True)
                for code, size in zip(present, sizes, strict=True):
                    counts[labels[code]] = counts.get(labels[code], 0) + int(size)
                for power, parts in whole_parts(as_matrix(rows.column(1), dim)[order]):
                    for code, total in zip(present, np.add.reduceat(parts, starts, axis=0), strict=True):
                        key = (labels[code], power)
                        totals[key] = totals[key] + total if key in totals else total
                if (len(totals) + len(counts)) * dim > _HELD:
                    yield send(counts, totals)
                    counts, totals = {}, {}
        if counts:
            yield send(counts, totals)

    return run


def _nearest_double(total: int, power: int, n: int) -> float:
    """``total * 2^(32 * power) / n``, rounded once."""
    shift = BITS * power
    try:
        return (total << max(shift, 0)) / (n << max(-shift, 0))
    except OverflowError:
        return math.copysign(math.inf, total)


def _round_once(dim: int, mean: bool, name: str) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        n = sum(r["n"] for r in rows)
        pieces = [r for r in rows if r["power"] is not None]
        lowest = min((r["power"] for r in pieces), default=0)
        totals = [0] * dim
        for r in pieces:
            first = r["stretch"] * STRETCH
            for i, part in enumerate(r["parts"][: dim - first]):
                totals[first + i] += int(part) << BITS * (r["power"] - lowest)
        values = [_nearest_double(t, lowest, n if mean else 1) for t in totals]
        return pa.table({"label": pa.array([rows[0]["label"]], pa.string()), "n": [n], name: pa.array([values], pa.list_(pa.float64()))})

    return run


def exact_totals(points: DataFrame, dim: int = DEFAULT_DIM, mean: bool = False, name: str = "sums") -> DataFrame:
    """``label, n`` and, as ``name``, the element-wise sums (or means) of the vectors of each label.

    Vectors that are not ``dim`` finite numbers are an error; a sum beyond the range of
    doubles is infinite.
    """
    partial = points.select("label", "features").mapInArrow(_add_up(dim), _PARTIAL)
    # Decimals, as the totals of very many rows do not fit into 64 bits.
    sums = ", ".join(f"sum(cast(get(parts, {i}) AS decimal(20, 0)))" for i in range(min(dim, STRETCH)))
    added = (
        partial.repartition("label")
        .groupBy("label", "power", "stretch")
        .agg(F.sum("n").alias("n"), F.expr(f"array({sums})").alias("parts"))
    )
    return added.groupBy("label").applyInArrow(_round_once(dim, mean, name), f"label string, n long, {name} array<double>")

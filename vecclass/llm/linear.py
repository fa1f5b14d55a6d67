"""Logistic regression in NumPy, on a few dense features or on very many sparse ones."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRETCH = 1 << 15


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit_logistic(rows: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 25, weight: np.ndarray | float = 1.0) -> Callable:
    """A function from rows to log-odds, fitted by Newton's method with a ridge penalty.

    Columns are standardised first.  A target of one kind only gives that kind's
    smoothed frequency everywhere.  ``weight`` says how many rows each one stands for.
    """
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    x = np.hstack([(rows - mean) / spread, np.ones((len(rows), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    weights[-1] = log_odds((target.sum() + 0.5) / (len(target) + 1))
    if 0 < target.sum() < len(target):
        for _ in range(steps):
            p = probability(x @ weights)
            curve = (x * (weight * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(curve, x.T @ (weight * (target - p)) - penalty * weights)
            weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-6:
                break
    return lambda new: (new - mean) / spread @ weights[:-1] + weights[-1]


class SparseRows:
    """A sparse matrix, given by its entries in the order of their rows."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, shape: tuple[int, int]) -> None:
        order = np.argsort(column, kind="stable")
        self.shape = shape
        self._by_row = self._stretches(row, column, value)
        self._by_column = self._stretches(column[order], row[order], value[order])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The matrix times a vector of one number per column."""
        return self._sums(self._by_row, vector, self.shape[0])

    def back(self, vector: np.ndarray) -> np.ndarray:
        """The transposed matrix times a vector of one number per row."""
        return self._sums(self._by_column, vector, self.shape[1])

    @staticmethod
    def _stretches(line: np.ndarray, across: np.ndarray, value: np.ndarray) -> list[tuple]:
        """The entries in stretches whose intermediate results stay in the processor's cache."""
        cuts = [slice(a, a + _STRETCH) for a in range(0, len(line), _STRETCH)]
        return [(across[c], value[c], line[c] - line[c][0], slice(line[c][0], line[c][-1] + 1)) for c in cuts]

    @staticmethod
    def _sums(stretches: list[tuple], vector: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(size)
        for at, value, line, lines in stretches:
            out[lines] += np.bincount(line, value * vector[at])
        return out


def fit_implicit(
    times: Callable, back: Callable, squares: Callable, target: np.ndarray, rows: np.ndarray, width: int, ridge: float = 1.0, steps: int = 10
) -> np.ndarray:
    """One weight per column, fitted like :func:`fit_logistic` but without standardising or building the matrix.

    ``times`` and ``back`` multiply it, or its transpose, with a vector; ``squares`` gives
    the sum of each column's squares weighted by row.  Only the ``rows`` marked are learned
    from.  Newton steps are solved by conjugate gradients.  The intercept, fitted along, is
    left out of the result.
    """
    used = rows.astype(float)
    penalty = np.full(width + 1, ridge)
    penalty[-1] = 1e-6

    def along(weights: np.ndarray) -> np.ndarray:
        return times(weights[:-1]) + weights[-1]

    def against(error: np.ndarray) -> np.ndarray:
        return np.append(back(error), error.sum())

    weights = np.zeros(width + 1)
    weights[-1] = log_odds((target[rows].sum() + 0.5) / (rows.sum() + 1))
    odds = along(weights)
    for _ in range(steps):
        p = probability(odds)
        curve = used * (p * (1 - p) + 1e-6)
        steep = penalty + np.append(squares(curve), curve.sum())
        step, left = np.zeros(width + 1), against(used * (target - p)) - penalty * weights
        way = left / steep
        now = left @ way
        enough = 1e-3 * now
        for _ in range(12):
            bent = against(curve * along(way)) + penalty * way
            far = now / (way @ bent + 1e-300)
            step += far * way
            left -= far * bent
            before, now = now, left @ (left / steep)
            if now <= enough:
                break
            way = left / steep + now / before * way
        weights += step
        moved, odds = odds, along(weights)
        if (used * np.abs(moved - odds)).max() < 0.05:
            break
    return weights[:-1]

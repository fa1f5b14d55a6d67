"""Stretches of a text that say the same words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal)
that is several periods long and cannot be extended.  Candidates lie on a grid: a run
of four periods ``p`` holds a multiple of ``2 p`` whose word recurs one and two periods
later.  Summed over all periods the grid has about ``n log n / 2`` places.

How far each candidate really extends is answered by a compressed form of the texts.
Recompression replaces equal neighbours by one symbol and then pairs of neighbours by
one, in turns, until a few symbols are left.  Equal stretches are compressed alike except
at their ends, so two places are compared by climbing from words to ever longer symbols
while these agree, and down again to the first word that differs.  No suffix array is
needed, and a comparison takes a few steps per level however long the match.

A null text has no words.  Rows sharing an id and repeated rows are treated like others.
An empty table gives an empty result.  Columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecclass.llm.words import WordNumbers, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIODS = 4  # times its period that a run is long at least
LEAST_WORDS = 6
RUNS = "array<struct<start: long, length: long, period: long>>"
_FEW_SYMBOLS = 16


@dataclass
class Level:
    """A sequence of symbols and how the next level groups them into phrases.

    Places lie between symbols: place ``i`` is before symbol ``i``.  ``phrase`` gives for
    every place the last phrase that starts there or before, ``start`` the place where
    each phrase starts.  The phrases are runs of equal symbols if ``blocks``, else pairs
    and single symbols.
    """

    symbols: np.ndarray
    phrase: np.ndarray
    start: np.ndarray
    blocks: bool

    def advance(self, a: np.ndarray, b: np.ndarray, which: np.ndarray, way: int, to_phrases: bool) -> np.ndarray:
        """Move the places ``a[which]`` and ``b[which]`` past equal symbols, ``way`` 1 forwards or -1 backwards.

        With ``to_phrases`` those that both reach the edge of a phrase stop and are returned.
        """
        ready = [which[:0]]
        while len(which):
            x, y = a[which], b[which]
            if to_phrases:
                edge = (self.start[self.phrase[x]] == x) & (self.start[self.phrase[y]] == y)
                ready.append(which[edge])
                which, x, y = which[~edge], x[~edge], y[~edge]
            next_symbol = 0 if way > 0 else -1
            same = self.symbols[x + next_symbol] == self.symbols[y + next_symbol]
            which, x, y = which[same], x[same], y[same]
            step = np.minimum(self._left(x, way), self._left(y, way)) if self.blocks else 1
            a[which], b[which] = x + way * step, y + way * step
        return np.concatenate(ready)

    def _left(self, place: np.ndarray, way: int) -> np.ndarray:
        """How many symbols the run of equal symbols next to a place still has."""
        if way > 0:
            return self.start[self.phrase[place] + 1] - place
        return place - self.start[self.phrase[place - 1]]


class Grammar:
    """Symbols compressed level by level.  The first and the last one must occur only once."""

    def __init__(self, symbols: np.ndarray, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        symbols = symbols.astype(np.int64)
        self.levels: list[Level] = []
        names = int(symbols.max()) + 1

        def group(first: np.ndarray, blocks: bool) -> None:
            """Phrases start where ``first`` holds; equal ones of several symbols become the same new symbol."""
            nonlocal symbols, names
            start = np.flatnonzero(np.r_[first, True])
            size = np.diff(start)
            if size.max() > 1:
                self.levels.append(Level(symbols, np.cumsum(np.r_[first, True]) - 1, start, blocks))
                several = size > 1
                rest = size[several] if blocks else symbols[start[:-1][several] + 1]
                symbols = symbols[start[:-1]]
                found, name = np.unique(symbols[several] * (int(rest.max()) + 1) + rest, return_inverse=True)
                symbols[several] = names + name
                names += len(found)

        while len(symbols) > _FEW_SYMBOLS:
            group(np.r_[True, symbols[1:] != symbols[:-1]], blocks=True)
            # A pair is a symbol of one half of the alphabet before one of the other half.
            turn = np.diff(rng.integers(0, 2, names, dtype=np.int8)[symbols])
            group(np.r_[True, turn != (1 if (turn > 0).sum() >= (turn < 0).sum() else -1)], blocks=False)
        n = len(symbols)
        self.levels.append(Level(symbols, np.zeros(n + 1, int), np.zeros(1, int), blocks=False))

    def extent(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many symbols agree from the places ``a`` and ``b`` on, or before them if ``way`` is -1."""
        start, a, b = a, a.copy(), b.copy()
        level = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for n, layer in enumerate(self.levels[:-1]):
            going = layer.advance(a, b, going, way, to_phrases=True)
            a[going], b[going] = layer.phrase[a[going]], layer.phrase[b[going]]
            level[going] = n + 1
        for n in reversed(range(len(self.levels))):
            here = np.flatnonzero(level >= n)
            self.levels[n].advance(a, b, here, way, to_phrases=False)
            if n:
                below = self.levels[n - 1].start
                a[here], b[here] = below[a[here]], below[b[here]]
        return np.abs(a - start)


class Grid:
    """Places where runs are looked for in a text, ready-made for texts of up to ``longest`` words."""

    def __init__(self, longest: int = 1 << 15) -> None:
        every = np.arange(1, longest // PERIODS + 1)
        count = (longest - 1) // (2 * every)  # places 0, 2 p, 4 p, ... with two more periods behind them
        period = np.repeat(every, count)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)) * 2 * period
        needed = np.maximum(PERIODS * period, place + 2 * period + 1)  # the shortest text that has room
        order = np.argsort(needed, kind="stable")
        self.longest, self.place, self.period, self.needed = longest, place[order], period[order], needed[order]

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grid places whose word recurs one and two periods later, and these periods."""
        n = len(words)
        if n <= self.longest:
            count = int(np.searchsorted(self.needed, n, "right"))
            place, period = self.place[:count], self.period[:count]
            for times in (1, 2):
                again = np.flatnonzero(words[place] == words[place + times * period])
                place, period = place[again], period[again]
            return place, period
        places, periods = [], []
        for p in range(1, n // PERIODS + 1):
            later = words[2 * p :: 2 * p]
            again = np.flatnonzero((words[: n - 2 * p : 2 * p] == later) & (words[p : n - p : 2 * p] == later))
            places.append(again * 2 * p)
            periods.append(np.full(len(again), p))
        return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: Sequence[np.ndarray], grid: Grid, least: int = LEAST_WORDS) -> list[np.ndarray]:
    """Per text, given as word numbers, its runs: rows ``start, length, period`` by start, then period."""
    found = [grid.candidates(t) for t in texts]
    some = [i for i, (place, _) in enumerate(found) if len(place)]
    out = [np.empty((0, 3), np.int64)] * len(texts)
    if not some:
        return out
    # One sequence of all texts with candidates, kept apart by symbols that occur nowhere else.
    apart = max(int(texts[i].max()) for i in some) + 1
    size = np.array([len(texts[i]) + 1 for i in some])
    begin = 1 + np.cumsum(size) - size
    parts = [np.array([apart])]
    for k, i in enumerate(some):
        parts += [texts[i], np.array([apart + 1 + k])]
    grammar = Grammar(np.concatenate(parts))
    place = np.concatenate([found[i][0] + b for i, b in zip(some, begin, strict=True)])
    period = np.concatenate([found[i][1] for i in some])
    order = np.argsort(period, kind="stable")
    place, period = place[order], period[order]

    runs = np.empty((0, 3), np.int64)  # start, end, period
    known = np.full(int(size.sum()) + 1, -1)  # a run that holds each word
    at = 0
    while at < len(place):
        # Periods up to twice the smallest one left; places in a run with a divisor of the period give that run again.
        upto = int(np.searchsorted(period, 2 * period[at]))
        i, p = place[at:upto], period[at:upto]
        at = upto
        if len(runs):
            held = runs[known[i]]
            again = (known[i] >= 0) & (i + 2 * p < held[:, 1]) & (p % held[:, 2] == 0)
            i, p = i[~again], p[~again]
        start = i - grammar.extent(i, i + p, -1)
        end = i + p + grammar.extent(i, i + p, 1)
        long = end - start >= np.maximum(least, PERIODS * p)
        new = np.unique(np.stack([start[long], end[long], p[long]], axis=1), axis=0)
        for j, (s, e, _) in enumerate(new, len(runs)):
            known[s:e][known[s:e] < 0] = j
        runs = np.concatenate([runs, new])
    # The same stretch also has every multiple of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    owner = np.searchsorted(begin, runs[:, 0], "right") - 1
    runs = np.stack([runs[:, 0] - begin[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    order = np.lexsort((runs[:, 2], runs[:, 0], owner))
    runs, edges = runs[order], np.searchsorted(owner[order], np.arange(len(some) + 1))
    for i, a, b in zip(some, edges, edges[1:], strict=False):
        out[i] = runs[a:b]
    return out


def _kept(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside runs and in their first periods, joined by spaces."""
    if len(runs):
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period : start + length] = True
        words = [words[i] for i in np.flatnonzero(~gone)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, kept`` for every row of ``docs``.

    Words are parted by ASCII white space.  ``runs`` lists ``start, length, period`` of
    every stretch of at least ``least`` words and four periods, counted in words;
    ``kept`` is the text without what follows a run's first period.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, grid = WordNumbers(), Grid()
        for batch in batches:
            ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                if numbers.full:
                    numbers.clear()
                words = [t.encode().split() for t in texts[a:b]]
                numbered = numbers.number(list(chain.from_iterable(words)))[0]  # all at once: each call costs time
                runs = find_runs(np.split(numbered, np.cumsum([len(w) for w in words])[:-1]), grid, least)
                every = np.concatenate(runs)
                parts = [pa.array(np.ascontiguousarray(c)) for c in every.T]
                listed = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32)), pa.StructArray.from_arrays(parts, ["start", "length", "period"])
                )
                kept = pa.array([_kept(w, r) for w, r in zip(words, runs, strict=True)], pa.string())
                columns = [ids.slice(a, b - a), pa.array([len(w) for w in words], pa.int64()), listed, kept]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, n_words long, runs {RUNS}, kept string")

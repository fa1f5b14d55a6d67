"""Passages that occur more than once in a corpus, found by windows of doubling length.

A passage of ``words`` words can only repeat if the shorter windows inside it
repeat.  So windows of half the length are looked up first, and only where these
repeat are the full windows looked up.  Of the half-length windows it is enough to
take the one with the smallest hash inside each full window: equal full windows
choose equal ones, so no repeat is lost, and a tenth of the positions remains.

Looking up means bringing equal hashes together.  A window that occurs several
times among the documents a task has at hand is known to repeat at once, and only
one copy of its hash travels on.  A passage that a third of the corpus shares thus
reaches its reducer once per slice of documents, not once per document.

A null text has no words.  Rows sharing an id are judged as separate documents
unless their texts are equal too; repeated rows repeat each other.  An empty table
gives an empty result.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecclass.llm.words import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters of text whose windows are compared inside a task before any travel.
_SLICE_CHARS = 8_000_000
FOUND = "hash long, doc long, at int, n int"


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.encode().split() if text else []


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _widen(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every run of ``width`` values, doubling the run at each step."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def window_hashes(text: str | None, short: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``short`` and of ``words`` words, and the smallest short one in each long one."""
    from xxhash import xxh3_64_intdigest

    found = words_of(text)
    if len(found) < words:
        return (np.empty(0, np.uint64),) * 3
    half = _widen(np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)), short, _mix)
    return half, _mix(half[: len(found) - words + 1], half[words - short :]), _widen(half, words - short + 1, np.minimum)


def _chosen(half: np.ndarray, smallest: np.ndarray) -> np.ndarray:
    """Positions of the short windows that are smallest in some long one."""
    if not len(half):
        return np.empty(0, np.int64)
    span = len(half) - len(smallest)
    padded = np.concatenate([np.zeros(span, np.uint64), smallest, np.zeros(span, np.uint64)])
    return np.flatnonzero(_widen(padded, span + 1, np.maximum) == half)


def _look_up(hashes: list[np.ndarray], docs: list[int], at: list[np.ndarray]) -> pa.RecordBatch:
    """Rows to look up elsewhere (``hash`` set) and runs of positions known to repeat (``hash`` null)."""
    size = [len(h) for h in hashes]
    every, where = np.concatenate(hashes), np.concatenate(at)
    doc = np.repeat(np.array(docs, np.int64), size)
    order = np.argsort(every, kind="stable")
    new = np.r_[True, every[order][1:] != every[order][:-1]] if len(every) else np.empty(0, bool)
    alone = new & np.r_[new[1:], True][: len(new)]
    again = np.ones(len(every), bool)
    again[order[alone]] = False
    single, told = order[alone], order[new & ~alone]
    run = np.flatnonzero(again)
    start = np.r_[True, (np.diff(run) != 1) | (np.diff(where[run]) != 1) | (np.diff(doc[run]) != 0)][: len(run)]
    length = np.diff(np.r_[np.flatnonzero(start), len(run)])
    run = run[start]
    n = len(single) + len(told)
    columns = [
        pa.concat_arrays([pa.array(every[np.r_[single, told]].view(np.int64)), pa.nulls(len(run), pa.int64())]),
        pa.concat_arrays([pa.array(doc[single]), pa.nulls(len(told), pa.int64()), pa.array(doc[run])]),
        pa.array(np.r_[where[single], np.zeros(len(told), np.int64), where[run]].astype(np.int32)),
        pa.array(np.r_[np.ones(n, np.int64), length].astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["hash", "doc", "at", "n"])


def _short_windows(short: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts, _SLICE_CHARS):
                hashes, at = [], []
                for text in texts[a:b]:
                    half, _, smallest = window_hashes(text, short, words)
                    at.append(_chosen(half, smallest))
                    hashes.append(half[at[-1]])
                yield _look_up(hashes, docs[a:b], at)

    return run


def _long_windows(short: int, words: int, at_columns: list[int]):
    """Full windows whose chosen short window is among the repeated ones, given per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, found = (batch.column(i).to_pylist() for i in at_columns)
            for a, b in slices(texts, _SLICE_CHARS):
                hashes, at = [], []
                for text, runs in zip(texts[a:b], found[a:b], strict=True):
                    half, full, smallest = window_hashes(text, short, words)
                    at.append(np.flatnonzero(np.isin(smallest, half[_positions(runs)])))
                    hashes.append(full[at[-1]])
                yield _look_up(hashes, docs[a:b], at)

    return run


def _positions(runs: list[int]) -> np.ndarray:
    """Positions from packed runs: the start in the high, the length in the low 32 bits."""
    packed = np.array(runs, np.int64)
    start, n = packed >> 32, packed & 0xFFFFFFFF
    return np.repeat(start - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))


def _repeated(found: DataFrame) -> DataFrame:
    """``doc, runs``: per document the positions whose window occurs again anywhere."""
    # Known runs have no hash; spread them over the tasks by their own place.
    key = F.coalesce("hash", F.xxhash64("doc", "at"))
    same = Window.partitionBy("_key", "_known")
    counted = found.select("doc", "at", "n", key.alias("_key"), F.isnull("hash").alias("_known"))
    hits = F.count(F.lit(1)).over(same)
    again = counted.withColumn("_hits", hits).where("doc is not null and (_known or _hits > 1)")
    run = (F.shiftleft(F.col("at").cast("long"), 32) + F.col("n")).alias("run")
    return again.select("doc", run).groupBy("doc").agg(F.collect_list("run").alias("runs"))


def _keep(text: str | None, runs: list[int] | None, words: int) -> tuple[int, int, str]:
    """How many words a text has, how many of them repeated windows cover, and the others."""
    every = words_of(text)
    kept = every
    if runs:
        packed = np.array(runs, np.int64)
        start = packed >> 32
        change = np.bincount(start, minlength=len(every) + 1)
        change -= np.bincount(start + (packed & 0xFFFFFFFF) + words - 1, minlength=len(every) + 1)
        kept = [every[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return len(every), len(every) - len(kept), b" ".join(kept).decode()


def _without_repeats(docs: DataFrame, words: int) -> DataFrame:
    """``docs``, its columns renamed ``c0, c1, ...``, with ``n_words, n_removed, kept``."""
    at = docs.columns.index("text")
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    rows = docs.select(_row().alias("doc"), *columns)
    given = rows.join(_repeated_windows(rows, f"c{at}", words), "doc", "left").drop("doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            found = [_keep(t, r, words) for t, r in zip(texts, runs, strict=True)]
            new = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            names = [*batch.schema.names[:-1], "n_words", "n_removed", "kept"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=names)

    schema = given.drop("runs").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return given.mapInArrow(run, schema)


def _row() -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64("doc_id", "text")


def _repeated_windows(rows: DataFrame, text: str, words: int) -> DataFrame:
    """``doc, runs``: where repeated windows start in the column ``text`` of each row ``doc``."""
    short = (words + 1) // 2
    first = rows.select("doc", text).mapInArrow(_short_windows(short, words), FOUND)
    # All columns are kept here, so that Spark shuffles the rows once for this join and the last one.
    likely = rows.join(_repeated(first), "doc")
    at = [likely.columns.index(c) for c in ("doc", text, "runs")]
    # Sorted, so that a task run again sees the same documents together.
    return _repeated(likely.sortWithinPartitions("doc").mapInArrow(_long_windows(short, words, at), FOUND))


def remove_repeats(docs: DataFrame, words: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words of repeated windows.

    A window is ``words`` consecutive words of one document.  Every word covered by
    a window whose word sequence also starts anywhere else, in the same document or
    another, is removed; the remaining words are joined by one space.
    """
    found = _without_repeats(docs.select(F.col("doc_id").cast("long"), "text"), words)
    return found.select(F.col("c0").alias("doc_id"), "n_words", "n_removed", "kept")


def cut_repeats(docs: DataFrame, words: int = 35) -> DataFrame:
    """``docs`` with all their columns; texts with repeated windows lose those words.

    ``n_chars``, if there is such a column, follows the text.
    """
    found = _without_repeats(docs, words)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col(f"c{docs.columns.index('text')}"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[new.get(c, F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)])

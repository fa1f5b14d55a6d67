"""Document quality by co-training on a few labelled rows.

Two classifiers look at different sides of a page.  One reads its words; the other
sees what is known about the page: language tag, source, length and layout (lines,
kinds of characters, words said twice, how well the text compresses).  In every round each labels
unlabelled documents it is sure of for the other to learn from.  At the end both
are calibrated on labelled documents kept aside, and the mean of their calibrated
log-odds scores every document.

Every round scores all documents on the cluster.  From the unlabelled ones that a view is
sure of, a bounded number of each kind is drawn for the other view to learn from.

A text without any visible character scores 0 and is not kept.  Null tags are a
value like any other.  Rows sharing an id and repeated rows are scored like others.
An empty table gives an empty result; without labels of both kinds every visible
text scores 1.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecclass.llm.language import labelled_documents
from vecclass.llm.linear import fit_logistic, log_odds, probability
from vecclass.llm.subwords import VISIBLE, SubwordClassifier
from vecclass.sources.sinks import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LABELLED = 3_000
MAX_TOLD = 750
ROUNDS = 2
SURE = 0.97
KEEP_GOOD = 0.995
STOP_POOR = 0.95
_TAGS = 16
_ROWS = 1_000
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,", b"!?", b"#$%&*<>@[]^_`{|}~\\/=+"]


def page_facts(texts: Sequence[str], langs: Sequence[str | None], sources: Sequence[str | None]) -> np.ndarray:
    """One row of numbers per page: length, layout and hashed tags."""
    kinds = np.zeros((256, len(_KINDS)))
    for i, characters in enumerate(_KINDS):
        kinds[list(characters), i] = 1
    tags = np.zeros((len(texts), 2 * _TAGS))
    of_byte, size, packed, again, words = np.zeros((len(texts), 256)), *np.zeros((4, len(texts)))
    for i, text in enumerate(texts):
        raw, found = text.encode(), text.split()
        of_byte[i] = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        size[i], packed[i], words[i] = len(raw), len(zlib.compress(raw, 1)), len(found)
        again[i] = sum(map(eq, found, islice(found, 1, None)))  # a word said again at once
    for i, values in enumerate((sources, langs)):
        column = {v: zlib.crc32(repr(v).encode()) % _TAGS for v in set(values)}
        tags[np.arange(len(texts)), i * _TAGS + np.array([column[v] for v in values], int)] = 1
    counts = of_byte @ kinds
    lines = counts[:, 3]
    facts = (np.sqrt(again / (words + 1)), np.log1p(size), np.log1p(lines), packed / (size + 20), np.log1p(size / (lines + 1)))
    return np.hstack([np.sqrt(counts / np.maximum(size, 1)[:, None]), np.stack(facts, axis=1), tags])


_PAGE = ["text", "lang", "source"]


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in shorter batches, so that a task holds few texts as Python strings at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


class Views:
    """Both classifiers, fitted on labelled pages and on what each told the other."""

    def __init__(self, labelled: pd.DataFrame) -> None:
        """``labelled`` has ``text, lang, source, quality``; every fourth row only calibrates."""
        self.aside = np.arange(len(labelled)) % 4 == 3
        self.good = labelled["quality"].to_numpy().astype(bool)
        self.usable = all(len(set(self.good[part])) == 2 for part in (self.aside, ~self.aside))
        self.labelled = labelled
        self.reader = SubwordClassifier(word=VISIBLE, lower=False, echoes=True, buckets=2048, size=8, longest=3)
        if self.usable:
            self.rows = self._features(labelled)

    def _features(self, pages: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return self.reader.features(pages["text"].tolist()), page_facts(*(pages[c].tolist() for c in _PAGE))

    def fit(self, told: pd.DataFrame | None = None) -> None:
        """``told`` has ``text, lang, source``, the ``view`` that is sure (0 words, 1 page) and whether it is ``good``."""
        more = self._features(told) if told is not None and len(told) else None

        def known(view: int) -> tuple[np.ndarray, np.ndarray]:
            rows, good = self.rows[view][~self.aside], self.good[~self.aside]
            if more is None:
                return rows, good
            heard = (told["view"] != view).to_numpy()
            return np.concatenate([rows, more[view][heard]]), np.concatenate([good, told["good"].to_numpy()[heard]])

        words, good = known(0)
        self.reader.fit(words, np.where(good, "good", "poor").tolist(), epochs=8)
        self.by_page = fit_logistic(*known(1))
        views = [log_odds(self.reader.probabilities(self.rows[0][self.aside])[:, 0]), self.by_page(self.rows[1][self.aside])]
        self.scales = [fit_logistic(v[:, None], self.good[self.aside]) for v in views]
        both = probability(np.mean([scale(v[:, None]) for scale, v in zip(self.scales, views, strict=True)], axis=0))
        good = self.good[self.aside]
        # Few wrong labels must not let poor pages through.
        least = max(np.quantile(both[good], 1 - KEEP_GOOD), np.quantile(both[~good], STOP_POOR))
        self.lowest = min(0.5, float(least))

    def scorer(self) -> Callable[[list, list, list], tuple[np.ndarray, np.ndarray]]:
        """A function from texts, tags and sources to the sureness of both views and to their calibrated log-odds.

        It holds no training data, so it is small enough to travel to the tasks.
        """
        reader, by_page, scales = self.reader, self.by_page, self.scales

        def make() -> Callable:
            words = reader.scorer()

            def odds(texts: list, langs: list, sources: list) -> tuple[np.ndarray, np.ndarray]:
                views = log_odds(words(texts)[:, 0]), by_page(page_facts(texts, langs, sources))
                scaled = [scale(view[:, None]) for scale, view in zip(scales, views, strict=True)]
                return np.stack(views, axis=1), np.stack(scaled, axis=1)

            return odds

        return make


def _told(docs: DataFrame, labels: DataFrame, views: Views, most: int) -> pd.DataFrame:
    """Unlabelled pages that a view is sure of, up to ``most`` of each view and kind."""
    make = views.scorer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = make()
        for batch in _in_parts(batches):
            found = probability(odds(*(c.to_pylist() for c in batch.columns[2:]))[0])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found[:, 0]), pa.array(found[:, 1])], names=["row", "id", "p0", "p1"])

    row = F.xxhash64("doc_id", "text").alias("row")
    pages = docs.where(F.col("text").rlike(r"\S"))
    scored = pages.select(row, F.col("doc_id").cast("long").alias("id"), *_PAGE).mapInArrow(run, "row long, id long, p0 double, p1 double")
    sure = " or ".join(f"p{v} > {SURE} or p{v} < {1 - SURE}" for v in (0, 1))
    free = stage(scored.where(sure), "sure-pages").join(labels.select(F.col("doc_id").cast("long").alias("id")), "id", "left_anti")
    free = stage(free, "unlabelled-pages")
    picked = []
    for view in (0, 1):
        for good in (True, False):
            some = free.where(f"p{view} > {SURE}" if good else f"p{view} < {1 - SURE}").select("row").distinct()
            picked += [(r.row, view, good) for r in some.orderBy(F.xxhash64("row")).limit(most).collect()]
    chosen = docs.sparkSession.createDataFrame(picked, "row long, view int, good boolean")
    texts = docs.select(row, *_PAGE).join(F.broadcast(chosen.select("row").distinct()), "row").dropDuplicates(["row"])
    return texts.toPandas().merge(chosen.toPandas(), on="row").sort_values(["row", "view"], ignore_index=True)


def _judge(docs: DataFrame, labels: DataFrame, max_labelled: int, max_told: int) -> Callable[[], Callable]:
    """What makes a function from lists of texts, tags and sources to word score, page score, score and verdict."""
    labelled = labelled_documents(docs, labels, max_labelled, "quality", "lang", "source")
    views = Views(labelled)
    make, lowest = None, 0.5
    if views.usable:
        views.fit()
        for _ in range(ROUNDS):
            views.fit(_told(docs, labels, views, max_told))
        make, lowest = views.scorer(), views.lowest

    def judge() -> Callable:
        odds = make() if make else None

        def run(texts: list, langs: list, sources: list) -> list[np.ndarray]:
            texts = [t or "" for t in texts]
            seen = np.array([not (not t or t.isspace()) for t in texts], bool)
            if odds is None or not texts:
                return [seen * 1.0] * 3 + [seen]
            scaled = odds(texts, langs, sources)[1]
            both = probability(scaled.mean(axis=1)) * seen
            return [probability(scaled[:, 0]) * seen, probability(scaled[:, 1]) * seen, both, seen & (both >= lowest)]

        return run

    return judge


def score_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_told: int = MAX_TOLD
) -> DataFrame:
    """``doc_id, text_score, page_score, score, keep`` for every row of ``docs`` (``doc_id, text, lang, source``).

    Learns from at most ``max_labelled`` rows found in ``labels`` (``doc_id,
    quality`` 1 or 0).  In each round a view hears of up to ``max_told`` good and as many
    poor pages from the other.
    """
    judge = _judge(docs, labels, max_labelled, max_told)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = judge()
        for batch in _in_parts(batches):
            found = score(*(c.to_pylist() for c in batch.columns[1:]))
            names = ["doc_id", "text_score", "page_score", "score", "keep"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text", "lang", "source").mapInArrow(
        run, "doc_id long, text_score double, page_score double, score double, keep boolean"
    )


def drop_poor(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_told: int = MAX_TOLD
) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, with all their columns."""
    judge = _judge(docs, labels, max_labelled, max_told)
    at = [docs.columns.index(c) for c in ("text", "lang", "source")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = judge()
        for batch in _in_parts(batches):
            yield batch.filter(pa.array(score(*(batch.column(i).to_pylist() for i in at))[-1], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

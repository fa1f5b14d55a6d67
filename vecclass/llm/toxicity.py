"""Toxicity categories predicted one after the other by a chain of linear models.

A linear model with a ridge penalty weighs all words and word beginnings of the
labelled documents, hashed into buckets.  What tells toxic documents from clean ones
more clearly is penalised less, so a few frequent insults and many rare ones both
count, and nothing is left out.  Per document the strongest word, the sum over all
words and the frequency of telling words are the inputs of logistic models, one per
category.  A later category's model also sees the probabilities of the earlier ones,
so that it can build on them.  In training these come from models that have not seen
the document, and so do the words' weights, or later models would trust both too much.

The labels only say whether a document is toxic.  Two graver categories are derived
from them: toxic documents with repeated evidence, and those where it is dense.  These
clearer cases come first, and the verdict itself is the last link, which builds on them.

A null text, or one without words, has no evidence.  Rows sharing an id and repeated
rows are scored like others.  An empty table gives an empty result; without labelled
rows of both kinds nothing is toxic.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import chain as joined

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.llm.language import labelled_documents
from vecclass.llm.linear import SparseRows, fit_implicit, fit_logistic, probability
from vecclass.llm.subwords import LETTERS
from vecclass.llm.words import WordScores

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATEGORIES = ("repeated", "dense", "toxic")
MAX_LABELLED = 6_000
FOLDS = 5
_BEGINNINGS = (2, 3, 4, 5, 6)
_BUCKETS = 1 << 20
# Log-odds a word must add by itself to count as a telling one.
_TELLING = 0.5


def _terms(word: str) -> list[int]:
    """The buckets of a word and its beginnings."""
    parts = [word, *(word[:n] + "*" for n in _BEGINNINGS if len(word) > n)]
    return [zlib.crc32(p.encode()) % _BUCKETS for p in parts]


def _words(text: str) -> list[str]:
    return re.findall(LETTERS, text.lower())


def _facts(found: np.ndarray, times: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row per text: strongest word, sum of all, number and share of telling ones.

    ``found`` holds the scores of one text's words after the other's, ``times`` how often
    each occurs and ``first`` where each text begins.
    """
    hits = np.add.reduceat(times * (found > _TELLING), first)
    strongest = np.log1p(np.maximum(np.maximum.reduceat(found, first), 0))
    total = np.add.reduceat(times * found, first)
    return np.stack([strongest, np.arcsinh(total), np.log1p(hits), np.sqrt(hits / np.add.reduceat(times, first))], axis=1)


class TermCounts:
    """How often each text has each word, and which terms each word stands for.

    The table of texts by terms is the product of these two, which are much smaller.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        number: dict[str, int] = {}
        words, times = [np.empty(0, np.intp)], [np.empty(0)]
        for text in texts:
            found = Counter(_words(text))
            words.append(np.fromiter((number.setdefault(w, len(number)) for w in found), np.intp, len(found)))
            times.append(np.fromiter(found.values(), float, len(found)))
        size = np.array([len(w) for w in words[1:]])
        self.words, self.times = np.concatenate(words), np.concatenate(times)
        self.some, self.first = np.flatnonzero(size), (np.cumsum(size) - size)[size > 0]
        of_word = [_terms(w) for w in number]
        spread = np.array([len(t) for t in of_word], np.intp)
        self.buckets, terms = np.unique(np.fromiter(joined.from_iterable(of_word), np.intp), return_inverse=True)
        self.in_text = SparseRows(np.repeat(np.arange(len(texts)), size), self.words, self.times, (len(texts), len(number)))
        self.of_word = SparseRows(np.repeat(np.arange(len(number)), spread), terms, np.ones(len(terms)), (len(number), len(self.buckets)))
        self._hold(len(texts), np.cumsum(size), np.cumsum(spread) - spread, spread, terms)

    def _hold(self, n_texts: int, ends: np.ndarray, start: np.ndarray, spread: np.ndarray, terms: np.ndarray) -> None:
        """Keep, in the order of terms, which texts hold each one and the square of how often."""
        held, texts, squares = [np.empty(0, np.int32)], [np.empty(0, np.int32)], [np.empty(0, np.float32)]
        for at in range(0, n_texts, 256):
            upto = min(at + 256, n_texts)
            a, b = ends[at - 1] if at else 0, ends[upto - 1]
            size = spread[self.words[a:b]]
            text = np.repeat(np.arange(at, upto), np.diff(np.r_[a, ends[at:upto]]))
            place = np.arange(size.sum()) + np.repeat(start[self.words[a:b]] - np.cumsum(size) + size, size)
            pair, own = np.unique(terms[place] * n_texts + np.repeat(text, size), return_inverse=True)
            held.append((pair // n_texts).astype(np.int32))
            texts.append((pair % n_texts).astype(np.int32))
            squares.append((np.bincount(own, np.repeat(self.times[a:b], size), len(pair)) ** 2).astype(np.float32))
        of_term = np.concatenate(held)
        order = np.argsort(of_term, kind="stable")
        self._texts, self._squares = np.concatenate(texts)[order], np.concatenate(squares)[order]
        self._begin = np.unique(of_term[order], return_index=True)[1]

    def _per_term(self, of_text: np.ndarray, times: np.ndarray | float = 1.0) -> np.ndarray:
        return np.add.reduceat(times * of_text[self._texts], self._begin) if len(self._begin) else np.zeros(0)

    def weights(self, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """The log-odds that each occurrence of a term adds, by bucket, learned from the texts picked by ``rows``."""
        held, bad = self._per_term(rows.astype(float)), self._per_term((rows & toxic).astype(float))
        # How surprising a term's share of toxic texts is (its log-likelihood ratio) scales its column.
        usual, share = np.clip(toxic[rows].mean(), 1e-9, 1 - 1e-9), bad / np.maximum(held, 1)
        surprise = share * np.log(np.maximum(share, 1e-9) / usual) + (1 - share) * np.log(np.maximum(1 - share, 1e-9) / (1 - usual))
        scale = held * surprise / 5
        fitted = fit_implicit(
            lambda x: self.in_text.times(self.of_word.times(scale * x)),
            lambda error: scale * self.of_word.back(self.in_text.back(error)),
            lambda curve: scale**2 * self._per_term(curve, self._squares),
            toxic,
            rows,
            len(scale),
        )
        out = np.zeros(_BUCKETS, np.float32)
        out[self.buckets] = scale * fitted
        return out

    def facts(self, weights: np.ndarray) -> np.ndarray:
        """What :func:`_measure` finds in the texts, from their counted words."""
        out = np.zeros((self.in_text.shape[0], 4))
        if len(self.some):
            out[self.some] = _facts(self.of_word.times(weights[self.buckets])[self.words], self.times, self.first)
        return out


def _measure(weights: np.ndarray) -> Callable[[Sequence[str]], np.ndarray]:
    """A function from texts to one row each, as described in :func:`_facts`."""

    def score(words: Sequence[str]) -> np.ndarray:
        terms = [_terms(w) for w in words]
        size = np.array([len(t) for t in terms])
        return np.add.reduceat(weights[np.fromiter(joined.from_iterable(terms), np.int32)], np.cumsum(size) - size)[:, None]

    scores = WordScores(score, 1)

    def run(texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), 4))
        for some, first, found in scores.gather(texts, _words):
            out[some] = _facts(found[:, 0].astype(float), np.ones(len(found)), first)
        return out

    return run


def _learn(spark: SparkSession, texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Facts of each text by terms weighed without its fold, and the terms' weights from all texts.

    Every fold is a task of its own.
    """
    sent = spark.sparkContext.broadcast((texts, toxic))
    fold = np.arange(len(texts)) % FOLDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k in joined.from_iterable(batch.column(0).to_pylist() for batch in batches):
            terms = TermCounts(sent.value[0])
            weights = terms.weights(fold != k, sent.value[1])
            found = terms.facts(weights)[fold == k] if k < FOLDS else weights
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([found.tobytes()])], names=["fold", "found"])

    found = dict(spark.range(0, FOLDS + 1, 1, FOLDS + 1).mapInArrow(run, "fold long, found binary").collect())
    facts = np.zeros((len(texts), 4))
    for k in range(FOLDS):
        facts[fold == k] = np.frombuffer(found[k]).reshape(-1, 4)
    return facts, np.frombuffer(found[FOLDS], np.float32)


def fit_chain(spark: SparkSession, texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> Callable[[], Callable] | None:
    """What makes a function from texts to one probability per category; None without both kinds of labels.

    ``weight`` says how many documents each text stands for.  Each task makes its own, as it remembers the words it has seen.
    """
    if toxic.all() or not toxic.any():
        return None
    weight = weight / weight.mean()
    rows, weights = _learn(spark, texts, toxic)
    fold = np.arange(len(texts)) % FOLDS
    targets = [toxic & (np.expm1(rows[:, 2]) > 2.5), toxic & (rows[:, 3] ** 2 > 0.02), toxic]
    models = []
    for target in targets:
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            unseen[fold == k] = fit_logistic(rows[fold != k], target[fold != k], weight=weight[fold != k])(rows[fold == k])
        models.append(fit_logistic(rows, target, weight=weight))
        rows = np.hstack([rows, probability(unseen)[:, None]])

    def scorer() -> Callable[[Sequence[str]], np.ndarray]:
        measure = _measure(weights)

        def predict(new: Sequence[str]) -> np.ndarray:
            seen = measure(new)
            for model in models:
                seen = np.hstack([seen, probability(model(seen))[:, None]])
            return seen[:, 4:]

        return predict

    return scorer


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``toxic`` (boolean) and a probability ``p_<category>`` per category, for every row.

    Learns from at most ``max_rows`` documents found in ``labels`` (``doc_id, toxic`` 1 or 0).
    """
    sample = labelled_documents(docs, labels, max_rows, "toxic")
    told = sample["toxic"].to_numpy().astype(bool)
    chain = fit_chain(docs.sparkSession, sample["text"].tolist(), told, sample["weight"].to_numpy()) if len(sample) else None
    names = ["doc_id", "toxic", *(f"p_{c}" for c in CATEGORIES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = chain() if chain else None
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = predict(texts) if predict else np.zeros((len(texts), len(CATEGORIES)))
            columns = [batch.column(0), pa.array(found[:, -1] > 0.5), *(pa.array(np.ascontiguousarray(c)) for c in found.T)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, toxic boolean, " + ", ".join(f"{n} double" for n in names[2:])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

"""A linear text classifier over averaged, hashed subword embeddings.

A word is the mean of the embeddings of its character n-grams, which are hashed
into a fixed number of buckets; a text is the mean of its words; a linear softmax
over that mean gives class probabilities.  Training is stochastic gradient descent
in NumPy on a bounded sample.  A fitted model is a few small arrays, so it travels
to the tasks with their code, and since everything before the softmax is linear, a
word's contribution is worked out once for many texts.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from vecclass.llm.words import WordScores

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = r"[^\W\d_]+"
VISIBLE = r"\S+"
_ECHO = "\t"  # no word holds white space


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def set_aside(labels: Sequence[str]) -> np.ndarray:
    """Marks every tenth row of each label, so that rare labels keep theirs for training."""
    seen: Counter = Counter()
    out = np.zeros(len(labels), bool)
    for i, label in enumerate(labels):
        seen[label] += 1
        out[i] = seen[label] % 10 == 0
    return out


@dataclass
class SubwordClassifier:
    """``classes`` in the order of the probability columns; ``word`` is the pattern of a word.

    With ``echoes``, a word said again at once counts as one special word instead.
    """

    word: str = LETTERS
    lower: bool = True
    buckets: int = 4096
    size: int = 16
    longest: int = 4
    echoes: bool = False

    def __post_init__(self) -> None:
        self.classes: list[str] = []
        self.sharpness = 1.0
        self.prior = 0.0

    def _words(self):
        find = re.compile(self.word).findall
        if self.echoes:
            return lambda t: [_ECHO if w == before else w for before, w in pairwise(["", *find(t)])]
        return (lambda t: find(t.lower())) if self.lower else find

    def _grams(self, words: Sequence[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all words' n-grams, and for each the position of its word."""
        if isinstance(words, pa.Array):
            start, end, nothing = (pa.scalar(x, words.type) for x in ("<", ">\0", ""))
            joined = pc.binary_join_element_wise(start, pc.replace_substring(words, "\0", " "), end, nothing)
            marked = joined.buffers()[2][: pc.sum(pc.binary_length(joined)).as_py() - 1]
        else:
            marked = "\0".join([f"<{w}>".replace("\0", " ") for w in words]).encode()
        raw = np.frombuffer(marked, np.uint8).astype(np.uint32)
        word = np.cumsum(raw == 0)
        value = np.zeros(len(raw), np.uint32)
        buckets, owners = [], []
        for n in range(1, self.longest + 1):
            value = value[: len(raw) - n + 1] * np.uint32(0x01000193) + raw[n - 1 :]
            inside = (word[: len(value)] == word[n - 1 :]) & (raw[: len(value)] != 0)
            mixed = (value[inside] ^ (value[inside] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets.append((mixed >> np.uint32(12)) % np.uint32(self.buckets))
            owners.append(word[: len(value)][inside])
        return np.concatenate(buckets), np.concatenate(owners)

    def features(self, texts: Sequence[str]) -> np.ndarray:
        """One row per text: the share of each bucket in the mean over its words."""
        words, out = self._words(), np.zeros((len(texts), self.buckets), np.float32)
        for row, text in zip(out, texts, strict=True):
            found: dict[str, int] = {}
            for w in words(text):
                found[w] = found.get(w, 0) + 1
            if found:
                grams, owner = self._grams(list(found))
                weight = np.fromiter(found.values(), float, len(found)) / np.bincount(owner)
                row += np.bincount(grams, weight[owner], self.buckets).astype(np.float32)
                row /= row.sum()
        return out

    def fit(
        self, rows: np.ndarray, labels: Sequence[str], epochs: int = 40, seed: int = 7, weight: np.ndarray | None = None
    ) -> SubwordClassifier:
        """Train on rows from :meth:`features`.  Every tenth row of a class only sets the probabilities' sharpness.

        ``weight`` says how many rows each one stands for, if classes were drawn unevenly.
        """
        self.classes = sorted(set(labels))
        target = np.array([self.classes.index(x) for x in labels])
        aside = set_aside(labels)
        weight = np.ones(len(rows)) if weight is None else weight
        self.prior = np.log(np.bincount(target, weight) / np.bincount(target))
        rng = np.random.default_rng(seed)
        self.scale = 1 / np.sqrt(rows.mean(axis=0) + 1e-5)
        embed = rng.normal(0, 0.1, (self.buckets, self.size)).astype(np.float32)
        out = np.zeros((self.size, len(self.classes)), np.float32)
        bias = np.zeros(len(self.classes), np.float32)
        seen = [np.full_like(p, 1e-6) for p in (embed, out, bias)]
        train = np.flatnonzero(~aside)
        for _ in range(epochs):
            rng.shuffle(train)
            for at in range(0, len(train), 64):
                pick = train[at : at + 64]
                x = rows[pick] * self.scale
                mean = x @ embed
                error = softmax(mean @ out + bias)
                error[np.arange(len(pick)), target[pick]] -= 1
                error /= len(pick)
                steps = (x.T @ (error @ out.T), mean.T @ error, error.sum(axis=0))
                for p, s, g in zip((embed, out, bias), seen, steps, strict=True):
                    s += g * g  # each weight's step shrinks with its own past gradients
                    p -= 0.05 * g / np.sqrt(s)
        self.weights = (self.scale[:, None] * embed) @ out
        self.bias = bias
        if aside.any():
            logits = rows[aside] @ self.weights + bias
            tried = np.geomspace(0.05, 5, 40)
            own = np.arange(len(logits)), target[aside]
            loss = [-(weight[aside] * np.log(softmax(logits * k + self.prior)[own] + 1e-9)).sum() for k in tried]
            self.sharpness = float(tried[int(np.argmin(loss))])
        return self

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return softmax((rows @ self.weights + self.bias) * self.sharpness + self.prior)

    def scorer(self):
        """A function from texts to class probabilities that remembers words between calls."""
        words = _ECHO if self.echoes and self.word == VISIBLE else self._words()

        def score(new: Sequence[str] | pa.Array) -> np.ndarray:
            grams, owner = self._grams(new)
            sums = [np.bincount(owner, column[grams]) for column in self.weights.T]
            return np.stack(sums, axis=1) / np.bincount(owner)[:, None]

        means = WordScores(score, len(self.classes))
        return lambda texts: softmax((means.means(texts, words) + self.bias) * self.sharpness + self.prior)

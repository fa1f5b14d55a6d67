"""Token counts, periodic runs and whitening against plain computations.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import gc
import os
import random
import tracemalloc
import weakref
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecclass.llm import periodic, token_counts, whitening
from vecclass.llm.subwords import VISIBLE, SubwordClassifier
from vecclass.llm.words import TextEncoder, WordNumbers, WordScores, worker_encoder

TEXTS = [
    None,
    "",
    " ",
    "a plain text. With two sentences, and\na new line.",
    "two  spaces,\n\n lines \tand tabs ",
    "the string <|endoftext|> of a special token",
    "don't! 3.14, 5. ½. 漢字. é\r\nb .. ...",
    "long word " + "x" * 20_000,
    "again and " * 20_000,
]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b.", " ", " ", "\n", "!?", "'s", "é", "7", "\t", "<|endoftext|>"], k=12)) for _ in range(2_000)]
    want = [e.ids for e in Tokenizer.from_file(_file(name)).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in TextEncoder(_file(name)).encode(texts)] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_with_capitals_marks_and_closing_signs(name):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    pieces = ["J", "h", "I", "\u030c", "\u0331", "\u0307", "\u0130", "\u0958", "\u03a3", "$$", ".", "&", ").", "'S", "*", '"', "\x01", "\xa0", "\x1c", " ", " ", "\n", "\t"]
    texts = ["".join(rng.choices(pieces, k=14)) for _ in range(5_000)]
    want = [e.ids for e in Tokenizer.from_file(_file(name)).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in TextEncoder(_file(name)).encode(texts)] == want


@pytest.mark.parametrize(("texts", "most"), [(["Word word WORD wOrd"], 1), (["word word: word) word* word&"], 5)])
def test_few_strings_reach_the_tokenizer(monkeypatch, texts, most):
    asked = []
    encoder = TextEncoder(_file("word_bpe_49k.json"))
    encode = encoder._parts._encode
    monkeypatch.setattr(encoder._parts, "_encode", lambda strings: asked.extend(strings) or encode(strings))
    list(encoder.encode(texts))
    assert len(asked) <= most


def test_visible_words_are_not_kept_in_memory():
    reader = SubwordClassifier(word=VISIBLE, lower=False, echoes=True, buckets=64, size=2, longest=3)
    texts = [" ".join(f"{i}-{j}" for j in range(1_000)) for i in range(100)]
    score = reader.fit(reader.features(texts[:20]), ["a", "b"] * 10, epochs=1).scorer()
    expected = reader.probabilities(reader.features(texts[:3]))
    np.testing.assert_allclose(score(texts[:3]), expected, atol=1e-5)
    tracemalloc.start()
    try:
        score(texts)
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_are_remembered(spark, scratch, monkeypatch, name):
    rows = [(i % 9 if i < 20 else None, t, "x") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=_file(name)).encode
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(_file(name))

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

    want = sorted((d is None, d, len((t or "").encode()), len(encode(t or ""))) for d, t, _ in rows)
    known = f"{scratch}/counts"
    for more in range(3):
        monkeypatch.setattr(token_counts, "MAX_SENT", 0 if more == 2 else 100)
        new = docs.unionAll(spark.createDataFrame([(100, f"new text {more}", "x")], docs.schema)) if more else docs
        found = token_counts.count_tokens(new, _file(name), known).where("doc_id is null or doc_id < 100").collect()
        assert sorted((r.doc_id is None, r.doc_id, r.n_bytes, r.n_tokens) for r in found) == want
        added = spark.read.parquet(f"{known}/*/*")
        assert added.count() == added.select("content").distinct().count() == len({t or "" for t in TEXTS}) + more
    assert token_counts.count_tokens(docs.limit(0), _file(name), known).count() == 0


def _runs(words, least=6):
    """All runs, found by sliding along every period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= max(least, 4 * p):
                    found.setdefault((start, i + p - start), p)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", " ", "a", "a a a a a", "a a a a a a", "b a a a a a a a b", "  " * 8, "same line again \n" * 3_000]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 120))]
        at, p = rng.randrange(len(words)), rng.randint(1, 12)
        for i in range(at + p, min(len(words), at + p * rng.randint(3, 9))):
            words[i] = words[i - p]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = periodic.collapse_runs(docs.coalesce(1)).collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        words = (text or "").encode().split()
        want = _runs(words) if len(words) < 1_000 else [(0, 9_000, 3)]
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert [tuple(r) for r in row.runs] == want
        assert row.kept.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.n_words == len(words)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


class _Word(str):
    """A string whose end can be observed."""


def test_forgotten_words_leave_memory_at_once():
    numbers, word = WordNumbers(), _Word("once")
    seen = weakref.ref(word)
    assert numbers.number([word, "twice", word])[0].tolist() == [0, 1, 0]
    del word
    gc.disable()
    try:
        numbers.clear()
        assert seen() is None
    finally:
        gc.enable()
    assert numbers.number(["new"])[0].tolist() == [0]


def test_a_worker_that_scores_words_keeps_no_encoder():
    kept = weakref.ref(worker_encoder(_file("byte_bpe_50k.json")))
    assert worker_encoder(_file("byte_bpe_50k.json")) is kept()
    WordScores(lambda words: np.zeros((len(words), 1)), 1)
    assert kept() is None


def test_runs_in_texts_beyond_the_ready_made_grid():
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 3, n) for n in (200, 90, 41, 7)]
    texts[0][50:130] = np.tile(texts[0][50:61], 8)[:80]
    want = [_runs(t.tolist()) for t in texts]
    for longest in (16, 1 << 10):
        assert [[tuple(r) for r in found.tolist()] for found in periodic.find_runs(texts, periodic.Grid(longest))] == want


def test_whitening_is_exact(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + [1e6, 0, 0, -5, 0, 3e9]
    x[100:150] = x[7]
    odd = [None, [float("nan")] * 6, [None] * 6, [float("inf")] * 6, [1e300] * 6, [1.0], []]
    rows = [(i, v.tolist(), 9) for i, v in enumerate(x)] + [(900 + i, v, 9) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(5)
    found = whitening.whiten(table, components=4).orderBy("vec_id", "component").collect()
    assert len(found) == 300 * 4
    whole = [[int(np.floor(64 * c)) for c in v] for v in x]
    different = [list(v) for v in dict.fromkeys(map(tuple, whole))]
    n, sums = len(different), [sum(c) for c in zip(*different, strict=True)]
    assert {r.n for r in found} == {n}
    assert [r.deviation for r in found[::4]] == [sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in whole]
    centred = np.array([[float(c - Fraction(s, n)) for c, s in zip(v, sums, strict=True)] for v in different])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = np.array([[float(c - Fraction(s, n)) for c, s in zip(v, sums, strict=True)] for v in whole]) @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    got = np.array([r.whitened for r in found]).reshape(300, 4)
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-7)
    assert np.allclose([r.explained for r in found[:4]], values[:1:-1] / values.sum())
    assert found[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(table).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in found] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 3
    assert whitening.whiten(table.limit(0)).count() == 0
    far = table.select("vec_id", F.array(F.lit(2.0**49), F.col("vec_id").cast("double")).alias("embedding")).where("vec_id is not null")
    wide = far.unionAll(spark.createDataFrame([(2, [-(2.0**49), 5.0])], far.schema))
    assert {r.deviation for r in whitening.whiten(wide).collect()} == {None}

"""The corpus operators against brute-force versions, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecclass.llm import language, mixing, packing, quality, repeats, signatures, simhash, token_files, toxicity, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t", "one", "two words", "x" * 5000, "tab\tand  two spaces \n end ", "é ß 漢字 <|endoftext|>"]


def _texts(n, seed=1, words=120):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abdeginorstu") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(1, words))) for _ in range(n)]


def _docs(spark, texts, lang="en"):
    rows = [(i, t, lang, f"s{i % 3}", len(t) if t else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = _texts(60)
    passage = " ".join(f"w{i}" for i in range(50))
    texts += [texts[3], texts[3], "start " + passage + " end", passage, passage + " " + passage, *ODD, "long " * 30_000]
    return texts, _docs(spark, texts)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_tokenizer(name))
    found = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, end], "<u4") for e in found]


def test_packing_places_every_id_once_without_gaps(corpus):
    texts, docs = corpus
    want = _ids("byte_bpe_50k.json", texts, 1)
    rows = packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json")).collect()
    assert {(r.doc_id, r.start): r.ids_crc32 for r in rows} == {
        (i, a): zlib.crc32(ids[a : a + 2048].tobytes()) for i, ids in enumerate(want) for a in range(0, len(ids), 2048)
    }
    held = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 2048
    assert sum(held.values()) > 0.9 * 2048 * (len(held) - 1)


def test_packed_sequences_hold_the_ids(spark):
    docs = _docs(spark, ["a b c", "d e", None])
    pieces = packing.document_pieces(docs, _tokenizer("byte_bpe_50k.json"), 1, capacity=8)
    (row,) = packing.sequences(packing.pack(pieces, 8), 8, pad_id=7).collect()
    want = np.concatenate(sorted(_ids("byte_bpe_50k.json", ["a b c", "d e", None], 1), key=len, reverse=True))
    assert list(np.frombuffer(row.ids, "<u4")) == [*want, *[7] * (8 - len(want))]


def test_token_files_round_trip(spark, corpus, scratch):
    texts, docs = corpus
    token_files.write_token_files(docs, f"{scratch}/tokens", _tokenizer("word_bpe_49k.json"), 2)
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    want = _ids("word_bpe_49k.json", texts, 2)
    assert [bytes(r.ids) for r in rows] == [w.tobytes() for w in want]
    assert [r.start for r in rows] == list(np.cumsum([0, *map(len, want)])[:-1])
    some = token_files.read_token_files(spark, f"{scratch}/tokens", 5, 7).orderBy("doc_id").collect()
    assert some == rows[5:8]


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 32])
def test_bits_unpack_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 70_000).astype(np.uint32)
    payload = token_files.pack_bits(ids, bits)
    assert len(payload) == (len(ids) * bits + 7) // 8
    for a, b in ((0, len(ids)), (3, 11), (65_530, 65_560), (9, 9)):
        assert (token_files.unpack_bits(payload, bits, a, b) == ids[a:b]).all()


def test_repeated_windows_match_brute_force(corpus):
    texts, docs = corpus
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), kept)
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert cut.count() == len(texts)


def _linked(fingerprints):
    """The smallest id each one reaches, by comparing all pairs."""
    root = list(range(len(fingerprints)))
    for _ in root:
        for i, a in enumerate(fingerprints):
            for j, b in enumerate(fingerprints[:i]):
                if (int(a) ^ int(b)).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    return root


@pytest.mark.parametrize("crowd", [4096, 3])
def test_near_fingerprints_match_brute_force(spark, monkeypatch, crowd):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    fps = [0, 0, 3, (1 << 63) | (1 << 31)]
    for c in centres:  # chains of small steps
        for _ in range(12):
            c ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            fps.append(c)
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in enumerate(fps)]
    monkeypatch.setattr(simhash, "CROWD", crowd)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, n: docs)
    found = simhash.near_copy_groups(spark.createDataFrame(signed, "doc_id long, fp long")).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == _linked(fps)
    assert [int(r.fingerprint, 16) for r in found] == fps


def test_near_copies_are_dropped_by_row_not_by_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    rows = [(1, a), (1, b), (None, c), (None, d), (2, a), (None, a), (3, b), (3, b)]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in left) == [a, b, c, d]


def test_fingerprint_bits_are_majorities(corpus):
    import xxhash

    texts, _ = corpus
    for text, got in zip(texts, simhash.simhash([t or "" for t in texts], 3), strict=True):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert int(got) % (1 << 64) == want


def test_fingerprints_of_long_texts_take_little_memory():
    text = " ".join(map(str, range(200_000)))
    simhash.simhash(["a b c d"], 3)  # loads what is needed
    tracemalloc.start()
    simhash.simhash([text], 3)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80e6


def test_signatures_estimate_weighted_similarity(spark):
    texts = _texts(80, seed=3)
    docs = _docs(spark, [*texts, texts[0], None])
    rows = signatures.compare_edits(docs).orderBy("doc_id").collect()
    bags = [Counter(t.split()) for t in texts]
    off = [
        rows[i].near_next - sum((a & b).values()) / sum((a | b).values()) for i, (a, b) in enumerate(zip(bags, bags[1:], strict=False))
    ]
    assert abs(np.mean(off)) < 0.03
    assert rows[0].fingerprint == rows[80].fingerprint
    assert rows[81].n_chars == 0
    assert rows[79].near_next == signatures.compare_edits(docs.where("doc_id in (79, 80)")).orderBy("doc_id").first().near_next


def test_vector_search_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 16)) + rng.normal(size=(9, 16)).repeat(100, axis=0) * 2
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 900, 20))
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    best = {q: np.lexsort((np.arange(900), -np.round(scores[q], 9)))[:10].tolist() for q in found}
    assert np.mean([len(set(best[q]) & set(found[q])) for q in found]) >= 9


def test_language_on_held_out_documents(spark):
    words = {"en": "the and with from this that", "de": "der und mit von diese nicht", "fr": "le et avec dans cette pas"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=12)), k) for i in range(300) for k in [rng.choice(sorted(words))]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, docs.where("doc_id < 200")).collect()}
    assert np.mean([got[i].lang_pred == k for i, _, k in rows[200:]]) > 0.97
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901)] == [("und", 0.0)] * 2


def test_mixing_meets_targets_and_loses_nothing(spark):
    texts = ["alpha beta gamma"] * 90 + ["uno dos tres"] * 10 + ["", None]
    docs = _docs(spark, texts)
    labelled = docs.select("doc_id", "text", F.when(F.col("text").startswith("alpha"), "a").when(F.col("text") != "", "u").alias("domain"))
    rates = mixing.mixing_rates(docs, labelled, weights={"a": 0.75, "u": 0.25}, floor=1.0).collect()
    used = [sum(r.tokens * r.rate for r in rates if a <= r.doc_id < b) for a, b in ((0, 90), (90, 100))]
    assert used[1] / sum(used) == pytest.approx(0.25, abs=0.01)
    assert min(r.copies for r in rates) >= 1
    assert mixing.mix(docs, labelled, floor=1.0).select("doc_id").distinct().count() == len(texts)


def test_rare_domains_are_learned_and_unknown_ones_refused(spark):
    docs = _docs(spark, ["alpha beta gamma"] * 1500 + ["uno dos tres"] * 3)
    labelled = docs.select("doc_id", "text", F.when(F.col("doc_id") < 1500, "a").otherwise("u").alias("domain"))
    sample = language.labelled_sample(labelled, 60, "domain")
    assert sample.groupby("domain")["weight"].agg(["size", "sum"]).round(6).to_numpy().tolist() == [[57, 1500], [3, 3]]
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, labelled.withColumnRenamed("domain", "lang"), 60).collect()}
    assert (found[0], found[1500]) == ("a", "u")
    with pytest.raises(ValueError, match="xx"):
        mixing.mixing_rates(docs, labelled, weights={"a": 0.5, "xx": 0.5})


def test_quality_and_toxicity_on_unlabelled_documents(spark):
    good, bad = _texts(160, seed=8), [" ".join(w + "###" for w in t.split()) for t in _texts(160, seed=9)]
    insulted = [t + " wretchedfool" if i % 2 else t for i, t in enumerate(good)]
    docs = _docs(spark, [*insulted, *bad, None])
    labels = spark.createDataFrame([(i, int(i < 160), int(i < 160 and i % 2)) for i in range(320) if i % 4 < 2], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert np.mean([scored[i].keep == (i < 160) for i in range(320)]) > 0.97
    assert not scored[320].keep
    assert quality.drop_poor(docs, labels).columns == docs.columns
    toxic = {r.doc_id: r.toxic for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([toxic[i] == bool(i < 160 and i % 2) for i in range(320)]) > 0.97


def test_toxicity_learns_rare_insults(spark):
    # Made-up words: each language's insults share a beginning and hardly ever recur whole.
    rng = random.Random(6)
    texts = _texts(400, seed=11)
    toxic = [i % 10 == 0 for i in range(400)]
    for i in range(0, 400, 10):
        stem = ("zwk", "kvu", "vyq", "qpl")[i // 10 % 4]
        texts[i] += "".join(f" {stem}{''.join(rng.choices('abdeginorstu', k=5))}" for _ in range(4))
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(400) if i // 40 % 3 < 1], "doc_id long, toxic int")
    found = {r.doc_id: r.toxic for r in toxicity.score_toxicity(_docs(spark, texts), labels).collect()}
    unseen = [i for i in range(400) if i // 40 % 3 >= 1]
    assert np.mean([found[i] for i in unseen if toxic[i]]) > 0.9
    assert np.mean([found[i] for i in unseen if not toxic[i]]) < 0.02


def test_empty_tables(spark):
    docs = _docs(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    domains = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    for found in (
        packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json")),
        repeats.remove_repeats(docs),
        simhash.drop_near_copies(docs),
        signatures.compare_edits(docs),
        vector_search.nearest(vectors, F.col("vec_id") % 20 == 0),
        language.identify_languages(docs, docs),
        mixing.mix(docs, domains),
        quality.drop_poor(docs, labels),
        toxicity.score_toxicity(docs, labels),
    ):
        assert found.count() == 0


def test_equal_vectors_keep_the_order_of_their_ids(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(700, 24))
    x[rng.permutation(700)[:300]] = x[5]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 50 == 0, k=20).toPandas().sort_values(["query_id", "rank"])
    want = (x[found["vec_id"]] * x[found["query_id"]]).sum(axis=1)
    assert np.array_equal(found["score"], want)
    in_order = found.assign(score=-want).sort_values(["query_id", "score", "vec_id"])
    assert in_order.index.equals(found.index)


def test_mixing_stops_and_tells_when_targets_are_out_of_reach(spark, caplog):
    # Every document counts towards both domains, so lifting the second lifts the first as well.
    rows = [(10, [0.9, 0.1])] * 90 + [(10, [0.4, 0.6])] * 10
    sized = spark.createDataFrame(rows, "tokens long, share array<double>")
    steps = mixing.fit_steps(sized, ["a", "b"], weights={"a": 0.1, "b": 0.9}, floor=1.0)
    assert 0 < len(steps) < mixing.STEPS
    assert "targets not met" in caplog.text


def test_edited_texts_end_with_the_next_beginning(spark):
    texts = ["abcdefg", None, "é漢" * 3000, "xy", "", "one two three"]
    rows = signatures.compare_edits(_docs(spark, texts)).orderBy("doc_id").collect()
    known = [t or "" for t in texts]
    for row, text, following in zip(rows, known, [*known[1:], known[0]], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.near_edited == 1.0) or edited != text


def test_vector_search_holds_a_bounded_number_of_queries_and_vectors_at_once(spark, monkeypatch):
    for name, value in {"CELL_ROWS": 300, "PART_ROWS": 100, "TURN_QUERIES": 50}.items():
        monkeypatch.setattr(vector_search, name, value, raising=False)
    search = vector_search._search

    def checked(*args):
        run = search(*args)

        def bounded(queries, points):
            if len(queries) > 100 or len(points) > 200:
                raise ValueError(f"{len(queries)} queries and {len(points)} vectors at once")
            return run(queries, points)

        return bounded

    monkeypatch.setattr(vector_search, "_search", checked)
    x = np.random.default_rng(6).normal(size=(1200, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("vec_id") % 2 == 0, k=5).toPandas()
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, v) for q in range(0, 1200, 2) for v in np.argsort(-scores[q])[:5]}
    assert len(found) == 3000
    assert len(best & set(zip(found["query_id"], found["vec_id"], strict=True))) > 2800

"""Near copies of documents by SimHash fingerprints at most two bits apart.

Two 64-bit fingerprints that differ in at most two bits differ in at most one bit
in one of their halves.  31 bits of each half are covered by the codewords of the
perfect Hamming code (covering radius 1), which serve as anchors.  Every
fingerprint is copied to all anchors within the radius plus one, so one of two
near fingerprints always finds the other at its own nearest anchor, and only
fingerprints at the same anchor are compared.

Equal fingerprints are merged before any of this.  What an anchor's comparisons
yield is a spanning set of links, never all pairs.  Where very many fingerprints
crowd one anchor, they are linked through shared neighbours instead: two
fingerprints within two bits have a common fingerprint within one bit of both.

A null or empty text has fingerprint zero and is linked like any other.  Rows that
share an id or are repeated are treated like other rows.  An empty table gives an
empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecclass.llm.components import components
from vecclass.llm.words import slices
from vecclass.sources.sinks import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BITS = 2
SEED = 42
# Fingerprints at one anchor beyond which they are linked through shared neighbours.
CROWD = 4_096
_PAIRS = 2_000_000
_HASHES = 20_000  # their bits take 8 bytes each while they are added up
_HALF = (1 << 31) - 1


def _hashes(text: str, shingle_words: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if len(words) > shingle_words:
        words = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    elif words:
        words = [b" ".join(words)]
    return np.fromiter(map(xxh64_intdigest, words, repeat(SEED)), np.uint64, len(words))


def simhash(texts: list[str], shingle_words: int) -> np.ndarray:
    """One fingerprint per text: a bit is set if most of the shingles' hashes have it."""
    out = np.zeros(len(texts), np.int64)
    for a, b in slices(texts):
        hashes = [_hashes(t, shingle_words) for t in texts[a:b]]
        size = np.array([len(h) for h in hashes])
        some = np.flatnonzero(size)
        every = np.concatenate(hashes)
        ends = np.cumsum(size)
        ones = np.zeros((len(some), 64), np.int64)
        for at in range(0, len(every), _HASHES):
            bits = np.unpackbits(every[at : at + _HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            here = (ends[some] > at) & (ends[some] - size[some] < at + _HASHES)
            first = np.maximum((ends - size)[some[here]] - at, 0)
            ones[here] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        most = (2 * ones > size[some, None]).astype(np.uint8)
        out[a + some] = np.packbits(most, axis=1, bitorder="little").view("<i8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every document as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = simhash([t or "" for t in batch.column(1).to_pylist()], shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _at_anchors(fps: DataFrame) -> DataFrame:
    """``anchor, fp, home``: each fingerprint at every anchor within two bits, for both halves."""

    def flips(syndrome: int) -> list[int]:
        """What turns a word with this syndrome into the codewords within two bits, the nearest first."""
        if not syndrome:
            return [0]
        pairs = [(i, i ^ syndrome) for i in range(1, 32) if i < i ^ syndrome]
        return [1 << (syndrome - 1), *((1 << (i - 1)) | (1 << (j - 1)) for i, j in pairs)]

    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in flips(s)]) for s in range(32)])

    def half(number: int) -> Column:
        word = F.shiftrightunsigned("fp", 32 * number).bitwiseAND(F.lit(_HALF))
        syndrome = F.lit(0)
        for k in range(5):  # bit i (from 1) counts towards every check bit set in i
            mask = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
            syndrome = syndrome + F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
        masks = F.element_at(table, syndrome.cast("int") + 1)
        return F.transform(
            masks,
            lambda m, i: F.struct((word.bitwiseXOR(m) + F.lit(number << 32)).alias("anchor"), (i == 0).alias("home")),
        )

    both = fps.select("fp", F.explode(F.concat(half(0), half(1))).alias("_at"))
    return both.select("_at.anchor", "fp", "_at.home")


def _spanning(fp: np.ndarray, home: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of the same anchor; ``first`` and ``size`` give each row's anchor group."""
    root = np.arange(len(fp))
    homes = np.flatnonzero(home & (size > 1))
    pairs = np.cumsum(size[homes])
    at = 0
    while at < len(homes):
        upto = max(at + 1, int(np.searchsorted(pairs, (pairs[at - 1] if at else 0) + _PAIRS)))
        n = size[homes[at:upto]]
        a = np.repeat(homes[at:upto], n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n - first[homes[at:upto]], n)
        near = (np.bitwise_count((fp[a] ^ fp[b]).view(np.uint64)) <= MAX_BITS) & (a != b)
        _join(root, a[near], b[near])
        at = upto
    moved = np.flatnonzero(root != np.arange(len(fp)))
    return fp[moved], fp[root[moved]]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows joined by the links ``a - b`` and earlier ones the same, smallest root."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` within each anchor's run of rows, or its fingerprints alone where they crowd."""
    held = [np.empty(0, t) for t in (np.int64, np.int64, bool)]
    crowded = None

    def out(a: np.ndarray, b: np.ndarray, crowd: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), crowd))], names=["a", "b", "crowd"])

    def solve(anchor: np.ndarray, fp: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        size = np.diff(np.r_[edge, len(anchor)])
        return out(*_spanning(fp, home, np.repeat(edge, size), np.repeat(size, size)), False)

    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = [np.concatenate(x) for x in zip(held, new, strict=True)]
        while len(held[0]):
            anchor = held[0]
            last = int(np.searchsorted(anchor, anchor[-1]))
            if crowded is not None:
                n = int(np.searchsorted(anchor, crowded, "right"))
                yield out(held[1][:n], held[1][:n], True)
                held = [x[n:] for x in held]
                crowded = crowded if not len(held[0]) else None
            elif last:
                yield solve(*[x[:last] for x in held])
                held = [x[last:] for x in held]
            elif len(anchor) > CROWD:
                crowded = anchor[0]
            else:
                break
    if len(held[0]):
        yield solve(*held)


def _through_neighbours(fps: DataFrame) -> DataFrame:
    """Links between fingerprints that share a fingerprint within one bit of both; groups hold at most 65."""
    masks = F.array(*[F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)], F.lit(0).cast("long"))
    near = fps.select("fp", F.explode(F.transform(masks, lambda m: F.col("fp").bitwiseXOR(m))).alias("_via"))
    met = near.groupBy("_via").agg(F.collect_list("fp").alias("_all")).where(F.size("_all") > 1)
    return met.select(F.explode("_all").alias("a"), F.array_min("_all").alias("b"))


def near_copy_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints at most two bits apart.
    """
    known = stage(fingerprints(docs, shingle_words), "fingerprints")
    first = known.groupBy("fp").agg(F.min("doc_id").alias("_first"))
    at_anchors = _at_anchors(first.select("fp")).repartition("anchor").sortWithinPartitions("anchor", "fp")
    links = stage(at_anchors.mapInArrow(_links, "a long, b long, crowd boolean"), "links")
    crowded = links.where("crowd").select(F.col("a").alias("fp")).distinct()
    edges = links.where("not crowd").select("a", "b").unionAll(_through_neighbours(crowded))
    roots = components(edges).withColumnRenamed("node", "fp")
    rooted = first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    of = rooted.join(smallest, "root").select("fp", "component_id")
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return known.join(of, "fp").select("doc_id", fingerprint, "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one whose hash of id and text is smallest."""
    row = F.xxhash64("doc_id", "text")  # tells rows apart that share an id or have none
    groups = near_copy_groups(docs.select(row.alias("doc_id"), "text"), shingle_words)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")

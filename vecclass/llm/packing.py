"""Packing documents into training sequences of fixed length with little padding.

Documents are tokenized and cut into pieces no longer than a sequence.  Which
piece goes where is decided on the histogram of piece lengths alone, so the plan
is as small for a billion pieces as for a thousand: lengths are placed longest
first, each into the sequences that are emptiest so far, and whole runs of
sequences with the same filling are handled at once.  The plan then meets the
pieces again by their rank among pieces of equal length.

Null texts count as empty; an empty document is one piece holding its end token.
Equal texts under different ids are packed separately.  An empty table gives an
empty result.  Columns other than the id and the text are ignored by
``document_pieces`` and carried along by ``pack``.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecclass.llm.words import worker_encoder
from vecclass.sources.sinks import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pieces of one length are ranked in groups of about this many.
_GROUP_PIECES = 200_000
_GROUPS = 32
_BATCH_IDS = 2_000_000


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, checksums: bool = False) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens``: every document's ids cut every ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the
    document's ids before the piece and ``doc_tokens`` all of them, end id included.
    With ``checksums`` their CRC-32 ``ids_crc32`` stands in for ``ids``.
    """
    ids_name, ids_type, ids_of = ("ids_crc32", pa.int64(), zlib.crc32) if checksums else ("ids", pa.binary(), bytes)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), (ids_name, ids_type), ("doc_tokens", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        end = np.array([end_id], "<u4")

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                every = memoryview(np.concatenate([ids.astype("<u4", copy=False), end]).tobytes())
                n = len(every) // 4
                for at in range(0, n, capacity):
                    piece = every[4 * at : 4 * (at + capacity)]
                    rows.append((key, at, len(piece) // 4, ids_of(piece), n))
                held += n
                if held > _BATCH_IDS:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    pieces = f"doc_id long, start long, length long, {ids_name} {'long' if checksums else 'binary'}, doc_tokens long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, pieces)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Shortest-pack-first placements ``(length, rank, pieces, sequence, per_sequence, offset)``.

    Pieces of ``length`` with ranks from ``rank`` on, ``pieces`` of them, go
    ``per_sequence`` at a time into consecutive sequences from ``sequence`` on,
    behind the ``offset`` tokens these already hold.  Every step uses up a length
    or fills a run of sequences, so there are at most a few placements per length.
    """
    placements = []
    runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by tokens held: (first sequence, sequences)
    opened = 0
    for length in sorted(histogram, reverse=True):
        left, rank, held = histogram[length], 0, 1
        while left:
            while held <= capacity - length and not runs[held]:
                held += 1
            if held <= capacity - length:
                first, count = runs[held].pop()
            else:  # no open sequence has room: open as many as these pieces need
                held, first = 0, opened
                count = max(1, left // (capacity // length))
                opened += count
            filled = min(count, left)
            each = min((capacity - held) // length, left // filled)
            placements.append((length, rank, filled * each, first, each, held))
            runs[held + each * length].append((first, filled))
            if filled < count:
                runs[held].append((first + filled, count - filled))
            left -= filled * each
            rank += filled * each
            held = max(held, 1)
    return placements


def pack(pieces: DataFrame, capacity: int = 2048, keys: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in a sequence of ``capacity`` tokens.

    Needs a ``length`` column from 1 to ``capacity`` and ``keys`` that tell pieces
    apart.  Pieces are read more than once, so pass a written table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    placements = plan_packs(counts, capacity)
    plan = F.broadcast(
        spark.createDataFrame(placements, "length long, _rank long, _pieces long, _first long, _each long, _held long")
    )
    # Ranks within a length, in groups so that a very common length is spread over tasks.
    groups = max(_GROUPS, max(counts.values(), default=0) // _GROUP_PIECES)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*keys)) - 1
    ranked = grouped.withColumn("_within", within).join(sizes, ["length", "_group"])
    ranked = ranked.withColumn("_at", F.col("_within") + F.col("_before")).alias("p")
    nth = F.col("_at") - F.col("_rank")
    placed = ranked.join(plan.alias("q"), (F.col("p.length") == F.col("q.length")) & (nth >= 0) & (nth < F.col("_pieces")))
    return placed.select(
        *[F.col(f"p.`{c}`") for c in pieces.columns],
        (F.col("_first") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_held") + nth % F.col("_each") * F.col("p.length")).alias("offset"),
    )


def sequences(packed: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """``sequence_id, ids, used``: the packed pieces' ids joined and padded to ``capacity``.

    ``packed`` is the result of :func:`pack` on pieces that still carry ``ids``.
    """
    pad = np.array([pad_id], "<u4").tobytes()
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most `capacity` pieces
    joined = packed.groupBy("sequence_id").agg(inside.alias("_in"), F.sum("length").alias("used"))
    hexed = F.array_join(F.transform("_in", lambda p: F.hex(p["ids"])), "")
    return joined.select("sequence_id", F.unhex(F.rpad(hexed, capacity * 8, pad.hex())).alias("ids"), "used")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies, with the CRC-32 of its ids instead of the ids."""
    return pack(stage(document_pieces(docs, tokenizer_file, end_id, capacity, checksums=True), "pieces"), capacity)

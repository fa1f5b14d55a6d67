"""Token ids stored in the fewest bits that hold the vocabulary.

A token folder has two Parquet tables:

* ``blocks``: one row per block of whole documents in ascending ``doc_id`` order:
  ``part`` and ``block`` (its place), ``first_doc`` and ``last_doc``, ``bits`` per
  id, ``doc_ids``, ``ends`` (ids in the block up to each document's end),
  ``part_start`` (ids of the part before the block) and ``payload``, the ids as
  one little-endian bit string.
* ``parts``: ``part, start``: the ids in all earlier parts.

Because every id has the same width, the ids of any document sit at a known bit
offset and NumPy unpacks any range without reading what lies before it.  Parquet
keeps the range of ``first_doc`` and ``last_doc`` per row group, so a reader that
wants a few documents skips the other blocks.

Null texts count as empty; an empty document has only its end id.  Documents
sharing an id are stored one after the other.  An empty table gives an empty folder.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecclass.llm.words import worker_encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_IDS = 1 << 18
_CHUNK = 1 << 16

BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("part_start", pa.int64()),
        ("payload", pa.binary()),
    ]
)
BLOCKS_DDL = (
    "part int, block int, first_doc long, last_doc long, bits int, doc_ids array<long>, ends array<long>, "
    "part_start long, payload binary"
)
DOCUMENTS = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("in_part", pa.int64()), ("ids", pa.binary())])


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as one bit string, ``bits`` per id, lowest bit first."""
    parts = []
    for at in range(0, len(ids), _CHUNK):  # a multiple of 8 ids fills whole bytes
        each = ids[at : at + _CHUNK].astype("<u4").view(np.uint8).reshape(-1, 4)
        parts.append(np.packbits(np.unpackbits(each, axis=1, bitorder="little")[:, :bits], bitorder="little"))
    return b"".join(p.tobytes() for p in parts)


def unpack_bits(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from position ``start`` up to ``stop``; only their own bytes are read."""
    out = np.empty(stop - start, "<u4")
    for at in range(start, stop, _CHUNK):
        n = min(_CHUNK, stop - at)
        low, shift = divmod(at * bits, 8)
        raw = np.frombuffer(payload, np.uint8, (shift + n * bits + 7) // 8, low)
        wide = np.zeros((n, 32), np.uint8)
        wide[:, :bits] = np.unpackbits(raw, bitorder="little")[shift : shift + n * bits].reshape(n, bits)
        out[at - start : at - start + n] = np.packbits(wide, axis=1, bitorder="little").view("<u4")[:, 0]
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize ``docs`` (``doc_id, text``) into a new token folder at ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        bits = max(encoder.vocabulary - 1, end_id).bit_length()
        part, number, written = TaskContext.get().partitionId(), 0, 0
        held: list[np.ndarray] = []
        keys: list[int] = []
        size = 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held]).tolist()
            row = [part, number, keys[0], keys[-1], bits, keys, ends, written, pack_bits(np.concatenate(held), bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS, strict=True)], schema=BLOCKS)

        end = np.array([end_id], np.uint32)
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                held.append(np.concatenate([ids, end]))
                keys.append(key)
                size += len(ids) + 1
                if size >= BLOCK_IDS:
                    yield block()
                    number, written, size, held, keys = number + 1, written + size, 0, [], []
        if held:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS_DDL).write.parquet(f"{path}/blocks")
    written = docs.sparkSession.read.parquet(f"{path}/blocks")
    sizes = written.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one short row per written part
    sizes.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """``doc_id, start, ids``: the stored documents, or those within a range of ids.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{path}/blocks")
    if first_doc is not None:
        stored = stored.where(F.col("last_doc") >= first_doc)
    if last_doc is not None:
        stored = stored.where(F.col("first_doc") <= last_doc)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, bits, doc_ids, ends, part_start, payload = (c[i].as_py() for c in batch.columns)
                starts = [0, *ends[:-1]]
                ids = [unpack_bits(payload, bits, a, b).tobytes() for a, b in zip(starts, ends, strict=True)]
                columns = [[part] * len(ids), doc_ids, [part_start + a for a in starts], ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, DOCUMENTS, strict=True)], schema=DOCUMENTS
                )

    unpacked = stored.select("part", "bits", "doc_ids", "ends", "part_start", "payload").mapInArrow(
        documents, "part int, doc_id long, in_part long, ids binary"
    )
    if first_doc is not None:
        unpacked = unpacked.where(F.col("doc_id") >= first_doc)
    if last_doc is not None:
        unpacked = unpacked.where(F.col("doc_id") <= last_doc)
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # two numbers per written part
    return unpacked.join(parts, "part").select("doc_id", (F.col("in_part") + F.col("start")).alias("start"), "ids")

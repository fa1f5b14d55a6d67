"""Token counts of texts, each different text tokenized once and remembered.

A count depends on the text and the tokenizer alone.  So counts are kept in a folder under
two digests: one of the tokenizer, its library and version, which names a subfolder, and
one of the text.  A new corpus is looked up there first; only texts that are not known yet
are tokenized, each different one once, and their counts are added.

Null texts count as empty.  Nothing else about a text is evened out before its digest is
taken, because case and white space can change the count.  Rows sharing an id and repeated
rows are counted like others.  An empty table gives an empty result.  Other columns are
ignored.

Counts are added as whole subfolders, so a job that is stopped leaves none or all of its
own.  Two jobs at once may both add a text; readers take one of the equal counts.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from importlib.metadata import version

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecclass.llm.words import worker_encoder
from vecclass.sources.sinks import exists, stage, write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many unknown texts, their digests (32 bytes each) are sent to every task.
MAX_SENT = 200_000


def tokenizer_digest(tokenizer_file: str) -> str:
    """Changes whenever counts may: with the file, the library and its version."""
    library = "sentencepiece" if tokenizer_file.endswith(".model") else "tokenizers"
    with open(tokenizer_file, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)} ".encode() + file.read()).hexdigest()


def token_counter(tokenizer_file: str) -> Callable[[pa.Array], Sequence[int]]:
    """A function from texts to token counts, without begin and end tokens.

    SentencePiece reads ``.model`` files, the tokenizers library all others.
    """
    if not tokenizer_file.endswith(".model"):
        return worker_encoder(tokenizer_file).count
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_file=tokenizer_file).encode
    return lambda texts: [len(encode(text.as_py())) for text in texts]


def _tokenize(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """``content, n_tokens`` from ``content, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count(batch.column(1)), pa.int64())], names=["content", "n_tokens"])

    return texts.mapInArrow(run, "content binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str, remembered: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (``doc_id, text``).

    ``remembered`` is the folder of known counts; it need not exist yet.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    folder = f"{remembered.rstrip('/')}/{tokenizer_digest(tokenizer_file)}"
    texts = docs.select(content, text.alias("text"))
    once = texts.dropDuplicates(["content"])
    if exists(spark, folder):
        known = spark.read.parquet(f"{folder}/*")
        unknown = stage(docs.select(content).distinct().join(known, "content", "left_anti"), "unknown-texts")
        if unknown.limit(MAX_SENT + 1).count() <= MAX_SENT:  # the others' texts then stay where they are
            once = texts.join(F.broadcast(unknown), "content").dropDuplicates(["content"])
        else:
            once = once.join(known, "content", "left_anti")
    write_table(_tokenize(once, tokenizer_file), f"{folder}/{uuid.uuid4().hex}")
    counts = stage(spark.read.parquet(f"{folder}/*").dropDuplicates(["content"]), "token-counts")
    sized = docs.select(F.col("doc_id").cast("long"), content, F.octet_length(text).cast("long").alias("n_bytes"))
    return sized.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")

"""The corpus operators applied to the bundled tables.

Each job is a function ``(spark, tables_folder) -> DataFrame`` over whole tables.
Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.llm import (
    language,
    mixing,
    packing,
    quality,
    repeats,
    signatures,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_search,
    whitening,
)
from vecclass.sources.workspace import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity probabilities and verdict for every document, learned from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=1)


def document_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and an edited copy, and their likeness."""
    return signatures.compare_edits(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in repeated passages, and a hash of the others."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written bit-packed and read back: their place, number and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    docs = _table(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), new_folder(spark, "known-token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in the 16 directions of most variance, each scaled to variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def _languages_as_domains(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that small languages gain weight and no document is lost."""
    docs = _table(spark, folder, "documents")
    return mixing.mixing_rates(docs, _languages_as_domains(docs), floor=1.0)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_copy_groups(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score and verdict for every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those of poor quality."""
    return quality.drop_poor(docs, _table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one of each group of near copies."""
    return simhash.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without repeated passages; texts without any stay as they are."""
    return repeats.cut_repeats(docs)


def even_out_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with documents of small languages used more than once."""
    return mixing.mix(docs, _languages_as_domains(docs), floor=1.0)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of ``docs`` lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=1)

"""Language identification learned from labelled documents.

A text's language is the most probable class of an averaged subword-embedding
classifier.  Probabilities are calibrated on documents set aside in training, and
the same documents fix the lowest probability at which predictions are still as
reliable as asked for; predictions below it are marked as not accepted.

A null text, or one without a letter, is ``und`` with score 0 and not accepted.
Rows sharing an id and repeated rows are predicted like others.  An empty table
gives an empty result; without any labelled document every prediction is ``und``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from vecclass.llm.subwords import SubwordClassifier, set_aside
from vecclass.sources.sinks import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
MAX_LABELLED = 4_000


def labelled_sample(labelled: DataFrame, rows: int, label: str):
    """At most ``rows`` rows with a text as a pandas frame: ``text``, ``label`` and ``weight``.

    Labels share the rows evenly and a label with fewer gives all it has, so rare ones
    are never missed; each has at least one row.  ``weight`` says how many rows of its
    label a row stands for.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    left, most = rows, 1
    for done, n in enumerate(sorted(counts.values())):
        most = max(1, left // (len(counts) - done))
        if n > most:
            break
        left -= n
    # Only rows whose hash is low enough to be among a label's first ``most`` are sorted.
    bounds = [(k, min(1.0, (most + 6 * most**0.5 + 20) / n)) for k, n in counts.items()]
    schema = StructType([StructField(label, labelled.schema[label].dataType), StructField("_bound", DoubleType())])
    likely = known.select("text", label, F.xxhash64("doc_id", "text").alias("_order")).join(
        F.broadcast(labelled.sparkSession.createDataFrame(bounds, schema)), label
    )
    place = F.row_number().over(Window.partitionBy(label).orderBy("_order"))
    first = likely.where(F.col("_order") / 2.0**64 + 0.5 <= F.col("_bound")).withColumn("_place", place).where(F.col("_place") <= most)
    found = first.select("text", label, "_order").toPandas().sort_values(["_order", "text"], ignore_index=True)
    drawn = found[label].value_counts()
    found["weight"] = [counts[k] / drawn[k] for k in found[label].tolist()]
    return found.drop(columns="_order")


def labelled_documents(docs: DataFrame, labels: DataFrame, rows: int, label: str, *columns: str):
    """Like :func:`labelled_sample` for labels in a table of their own, with more ``columns`` of ``docs``.

    Ids alone are joined to choose the rows; the texts of the chosen ones are fetched
    afterwards, so no text is shuffled.  Rows sharing an id count once.  Texts without a
    visible character are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").cast("long"), label)
    ids = docs.where(F.col("text").rlike(r"\S")).select(F.col("doc_id").cast("long")).join(known, "doc_id").distinct()
    drawn = labelled_sample(stage(ids.withColumn("text", F.col("doc_id").cast("string")), "labelled-ids"), rows, label)
    schema = StructType([StructField("_id", LongType()), known.schema[label], StructField("weight", DoubleType())])
    chosen = docs.sparkSession.createDataFrame([(int(i), x, float(w)) for i, x, w in drawn[["text", label, "weight"]].to_numpy().tolist()], schema)
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.struct("text", *columns).alias("_doc")).join(F.broadcast(chosen), "_id")
    once = texts.groupBy("_id", label, "weight").agg(F.max("_doc").alias("_doc")).select("_id", label, "weight", "_doc.*")
    return once.toPandas().sort_values(["_id", label], ignore_index=True).sample(frac=1, random_state=7, ignore_index=True)


def fit_languages(labelled: DataFrame, max_rows: int = MAX_LABELLED, reliability: float = 0.99) -> tuple[SubwordClassifier | None, float]:
    """A classifier from ``text`` and ``lang``, and the lowest probability to accept.

    Learns from at most ``max_rows`` documents, whole texts each.
    """
    sample = labelled_sample(labelled, max_rows, "lang")
    if not len(sample):
        return None, 1.0
    model = SubwordClassifier()
    rows = model.features(sample["text"].tolist())
    model.fit(rows, sample["lang"].tolist(), weight=sample["weight"].to_numpy())
    aside = set_aside(sample["lang"].tolist())
    if not aside.any():
        return model, 0.0
    found = model.probabilities(rows[aside])
    right = np.array(model.classes)[found.argmax(axis=1)] == sample["lang"][aside].to_numpy()
    order = np.argsort(-found.max(axis=1))
    weight = sample["weight"].to_numpy()[aside][order]
    reliable = np.flatnonzero(np.cumsum(right[order] * weight) >= reliability * np.cumsum(weight))
    return model, float(found.max(axis=1)[order][reliable[-1]]) if len(reliable) else 1.0


def identify_languages(docs: DataFrame, labelled: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``, from its text alone."""
    model, lowest = fit_languages(labelled, max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer() if model else None
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = np.array([bool(score) and any(map(str.isalpha, t)) for t in texts], bool)
            names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                found = score(texts)
                best = np.where(known, found.max(axis=1), 0.0)
                names[known] = np.array(model.classes, object)[found.argmax(axis=1)][known]
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(best), pa.array(known & (best >= lowest))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean"
    )

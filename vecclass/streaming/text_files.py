"""Classify labelled text lines as files arrive.

Every micro-batch is parsed, classified by its nearest training lines and published as
one folder of predictions; lines that cannot be classified go to a quarantine table with
the first reason.  Progress is kept in a checkpoint folder and each batch is published
once, so a job that is stopped and started again neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.vectors import DEFAULT_DIM
from vecclass.operators.neighbors import knn_predict
from vecclass.sources.lines import number_places, parse_lines, usable_lines
from vecclass.sources.points import read_table
from vecclass.sources.sinks import stage
from vecclass.streaming.incoming import _folders, _published, publish_batches, read_incoming, run_to_end

DIM = DEFAULT_DIM
PREDICTIONS = "file_name string, line_no long, label string, prediction string"


def read_landing_folder(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in ``path`` as a stream.  Files must appear whole, by a move, and never change.

    Lines get their numbers in each micro-batch, which holds whole files.
    """
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"), "value"
    )


def classify_arriving_lines(
    lines: DataFrame, train: DataFrame, output: str, quarantine: str, checkpoint: str, k: int = 5, dim: int = DIM
) -> None:
    """Predict every usable line of the stream ``lines`` and set the others aside, until no more files are there.

    ``lines`` comes from :func:`read_landing_folder` or has ``file_name, line_no, value``.
    ``output`` gets ``file_name, line_no, label, prediction``, ``quarantine`` gets
    ``file_name, line_no, value, reason``.
    """

    def classify(batch: DataFrame, batch_id: int) -> None:
        numbered = batch if "line_no" in batch.columns else number_places(batch)
        parsed = parse_lines(numbered, dim).where(~F.col("blank")).withColumn("id", F.monotonically_increasing_id())
        parsed = stage(parsed, "arrived-lines")  # pins the ids
        usable = parsed.where(F.col("fault").isNull())
        found = knn_predict(usable.select("id", "label", "features"), train, k, dim).select("id", "prediction")
        predictions = usable.join(found, "id").select("file_name", "line_no", "label", "prediction")
        publish_batches(quarantine)(parsed.where("fault is not null").select("file_name", "line_no", "value", F.col("fault").alias("reason")), batch_id)
        publish_batches(output)(predictions, batch_id)

    run_to_end(lines.writeStream.foreachBatch(classify), checkpoint)


def knn_predict_text_stream(
    spark: SparkSession, tables: str, output: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """5-nearest-neighbour prediction of every usable test line, as files of lines arrive."""
    out, ckpt = _folders(spark, "knn-text-stream", output, checkpoint)
    train = stage(usable_lines(read_table(spark, tables, "train_lines"), DIM), "training-lines")
    lines = read_incoming(spark, f"{tables.rstrip('/')}/test_lines.parquet", files_per_trigger).select("file_name", "line_no", "value")
    classify_arriving_lines(lines, train, f"{out}/predictions", f"{out}/quarantine", ckpt)
    return _published(spark, f"{out}/predictions", PREDICTIONS).select("file_name", "line_no", "label", "prediction")

"""Writers that publish a folder completely or not at all.

Output is written to a fresh staging folder beside the target (named with a
leading ``_`` so that readers skip it) and renamed into place once Spark's
commit succeeded, so a reader never sees a half-written
folder and old part files never mix with new ones.  A rerun that finds the
target already complete leaves it as it is; a target that exists but was not
made this way is an error rather than something to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.text import prediction_line


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def commit_folder(spark: SparkSession, path: str, write: Callable[[str], None], contents: str | None = None) -> bool:
    """Run ``write(staging_path)`` and move the result to ``path``.

    Returns False, writing nothing, when ``path`` is already complete.  With
    ``contents`` (see :func:`contents_of`) a complete folder must hold the same.
    """
    if is_complete(spark, path):
        if contents and not exists(spark, f"{path.rstrip('/')}/_contents-{contents}"):
            raise FileExistsError(f"{path} holds the result of another run")
        return False
    if exists(spark, path):
        raise FileExistsError(f"{path} exists and was not written by a completed run")
    # The staging folder sits beside the target under a name starting with "_" and
    # holding no "=", which Spark's readers skip, so a folder left by a crash is never
    # read as output (nor as a partition).
    base = path.rstrip("/")
    parent, _, name = base.rpartition("/")
    staging = f"{parent}/_staging-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    write(staging)
    if contents:
        fs, mark = _fs(spark, f"{staging}/_contents-{contents}")
        fs.create(mark).close()
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        if is_complete(spark, path):
            return False
        raise OSError(f"could not move {staging} to {path}")
    return True


def contents_of(df: DataFrame) -> str:
    """A short name for the rows of ``df``, whatever their order."""
    digest = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)"))
    n, total = df.agg(F.count(F.lit(1)), digest).first()
    return f"{n}-{int(total or 0) % (1 << 64):016x}"


def write_table(df: DataFrame, path: str, same: bool = False) -> bool:
    """Publish ``df`` as a Parquet folder at ``path``; with ``same``, one already there must be equal."""
    return commit_folder(df.sparkSession, path, lambda p: df.write.parquet(p), contents_of(df) if same else None)


def write_text_lines(df: DataFrame, path: str, text: str = "line", order_by: str | None = "id") -> bool:
    """Publish one text line per row at ``path``, part files following ``order_by``.

    A complete folder with the same lines stays; one with others is an error.
    """
    rows = df.orderBy(order_by) if order_by else df
    named = df.select(text, order_by) if order_by else df.select(text)
    return commit_folder(df.sparkSession, path, lambda p: rows.select(text).write.text(p), contents_of(named))


def prediction_lines(predictions: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, line)`` where line is ``(prediction,List(v1, v2, ...))``; the true label is not written."""
    return predictions.select(F.col(id_col).alias("id"), prediction_line("prediction", "features").alias("line"))


def write_predictions(predictions: DataFrame, path: str, id_col: str = "id") -> bool:
    """Write ``(prediction,List(...))`` lines in id order as a text folder."""
    return write_text_lines(prediction_lines(predictions, id_col), path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Used where a result is read several times (a fitted model, a size check
    followed by the real use): later reads scan the written copy instead of
    recomputing the plan, and the lineage is cut, so a lost executor does not
    send the job back to the raw input.
    """
    from vecclass.sources.workspace import new_folder

    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

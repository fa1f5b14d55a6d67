"""Labelled text lines: reading raw files, parsing, numbering and quarantine.

A *lines* frame has ``(file_name, line_no, value)`` with ``line_no`` counted from
1 inside each file.  Lines are ordered by ``file_name`` (binary string order),
then ``line_no``; every non-blank line takes ``id`` = its 0-based position among
non-blank lines, so ids do not depend on how files are split into partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecclass.functions.text import is_blank, line_fault, numbers_as_text, parse_columns, plain_label
from vecclass.functions.vectors import DEFAULT_DIM
from vecclass.sources.positions import number_rows


def read_text_lines(spark: SparkSession, path: str, min_partitions: int = -1) -> DataFrame:
    """Read text files under ``path`` into ``(file_name, line_no, value)``, in at least ``min_partitions`` partitions.

    Line numbers are recovered from the file split each line came from and the
    line's place inside that split, so they hold whatever the split size.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
    )
    return number_places(raw, min_partitions)


def number_places(raw: DataFrame, min_partitions: int = -1) -> DataFrame:
    """``file_name, line_no, value`` from lines as read, with the start ``_block`` of the file split they came from."""
    placed = raw.withColumn("_at", F.monotonically_increasing_id())
    numbered = number_rows(
        placed, order_by=["_block", "_at"], group_by=["file_name"], name="line_no", start=1, min_partitions=min_partitions
    )
    return numbered.select("file_name", "line_no", "value")


def parse_lines(lines: DataFrame, dim: int = DEFAULT_DIM, sep: str = ",", label_last: bool = False) -> DataFrame:
    """Add ``blank``, ``label``, ``parseable``, ``features`` and ``fault`` to every line.

    ``fault`` is the first of ``bad_field``, ``wrong_length`` and ``not_finite``
    that applies to a non-blank line, or null for a usable one.  ``sep`` and
    ``label_last`` describe other layouts, such as tab-separated lines ending
    with the label.
    """
    parsed = parse_columns("value", sep, label_last)
    out = (
        lines.withColumn("blank", is_blank("value"))
        .withColumn("label", parsed["label"])
        .withColumn("parseable", parsed["parseable"])
        .withColumn("features", parsed["features"])
    )
    return out.withColumn(
        "fault", F.when(F.col("blank"), F.lit(None).cast("string")).otherwise(line_fault("parseable", "features", dim))
    )


def number_lines(parsed: DataFrame, min_partitions: int = -1) -> DataFrame:
    """Keep non-blank lines and add ``id``, their position in file and line order."""
    return number_rows(parsed.where(~F.col("blank")), order_by=["file_name", "line_no"], name="id", min_partitions=min_partitions)


def parse_numbered(
    lines: DataFrame, dim: int = DEFAULT_DIM, sep: str = ",", label_last: bool = False, min_partitions: int = -1
) -> DataFrame:
    """Non-blank lines with their ``id``, parsed.  Lines are numbered before they are parsed, so only their text is moved."""
    kept = lines.select("file_name", "line_no", "value").where(~is_blank("value"))
    numbered = number_rows(kept, order_by=["file_name", "line_no"], name="id", min_partitions=min_partitions)
    return parse_lines(numbered, dim, sep, label_last)


def read_labeled_lines(
    lines: DataFrame, dim: int = DEFAULT_DIM, sep: str = ",", label_last: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse and number text lines.

    Returns ``(points, rejects)``: ``points`` has ``id, file_name, line_no, label,
    features, fault`` for every parseable line (any vector length);
    ``rejects`` has ``file_name, line_no, id, value, reason`` for unparseable ones.
    """
    numbered = parse_numbered(lines, dim, sep, label_last)
    points = numbered.where(F.col("parseable")).select("id", "file_name", "line_no", "label", "features", "fault")
    rejects = numbered.where(~F.col("parseable")).select(
        "file_name", "line_no", "id", "value", F.lit("bad_field").alias("reason")
    )
    return points, rejects


def bad_lines(lines: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Non-blank lines that cannot be classified, with the first reason."""
    return rejected(parse_numbered(lines, dim))


def usable_lines(lines: DataFrame, dim: int = DEFAULT_DIM, numbered: bool = True) -> DataFrame:
    """Parsed lines with a valid vector, as ``(id, label, features)``.

    Without ``numbered`` the ids are left out, which saves the ordering work for
    jobs whose result does not depend on line order (centroids, statistics).
    """
    if numbered:
        return parse_numbered(lines, dim).where(F.col("fault").isNull()).select("id", "label", "features")
    parsed = parse_lines(lines, dim)
    return parsed.where(F.col("fault").isNull() & ~F.col("blank")).select("label", "features")


def rejected(numbered: DataFrame) -> DataFrame:
    """The numbered lines that cannot be classified, with the first reason."""
    bad = numbered.where(F.col("fault").isNotNull())
    return bad.select("file_name", "line_no", "id", "value", F.col("fault").alias("reason"))


def clean_lines(numbered: DataFrame) -> DataFrame:
    """``id, label, line``: usable lines rewritten with one spelling per class, each distinct one once.

    Of lines with the same label and equal numbers (0.0 equals -0.0) the first stays.
    """
    usable = numbered.where(F.col("fault").isNull()).select("id", plain_label("label").alias("label"), "features")
    first = usable.groupBy("label", F.col("features").alias("_same")).agg(F.min(F.struct("id", "features")).alias("_first"))
    numbers = F.array_join(numbers_as_text("_first.features"), ",")
    return first.select("_first.id", "label", F.concat_ws(",", "label", numbers).alias("line"))


def split_lines(numbered: DataFrame, test_share: float = 0.2, seed: int = 0) -> DataFrame:
    """``id, label, value, part``: usable lines dealt to ``train`` and ``test``, equal vectors to the same part.

    The part follows from a hash of the vector and the seed, so it depends neither
    on the order of the lines nor on their partitions.
    """
    same = F.transform("features", lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x))
    drawn = F.pmod(F.xxhash64(F.lit(seed), same), F.lit(1_000_000)) / 1_000_000
    part = F.when(drawn < test_share, "test").otherwise("train").alias("part")
    return numbered.where(F.col("fault").isNull()).select("id", "label", "value", part)


def ingest_report(lines: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Per file, count lines by outcome: blank, valid, or the first fault."""
    parsed = parse_lines(lines, dim)
    fault = F.col("fault")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("blank")).alias("n_blank"),
        F.count_if(~F.col("blank") & fault.isNull()).alias("n_valid"),
        F.count_if(fault == "bad_field").alias("n_bad_field"),
        F.count_if(fault == "wrong_length").alias("n_wrong_length"),
        F.count_if(fault == "not_finite").alias("n_not_finite"),
    )

"""Document fingerprints by consistent weighted sampling.

A document is its bag of words, each word weighted by how often it occurs.  Every
position of a fingerprint samples one word: for each word, two gamma-distributed
numbers and a shift, all drawn from the word's own hash, turn its weight into a
rank, and the lowest rank wins.  Equal words with similar weights get equal ranks in
every document, so the share of positions on which two fingerprints agree estimates
the generalised Jaccard similarity: the sum of the smaller over the sum of the larger
weights.

Everything is a DataFrame expression, and a document's words never leave the task
that holds the document.

A null text counts as empty; texts without words share one fingerprint.  Of rows
sharing an id the one with the greatest text counts.  An empty table gives an empty
result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecclass.sources.sinks import stage

POSITIONS = 64
_DIGITS = 4  # hexadecimal, per position


def _lowest_rank(position: int) -> str:
    """SQL for one position's lowest rank over the rows' ``word`` and ``weight`` (its logarithm).

    Different bits of one hash give the uniform numbers behind the gammas ``r`` and
    ``c`` (minus the logarithm of a product of two) and the shift ``b``; the rank is
    ``ln c - r * (floor(weight / r + b) - b + 1)``.
    """
    drawn = f"xxhash64(word, {position})"

    def gamma(low: int) -> str:
        a, b = (f"((shiftrightunsigned({drawn}, {at}) & 4095L) + 0.5D)" for at in (low, low + 12))
        return f"({math.log(1 << 24)}D - ln({a} * {b}))"

    r, c, b = gamma(0), gamma(24), f"(shiftrightunsigned({drawn}, 48) * {2.0**-16}D)"
    return f"min(ln({c}) - {r} * (floor(weight / {r} + {b}) - {b} + 1D))"


def signatures(texts: DataFrame, keys: list[str], positions: int = POSITIONS) -> DataFrame:
    """``keys`` and ``fingerprint`` for every row of ``texts`` (``keys`` and ``text``).

    ``keys`` must tell rows apart; rows partitioned by any of them are not moved.
    """
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    # A text without words keeps one null word, which is hashed like any other.
    word = F.explode_outer(F.transform(words, lambda w: F.xxhash64(w))).alias("word")
    counted = texts.select(*keys, word).groupBy(*keys, "word").agg(F.log(F.count(F.lit(1)).cast("double")).alias("weight"))
    # Numbers are drawn inside the aggregate: as columns they would widen every row by all positions.
    ranks = counted.groupBy(*keys).agg(*[F.expr(_lowest_rank(i)).alias(f"m{i}") for i in range(positions)])
    digits = [F.substring(F.hex(F.xxhash64(f"m{i}").bitwiseOR(F.lit(1 << 62))), -_DIGITS, _DIGITS) for i in range(positions)]
    return ranks.select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: str | Column, b: str | Column, positions: int = POSITIONS) -> Column:
    """The share of positions on which two fingerprints agree."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))

    def same(i: Column) -> Column:
        return F.substr(a, i * _DIGITS + 1, F.lit(_DIGITS)) == F.substr(b, i * _DIGITS + 1, F.lit(_DIGITS))

    return F.size(F.filter(F.sequence(F.lit(0), F.lit(positions - 1)), same)) / F.lit(float(positions))


def _following(ids: DataFrame) -> DataFrame:
    """``ids`` (``doc_id`` and more) with ``next_id``, the next greater id; the smallest follows the last.

    Ids are sorted in ranges; only the first id of every range is seen by all.
    """
    placed = stage(ids.repartitionByRange("doc_id").withColumn("_range", F.spark_partition_id()), "ids")
    firsts = placed.groupBy("_range").agg(F.min("doc_id").alias("_first"))
    ranges = Window.orderBy("_range")  # one row per range
    after = F.coalesce(F.lead("_first").over(ranges), F.min("_first").over(Window.partitionBy(F.lit(0))))
    firsts = F.broadcast(firsts.select("_range", after.alias("_after")))
    inside = F.lead("doc_id").over(Window.partitionBy("_range").orderBy("doc_id"))
    return (
        placed.withColumn("_next", inside)
        .join(firsts, "_range")
        .select(*ids.columns, F.coalesce("_next", "_after").alias("next_id"))
    )


def compare_edits(docs: DataFrame, positions: int = POSITIONS) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and neighbours are.

    The edited copy replaces the second half of a text by the beginning of the next
    document's.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  Rows without an id are left out.
    """
    texts = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    sizes = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.coalesce("text", F.lit(""))).alias("_t"))
    order = _following(sizes.select("doc_id", F.length("_t").alias("n_chars")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("_to"), half.alias("_take"))
    lent = texts.join(wanted, "doc_id").select(F.col("_to").alias("doc_id"), F.substr("text", F.lit(1), F.col("_take")).alias("_end"))
    n = F.length("text")
    edited = F.concat(F.substr("text", F.lit(1), (n - F.floor(n / 2)).cast("int")), "_end")
    both = texts.join(lent, "doc_id").select("doc_id", "text", edited.alias("_edited"))
    sides = both.select(
        "doc_id",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("text").alias("text")),
                F.struct(F.lit(1).alias("side"), F.col("_edited").alias("text")),
            )
        ),
    )
    marks = signatures(sides, ["doc_id", "side"], positions)
    pairs = marks.groupBy("doc_id").agg(
        F.max(F.when(F.col("side") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("side") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    facts = both.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"))
    known = stage(facts.join(pairs, "doc_id"), "signatures")
    following = known.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("_next"))
    joined = known.join(order.select("doc_id", "next_id"), "doc_id").join(following, "next_id")
    return joined.select(
        *known.columns,
        likeness("fingerprint", "edited_fingerprint", positions).alias("near_edited"),
        likeness("fingerprint", "_next", positions).alias("near_next"),
    )

"""Document rates that bring domains to target shares of a corpus's tokens.

A classifier fitted on labelled documents gives every document a probability for
each domain, so a document counts towards several domains in part.  Rates (how many
times a document is used on average) then solve a least-squares problem: expected
domain totals as close to the targets as possible, no rate below a floor.  It is
solved by projected gradient steps from rate 1.  A step moves each rate by a small
vector times the document's probabilities, so a rate follows from these and the few
steps taken; the cluster only sums domain totals and nothing is kept per document.

Tokens are counted as runs of visible characters.  A null or empty text has none,
keeps rate 1 and stays.  Rows sharing an id and repeated rows are treated like
others.  An empty table gives an empty result; without any labelled document all
rates are 1.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vecclass.llm.language import labelled_sample
from vecclass.llm.subwords import SubwordClassifier
from vecclass.sources.sinks import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LABELLED = 3_000
STEPS = 50
EXACT = 1e-4
# A step that narrows the widest gap by less than this share of it is the last one.
LEAST_GAIN = 0.01

log = logging.getLogger(__name__)


def _shares(docs: DataFrame, keep: list[str], model: SubwordClassifier | None) -> DataFrame:
    """The ``keep`` columns of ``docs`` as ``c0, c1, ...`` with ``chance``, ``tokens`` and domain probabilities ``share``."""
    chance = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)).alias("chance")
    columns = [*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)], chance]
    read = docs.select(*columns, *([] if "text" in keep else ["text"]))
    width, at = len(keep) + 1, keep.index("text") if "text" in keep else len(keep) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer() if model else lambda texts: np.ones((len(texts), 1))
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            found = [pa.array([len(t.split()) for t in texts], pa.int64()), pa.array(list(score(texts)), pa.list_(pa.float64()))]
            names = [*batch.schema.names[:width], "tokens", "share"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *found], names=names)

    return read.mapInArrow(run, docs.select(*columns).schema.add("tokens", "long").add("share", ArrayType(DoubleType())))


def _rates(share: np.ndarray, steps: list[np.ndarray], floor: float) -> np.ndarray:
    rate = np.ones(len(share))
    for step in steps:
        rate = np.maximum(floor, rate - share @ step)
    return rate


def _sums(sized: DataFrame, per_row: Callable, width: int) -> np.ndarray:
    """The sum over all rows of ``per_row(tokens, share)``, ``width`` numbers per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            if batch.num_rows:
                share = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                total += per_row(batch.column(0).to_numpy(), share).reshape(width)
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(total)], names=["at", "value"])

    parts = sized.select("tokens", "share").mapInArrow(run, "at long, value double")
    found = {r["at"]: r["v"] for r in parts.groupBy("at").agg(F.sum("value").alias("v")).collect()}
    return np.array([found.get(i, 0.0) for i in range(width)])


def fit_steps(
    sized: DataFrame, classes: list[str], weights: Mapping[str, float] | None = None, power: float = 0.7, floor: float = 0.0
) -> list[np.ndarray]:
    """The gradient steps that bring the domains ``classes`` of ``sized`` (``tokens, share``) to their targets.

    ``weights`` gives the target share of each domain; by default it grows with the
    domain's present tokens to ``power``, which lifts small domains.  The target
    total is the smallest for which no domain loses tokens.  Targets that the floor
    keeps out of reach are logged as a warning, with what was reached.
    """
    n = len(classes)
    # How a step along one domain's probabilities moves every domain's total.
    moves = _sums(sized, lambda tokens, share: (share * tokens[:, None]).T @ share, n * n).reshape(n, n)
    totals = moves.sum(axis=1)
    if not totals.sum():
        return []
    target = np.array([weights.get(c, 0.0) for c in classes]) if weights else totals**power
    target = target / target.sum()
    wanted = target * (totals[target > 0] / target[target > 0]).max()
    inverse = np.linalg.pinv(moves + np.eye(n) * 1e-9 * totals.sum())
    steps: list[np.ndarray] = []
    now = totals
    gap = np.abs(now - wanted).max()
    while gap > EXACT * wanted.sum() and len(steps) < STEPS:
        steps.append(inverse @ (now - wanted))
        now = _sums(sized, lambda t, p: (_rates(p, steps, floor) * t) @ p, n)
        before, gap = gap, np.abs(now - wanted).max()
        if gap > (1 - LEAST_GAIN) * before:
            break  # the floor keeps the targets out of reach
    if gap > EXACT * wanted.sum():
        reached = {c: f"{a:.4f} of {b:.4f}" for c, a, b in zip(classes, now / wanted.sum(), wanted / wanted.sum(), strict=True)}
        log.warning("targets not met after %d steps; shares of the target total reached: %s", len(steps), reached)
    return steps


def _rate(steps: list[np.ndarray], floor: float) -> Column:
    """What :func:`_rates` computes, as an expression over ``tokens`` and ``share``."""
    if not steps:
        return F.lit(1.0)

    def moved(rate: Column, step: Column) -> Column:
        along = F.aggregate(F.zip_with("share", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(float(floor)), rate - along)

    taken = F.array(*[F.array(*[F.lit(float(v)) for v in step]) for step in steps])
    return F.when(F.col("tokens") > 0, F.aggregate(taken, F.lit(1.0), moved)).otherwise(1.0)


def _with_rates(
    docs: DataFrame, keep: list[str], labelled: DataFrame, floor: float = 0.0, max_rows: int = MAX_LABELLED, **targets
) -> DataFrame:
    """The ``keep`` columns of ``docs`` as ``c0, c1, ...`` with ``tokens, rate, copies``; each text is classified once."""
    sample = labelled_sample(labelled, max_rows, "domain")
    if unknown := set(targets.get("weights") or {}) - set(sample["domain"]):
        raise ValueError(f"no labelled text is of the domains {sorted(unknown)}")
    model = SubwordClassifier() if len(sample) else None
    if model:
        model.fit(model.features(sample["text"].tolist()), sample["domain"].tolist(), epochs=10, weight=sample["weight"].to_numpy())
    sized = stage(_shares(docs, keep, model), "shares")
    steps = fit_steps(sized, model.classes, floor=floor, **targets) if model else []
    # Whole numbers whose expectation over ``chance`` (0 to 1) is the rate.
    copies = F.floor(F.col("rate") + F.col("chance")).cast("long")
    return sized.withColumn("rate", _rate(steps, floor)).withColumn("copies", copies)


def mixing_rates(docs: DataFrame, labelled: DataFrame, **settings) -> DataFrame:
    """``doc_id, tokens, rate, copies`` for every row of ``docs``.

    ``labelled`` has ``doc_id, text, domain``; at most ``max_rows`` rows are used,
    some of every domain.  A weight for a domain without labelled text is an error.
    No rate is below ``floor``; ``weights`` and ``power`` as for :func:`fit_steps`.
    """
    return _with_rates(docs, ["doc_id"], labelled, **settings).select(F.col("c0").alias("doc_id"), "tokens", "rate", "copies")


def mix(docs: DataFrame, labelled: DataFrame, **settings) -> DataFrame:
    """``docs`` with every row repeated, or left out, by its rate; settings as for :func:`mixing_rates`."""
    found = _with_rates(docs, docs.columns, labelled, **settings)
    repeated = found.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])

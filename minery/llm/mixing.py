"""Mix sources to target token weights by entropy balancing.

Each source has a target number of words. Among all ways to repeat or skip its
documents that meet the target, the rates nearest to taking everything once (in
relative entropy) have the form ``exp(dual * tilt)``, where a document's tilt
grows with the square root of its length: long documents bend the most, yet
none is lost or repeated wholesale. The dual variable of each source's word
constraint is found by Newton steps whose sums Spark takes over a table of
document sizes. No rate passes ``max_copies``.

Rates then become whole copies. A seeded draw per document decides the
fractional part; lengths are rounded in tiers, long ones first, and each tier
makes up for what the one before it took too much or too little.

Sources are named in a mix's settings, so they are few: one row for each is kept
on the driver and broadcast. Documents never are, and their texts never move.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minery.functions.random import uniform
from minery.llm.tables import WORD_PATTERN, materialize

TOLERANCE = 1e-4  # of a source's target
MAX_STEPS = 60
DRAW_BINS = 256
TIERS = 40  # of document lengths, each twice the one before


@dataclass
class SourcePlan:
    """What fixes the copies of one source's documents."""

    source: str | None
    source_size: int
    mean: float
    target: float = 0.0
    dual: float | None = 0.0  # None: every document is taken the most often
    cuts: list[int] = field(default_factory=lambda: [0] * TIERS)


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def draw_of(*keys: str, seed: int = 11) -> Column:
    """The seeded uniform number that rounds a document's rate."""
    return uniform(seed, *keys, tag="mix")


def share_out(plans: Sequence[SourcePlan], weights: Sequence[float], share: float, max_copies: int = 2) -> None:
    """Set the targets of ``plans``, which are in source order.

    Sources take ``weights`` in turn and share ``share`` times all words by weight.
    A target stops at ``max_copies`` times its source's size; the excess is shared
    again by weight until none is above.
    """
    weight = {id(p): float(weights[i % len(weights)]) for i, p in enumerate(plans)}
    left, total = share * sum(p.source_size for p in plans), sum(weight.values())
    for plan in sorted(plans, key=lambda p: p.source_size / weight[id(p)]):
        own = weight[id(plan)]
        plan.target = min(float(max_copies * plan.source_size), left * own / total)
        left, total = left - plan.target, total - own


def _plan_table(like: DataFrame, plans: Sequence[SourcePlan]) -> DataFrame:
    """One small row per source, sent to every task."""
    rows = [(p.source, p.source_size, p.mean, p.target, p.dual, p.cuts) for p in plans]
    names = "_of string, _source_size long, _mean double, _target double, _dual double, _cuts array<int>"
    return F.broadcast(like.sparkSession.createDataFrame(rows, names))


def _rated(sized: DataFrame, plans: Sequence[SourcePlan], max_copies: int) -> DataFrame:
    """Join each row's source plan and add ``_tilt``, ``_rate`` and the place of its draw among the bins."""
    tilt = F.sqrt(F.col("size") / F.col("_mean"))
    rate = F.least(F.lit(float(max_copies)), F.exp(F.least(F.col("_dual") * F.col("_tilt"), F.lit(50.0))))
    return (sized.join(_plan_table(sized, plans), sized.source.eqNullSafe(F.col("_of")))
            .withColumn("_tilt", tilt)
            .withColumn("_rate", F.when(F.col("_dual").isNull(), F.lit(float(max_copies))).otherwise(rate)))


def _bin() -> Column:
    """Where a draw less the rate's fraction falls, from 0; null where no further copy is allowed."""
    return F.floor((F.col("draw") - F.col("_rate") % 1 + 1) / 2 * DRAW_BINS).cast("int")


def _tier() -> Column:
    return F.floor(F.log2(F.greatest(F.col("size"), F.lit(1)))).cast("int")


def solve_duals(histogram: DataFrame, plans: Sequence[SourcePlan], max_copies: int = 2) -> None:
    """Set the dual of every plan so that its rates meet its target.

    ``histogram`` counts documents ``n`` by ``source`` and ``size``. Each step sums
    words and slopes per source over it. Steps stay inside a bracket, which halves
    whenever a Newton step would leave it.
    """
    for plan in plans:
        if plan.target >= max_copies * plan.source_size * (1 - 1e-12):
            plan.dual = None
    bracket = {p.source: [-50.0, 50.0] for p in plans}
    open_ = {p.source: p for p in plans if p.dual is not None}
    for _ in range(MAX_STEPS):
        if not open_:
            return
        words = F.col("n") * F.col("size") * F.col("_rate")
        bend = F.when(F.col("_rate") < max_copies, words * F.col("_tilt")).otherwise(0.0)
        sums = (_rated(histogram, list(open_.values()), max_copies)
                .groupBy("source").agg(F.sum(words).alias("words"), F.sum(bend).alias("slope")))
        for source, taken, slope in sums.collect():
            plan, limits = open_[source], bracket[source]
            if abs(taken - plan.target) <= TOLERANCE * plan.target:
                del open_[source]
                continue
            limits[taken > plan.target] = plan.dual
            # The step for log(words) = log(target), which is nearly a straight line in the dual.
            step = plan.dual - math.log(taken / plan.target) * taken / slope if slope and taken else math.inf
            plan.dual = step if limits[0] < step < limits[1] else sum(limits) / 2
    raise RuntimeError(f"no rates within {MAX_STEPS} steps for sources {sorted(map(str, open_))}")


def round_rates(sized: DataFrame, plans: Sequence[SourcePlan], max_copies: int = 2) -> None:
    """Set the cuts of every plan: a document gets its next copy if its bin lies under its tier's cut.

    At most ``TIERS`` x ``DRAW_BINS`` sums per source come to the driver.
    """
    own = F.col("_rate") < max_copies
    bins = (_rated(sized.where("size > 0"), [p for p in plans if p.dual is not None], max_copies)
            .groupBy("source", _tier().alias("tier"), F.when(own, _bin()).alias("bin"))
            .agg(F.sum(F.col("_rate") * F.col("size")).alias("due"), F.sum(F.floor("_rate") * F.col("size")).alias("sure"),
                 F.sum("size").alias("more")))
    found: dict = defaultdict(list)
    for source, tier, place, due, sure, more in bins.collect():
        found[source, tier].append((place, due, sure, more))
    by_source = {p.source: p for p in plans}
    owed: dict = defaultdict(float)
    for source, tier in sorted(found, key=lambda key: -key[1]):
        rows = found[source, tier]
        owed[source] += sum(due - sure for _, due, sure, _ in rows)
        best, taken, chosen = abs(owed[source]), 0, 0
        for place, _, _, more in sorted(r for r in rows if r[0] is not None):
            taken += more
            if abs(owed[source] - taken) < best:
                best, chosen = abs(owed[source] - taken), taken
                by_source[source].cuts[tier] = place + 1
        owed[source] -= chosen


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float, max_copies: int = 2) -> list[SourcePlan]:
    """The plan of every source of ``sized``, which has ``source``, ``size`` and ``draw`` per document."""
    histogram = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    words = F.sum(F.col("n") * F.col("size"))
    means = words / F.greatest(F.sum(F.when(F.col("size") > 0, F.col("n"))), F.lit(1))
    rows = histogram.groupBy("source").agg(words.alias("words"), F.coalesce(means, F.lit(1.0)).alias("mean")).collect()
    plans = [SourcePlan(source, size, max(mean, 1.0)) for source, size, mean in
             sorted(rows, key=lambda r: (r.source is None, (r.source or "").encode()))]
    share_out(plans, weights, share, max_copies)
    solve_duals(histogram.where("size > 0"), plans, max_copies)
    round_rates(sized, plans, max_copies)
    return plans


def copies(sized: DataFrame, plans: Sequence[SourcePlan], max_copies: int = 2) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``) to rows with ``source``, ``size``, ``draw``.

    Rows without words change no total and are taken once.
    """
    under = (F.col("_rate") < max_copies) & (_bin() < F.get("_cuts", _tier()))
    taken = F.floor("_rate") + F.when(under, 1).otherwise(0)
    return (_rated(sized, plans, max_copies)
            .withColumns({"copies": F.when(F.col("size") == 0, 1).otherwise(taken).cast("int"),
                          "source_size": F.col("_source_size"), "target": F.col("_target")})
            .drop("_of", "_source_size", "_mean", "_target", "_dual", "_cuts", "_tilt", "_rate"))


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float, max_copies: int = 2,
                  id_col: str = "doc_id", text: str = "text", source: str = "source", seed: int = 11) -> DataFrame:
    """Repeat or drop rows of ``docs`` so that each source comes near its target; columns stay.

    Null sources form one source. Null texts have no words and stay once. Rows
    that share an id share their draw.
    """
    keys = [F.col(source).alias("source"), word_count(F.col(text)).alias("size"), draw_of(id_col, seed=seed).alias("draw")]
    plans = plan_mix(materialize(docs.select(*keys), "mix-sized"), weights, share, max_copies)
    taken = copies(docs.select(F.struct("*").alias("row"), *keys), plans, max_copies)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")

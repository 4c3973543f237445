"""Mixing sources by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps
the natural mix, smaller ones favour small sources. The exponent is bisected
to meet a target, and the weights are then carried out as permutations: each
time round, a source's documents come in a new order, and its last round ends
where its budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.session import stage

BISECTIONS = 30
SLICES = 4096


def bisect(reaches: Callable[[float], bool], low: float, high: float) -> float:
    """The smallest value up to ``high`` from which on ``reaches`` holds."""
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if reaches(middle) else (middle, high)
    return high


def source_plan(
    sizes: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None, budget: float | None = None
) -> DataFrame:
    """Add ``weight`` and ``repeats`` to ``sizes`` (``source, tokens``, over 0).

    Give one target. ``max_repeats``: the flattest mix in which no source is
    repeated more often. ``target_entropy`` (nats, at most the logarithm of
    the number of sources): the mix with this entropy. ``budget`` is the
    number of tokens of the mix; by default the smallest with which every
    document of every source is used at least once.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    least, most, total, sources = sizes.agg(F.min("tokens"), F.max("tokens"), F.sum("tokens"), F.count("*")).first()
    if not sources:
        return sizes.select("*", F.lit(0.0).alias("weight"), F.lit(0.0).alias("repeats"))

    def powers(exponent: float) -> tuple[float, float]:
        """The sum of all powers of sizes over the largest, and the mix's entropy."""
        size = F.col("tokens") / most
        power = F.pow(size, F.lit(exponent))
        whole, logs = sizes.agg(F.sum(power), F.sum(power * F.log(size))).first()
        return whole, math.log(whole) - exponent * logs / whole

    def mix_size(exponent: float) -> float:
        return budget or most * powers(exponent)[0] * (least / most) ** min(0.0, 1 - exponent)

    if target_entropy is not None:
        if target_entropy > math.log(sources) + 1e-9:
            raise ValueError(f"{sources} sources have an entropy of at most {math.log(sources):.4g}")
        exponent = bisect(lambda x: powers(x)[1] <= target_entropy, 0.0, 64.0)
    else:
        if max_repeats < (budget or total) / total:
            raise ValueError(f"{budget or total:.4g} tokens need more than {max_repeats} repeats")
        ratio = least / most

        def repeated(x: float) -> bool:
            """Whether the smallest source, the most repeated one up to exponent 1, keeps the limit."""
            times = budget / (most * powers(x)[0]) if budget else 1.0
            return times * ratio ** (x - 1) <= max_repeats

        exponent = 0.0 if repeated(0.0) else bisect(repeated, 0.0, 1.0)
    whole = powers(exponent)[0]
    weight = F.pow(F.col("tokens") / most, F.lit(exponent)) / whole
    return sizes.select("*", weight.alias("weight"), (weight * mix_size(exponent) / F.col("tokens")).alias("repeats"))


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    tokens: Column | None = None,
    seed: int = 0,
    blocks: int = 1000,
    **target: float,
) -> DataFrame:
    """The mix: a row for each time a document is used.

    ``target`` is as in :func:`source_plan`. Adds ``tokens`` (by default
    the number of words, at least 1), ``weight`` of the source, ``round``
    (from 0) and ``block``, below ``blocks``: read in the order of blocks,
    every stretch of the mix holds the sources at their weights. A source's
    last round stops with the document that fills its budget.

    A null source is one of its own, null texts count one token, and rows
    with one id and one text share their places.
    """
    given = {f"given_{i}": c for i, c in enumerate(documents.columns) if c not in ("tokens", "weight", "round", "block")}
    words = F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)), F.lit(1)) if tokens is None else tokens
    rows = documents.select(
        *(F.col(c).alias(n) for n, c in given.items()),
        F.col(source).alias("source"),
        words.cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("draw"),
    )
    narrow = stage(rows.select("source", "tokens", "draw"), "mix-tokens")
    sizes = stage(narrow.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-sizes")
    plan = stage(source_plan(sizes, **target).withColumn("whole", F.floor(F.col("repeats") + 1e-9)), "source-plan")
    plan = plan.select(F.col("source").alias("of"), F.col("tokens").alias("size"), "weight", "repeats", "whole")
    plan = _last_places(narrow, plan)

    place = _place("round")
    used = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "round", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("repeats") - 1e-9) - 1, F.lit(0))))
    )
    used = used.where((F.col("round") < F.col("whole")) | (place <= F.col("last")))
    block = F.least(F.floor((F.col("round") + place) / F.greatest("repeats", "whole") * blocks), F.lit(blocks - 1))
    return used.select(
        *(F.col(n).alias(c) for n, c in given.items()), "tokens", "weight", F.col("round").cast("int"), block.cast("int").alias("block")
    )


def _place(number: str) -> Column:
    """Where a document stands in a round's permutation, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(number, "draw"), 11) / F.lit(float(1 << 53))


def _last_places(narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``last``: the place at which a source's unfinished round fills its budget.

    Tokens are summed by slices of the permutation first; only the slice in
    which the budget ends is put in order.
    """
    open_round = plan.where("repeats > whole + 1e-9").withColumn("left", (F.col("repeats") - F.col("whole")) * F.col("size"))
    rows = narrow.join(open_round, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "left", "tokens", _place("whole").alias("place")
    )
    rows = rows.withColumn("slice", F.floor(F.col("place") * SLICES))
    before = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("of", "left", "slice").agg(F.sum("tokens").alias("tokens"))
    slices = slices.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    ends = slices.where("before < left and before + tokens >= left").select(F.col("of").alias("end_of"), F.col("slice").alias("end"), "before")
    inside = rows.join(ends, F.col("of").eqNullSafe(F.col("end_of")) & (F.col("slice") == F.col("end")))
    earlier = Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    filled = inside.withColumn("filled", F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    last = filled.where("filled < left").groupBy(F.col("of").alias("last_of")).agg(F.max("place").alias("last"))
    return stage(plan.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left").drop("last_of"), "source-plan")

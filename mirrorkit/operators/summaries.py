"""Keeping totals current from changes, without reading the rows that did not change.

A refresh takes the old state of every touched key out of its group's totals
and adds the new one. The number of amounts that are not null is kept beside
each sum, so that a sum becomes null again when the last of them leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.keys import group_keys, join_on_keys
from mirrorkit.schema import UPSERTS

MEASURES = ["rows", "amounts", "amount"]


def _sums(sign: Column) -> list[Column]:
    return [
        F.sum(sign).cast("long").alias("rows"),
        F.sum(F.when(F.col("amount").isNotNull(), sign).otherwise(0)).cast("long").alias("amounts"),
        F.sum(F.col("amount") * sign.cast("decimal(1,0)")).cast("decimal(28,2)").alias("amount"),
    ]


def totals(rows: DataFrame, by: str) -> DataFrame:
    """``by``, number of ``rows`` and of non-null ``amounts``, and the exact sum ``amount`` (null without any)."""
    return rows.groupBy(by).agg(*_sums(F.lit(1)))


def refresh_totals(before: DataFrame, base: DataFrame, net: DataFrame, by: str) -> DataFrame:
    """Bring ``before``, the totals of ``base``, up to date with the ``net`` changes of its keys.

    Returns ``by`` and each measure as it was (``*_before``) and is (``*_after``)
    for every group found before or after. Groups compare exactly, and null is
    a group of its own. ``base`` and ``net`` are keyed, with one row per key.
    """
    left = join_on_keys(base.select(*group_keys(), by, "amount"), net.select(*group_keys()), "left_semi")
    came = net.where(F.col("_change_type").isin(*UPSERTS)).select(*left.columns)
    signed = left.withColumn("sign", F.lit(-1)).unionByName(came.withColumn("sign", F.lit(1)))
    change = signed.groupBy(F.col(by).alias("changed")).agg(*_sums(F.col("sign")))
    change = change.select("changed", *[F.coalesce(c, F.lit(0)).alias(f"{c}_change") for c in MEASURES], F.lit(True).alias("touched"))
    known = before.withColumn("known", F.lit(True))
    both = known.join(change, known[by].eqNullSafe(change["changed"]), "full_outer")
    rows, amounts, amount = (
        F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"{c}_change"), F.lit(0)) for c in MEASURES
    )
    return both.select(
        F.when(F.col("known"), F.col(by)).otherwise(F.col("changed")).alias(by),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("amounts", F.lit(0)).cast("long").alias("amounts_before"),
        F.col("amount").alias("amount_before"),
        rows.cast("long").alias("rows_after"),
        amounts.cast("long").alias("amounts_after"),
        F.when(amounts > 0, amount).cast("decimal(28,2)").alias("amount_after"),
    ).where("rows_before > 0 OR rows_after > 0")

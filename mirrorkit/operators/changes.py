"""Change-feed operators: reduce, inspect, derive and produce change rows.

Every operator works on the rows of many tables at once. Rows are keyed
by ``table_id`` and the masked key columns ``k_*`` (see
:mod:`mirrorkit.functions.keys`), which compare null-safely in grouping
and joins, so a null key is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.keys import group_keys, join_on_keys, with_masked_keys
from mirrorkit.functions.rows import comparable, row_digest, unpack
from mirrorkit.schema import CHANGE_SCHEMA, DELETE, INSERT, KEYABLE, PAYLOAD, POSTIMAGE, PREIMAGE, UPSERTS

# Columns compared when deciding whether two change rows differ.
ROW_FIELDS = [*PAYLOAD, "_change_type", "_commit_timestamp"]

UPSERT_WINS = "upsert"
DELETE_WINS = "delete"


def keyed(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of tables that have keys, with masked key columns added."""
    return with_masked_keys(df.join(keys, "table_id"), "key_columns").drop("key_columns")


def _tie_rank(tie: str) -> Column:
    is_delete = F.col("_change_type") == DELETE
    if tie == UPSERT_WINS:
        return F.when(is_delete, 0).otherwise(1)
    if tie == DELETE_WINS:
        return F.when(is_delete, 1).otherwise(0)
    raise ValueError(f"tie must be {UPSERT_WINS!r} or {DELETE_WINS!r}, not {tie!r}")


def last_changes(feed: DataFrame, tie: str = UPSERT_WINS, by: list[str] | None = None) -> DataFrame:
    """The last change of every key, with a ``conflict`` flag.

    Pre-images are dropped first. Per key, the rows of the highest
    ``_commit_version`` are kept and ``tie`` orders a delete against an
    upsert in that version. If the winning rows are upserts that differ,
    the key is a conflict: the feed does not say which came last.

    One aggregate does it: the greatest ``(version, rank, row)`` and the
    least ``(-version, -rank, row)`` bracket the distinct rows of the
    winning group, so they are equal exactly when that group holds one
    distinct row. Both aggregates combine map-side, so a hot key or a mass
    of repeated rows is reduced before the shuffle. ``by`` adds grouping
    columns, e.g. a replay step, to reduce within each step.
    """
    by = by or []
    f = feed.where(F.col("_change_type") != PREIMAGE)
    rank = _tie_rank(tie)
    row = comparable(f, ROW_FIELDS)
    version = F.col("_commit_version")
    reduced = f.groupBy(*group_keys(), *by).agg(
        F.max(F.struct(version.alias("v"), rank.alias("r"), row.alias("row"))).alias("hi"),
        F.min(F.struct((-version).alias("v"), (-rank).alias("r"), row.alias("row"))).alias("lo"),
    )
    top_type = F.col("hi.row._change_type")
    conflict = top_type.isin(*UPSERTS) & ~F.col("hi.row").eqNullSafe(F.col("lo.row"))
    return reduced.select(
        *group_keys(),
        *by,
        *unpack("hi.row", feed.schema, PAYLOAD),
        top_type.alias("_change_type"),
        F.col("hi.v").alias("_commit_version"),
        conflict.alias("conflict"),
    )


def conflicting_keys(feed: DataFrame, tie: str = UPSERT_WINS) -> DataFrame:
    """The keys that :func:`last_changes` flags, with ``conflict``; digests are compared, so no payload is shuffled."""
    f = feed.where(F.col("_change_type") != PREIMAGE)
    version, rank, digest = F.col("_commit_version"), _tie_rank(tie), row_digest(f, ROW_FIELDS)
    reduced = f.groupBy(*group_keys()).agg(
        F.max(F.struct(version, rank, digest.alias("digest"), F.col("_change_type").isin(*UPSERTS).alias("upsert"))).alias("hi"),
        F.min(F.struct(-version, -rank, digest.alias("digest"))).alias("lo"),
    )
    return reduced.where("hi.upsert AND hi.digest <> lo.digest").select(*group_keys(), F.lit(True).alias("conflict"))


def upsert_digests(feed: DataFrame) -> DataFrame:
    """All that tells conflicts apart: possible key columns, ``_commit_version`` and, for an upsert, its ``digest``."""
    f = feed.where(F.col("_change_type") != PREIMAGE)
    digest = F.when(F.col("_change_type").isin(*UPSERTS), row_digest(f, ROW_FIELDS))
    return f.select("table_id", *KEYABLE, "_commit_version", digest.alias("digest"))


def conflicts_by_version(digests: DataFrame) -> DataFrame:
    """Every key and ``_commit_version`` with a change, and whether its upserts there are in ``conflict``.

    ``digests`` come from :func:`upsert_digests`, with their keys. They are all the same if the least equals the greatest.
    """
    conflict = F.coalesce(F.min("digest") != F.max("digest"), F.lit(False))
    return digests.groupBy(*group_keys(), "_commit_version").agg(conflict.alias("conflict"))


def net_changes(feed: DataFrame, tie: str = UPSERT_WINS) -> DataFrame:
    """One change per key (conflicting keys left out): keys, payload, type, version."""
    return last_changes(feed, tie).where(~F.col("conflict")).drop("conflict")


def change_conflicts(feed: DataFrame) -> DataFrame:
    """Keys with more than one distinct non-pre-image change in one version.

    ``feed`` must already hold each exact repeat once.
    """
    f = feed.where(F.col("_change_type") != PREIMAGE)
    return (
        f.groupBy(*group_keys(), "_commit_version")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.sort_array(F.collect_set("_change_type")).alias("change_types"),
        )
        .where(F.col("changes") > 1)
        .select(
            "table_id",
            F.col("k_rec_id").alias("rec_id"),
            F.col("k_line_no").alias("line_no"),
            "_commit_version",
            "changes",
            "change_types",
        )
    )


def capture_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change rows that turn ``old`` into ``new`` (both keyed, one row per key).

    Only in ``new``: insert. Only in ``old``: delete. In both with any
    payload value different: a pre-image and a post-image. Equal rows emit
    nothing. Values compare null-safely, NaN equals NaN and maps compare as
    sets of entries. Both sides hold one row per key, so the full outer
    join is one-to-one and no key can pile up in one task.
    """
    o = old.select(*group_keys(), comparable(old, PAYLOAD).alias("o"), F.lit(True).alias("in_old"))
    n = new.select(*group_keys(), comparable(new, PAYLOAD).alias("n"), F.lit(True).alias("in_new"))
    joined = join_on_keys(o, n, "full_outer", prefix="n__").select(
        *[F.coalesce(F.col(k), F.col("n__" + k)).alias(k) for k in group_keys()],
        "o",
        "n",
        F.coalesce("in_old", F.lit(False)).alias("in_old"),
        F.coalesce("in_new", F.lit(False)).alias("in_new"),
    )
    changed = F.col("in_old") & F.col("in_new") & ~F.col("o").eqNullSafe(F.col("n"))
    emitted = F.filter(
        F.array(
            F.when(F.col("in_new") & ~F.col("in_old"), F.struct(F.col("n").alias("p"), F.lit(INSERT).alias("t"))),
            F.when(F.col("in_old") & ~F.col("in_new"), F.struct(F.col("o").alias("p"), F.lit(DELETE).alias("t"))),
            F.when(changed, F.struct(F.col("o").alias("p"), F.lit(PREIMAGE).alias("t"))),
            F.when(changed, F.struct(F.col("n").alias("p"), F.lit(POSTIMAGE).alias("t"))),
        ),
        lambda x: x.isNotNull(),
    )
    rows = joined.select(*group_keys(), F.explode(emitted).alias("e"))
    return rows.select(
        *group_keys(),
        *unpack("e.p", CHANGE_SCHEMA, PAYLOAD),
        F.col("e.t").alias("_change_type"),
    )


def dml_changes(
    df: DataFrame,
    op: str,
    where: Column | None = None,
    assign: dict[str, Column] | None = None,
    rows: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply an insert, update or delete to ``df``; return ``(new state, change rows)``.

    Update sets ``assign`` on rows matching ``where``; delete removes them;
    a null predicate never matches. Insert appends ``rows``. Change rows
    carry the payload and ``_change_type``; the caller adds the version.
    """
    base = [c for c in df.columns]
    match = F.coalesce(where, F.lit(False)) if where is not None else F.lit(False)
    if op == "update":
        assign = assign or {}
        flagged = df.withColumn("_match", match)
        new_values = {c: F.when(F.col("_match"), v).otherwise(F.col(c)) for c, v in assign.items()}
        state = flagged.withColumns(new_values).drop("_match")
        hit = flagged.where(F.col("_match")).drop("_match")
        pre = hit.withColumn("_change_type", F.lit(PREIMAGE))
        post = hit.withColumns(assign).withColumn("_change_type", F.lit(POSTIMAGE))
        return state, pre.unionByName(post).select(*base, "_change_type")
    if op == "delete":
        state = df.where(~match)
        return state, df.where(match).withColumn("_change_type", F.lit(DELETE)).select(*base, "_change_type")
    if op == "insert":
        if rows is None:
            raise ValueError("insert needs rows")
        added = rows.select(*base)
        return df.unionByName(added), added.withColumn("_change_type", F.lit(INSERT))
    raise ValueError(f"unknown operation {op!r}")


__all__ = [
    "capture_changes",
    "change_conflicts",
    "conflicting_keys",
    "conflicts_by_version",
    "dml_changes",
    "keyed",
    "last_changes",
    "net_changes",
    "upsert_digests",
]

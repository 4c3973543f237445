"""Merging net changes into replicas.

A replica is rewritten, not updated in place: rows whose key has no net
change are kept (an anti-join on the key), and every net insert or
post-image is added (a union). Both inputs have one row per key, so the
join is one-to-one and a popular table cannot pile up in one task.

All tables are merged in one job. Each table comes with a version range
``(after, through]``; a table is merged only when its range can be applied
exactly (see :func:`judge_tables`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.keys import group_keys, join_on_keys
from mirrorkit.operators.changes import UPSERT_WINS, conflicting_keys, keyed, last_changes
from mirrorkit.operators.versions import distinct_versions
from mirrorkit.schema import DELETE, PAYLOAD, UPSERTS
from mirrorkit.session import stage

NO_FEED = "a version without a change feed"
REPEATED_KEY = "a key that several rows have"
CONFLICT = "conflicting upserts of a key"
NO_KEYS = "no usable keys or no base rows"


def version_ranges(versions: DataFrame, through: str = "newest", after: str = "0") -> DataFrame:
    """``table_id, newest, after, through`` for every table with a feed.

    ``through`` and ``after`` are SQL expressions over ``newest``, e.g.
    ``"floor(newest / 2)"``.
    """
    v = distinct_versions(versions)
    per_table = v.groupBy("table_id").agg(
        F.max("version").alias("newest"), F.max(F.col("has_feed").cast("int")).alias("fed")
    )
    return per_table.where(F.col("fed") == 1).select(
        "table_id",
        "newest",
        F.expr(after).cast("long").alias("after"),
        F.expr(through).cast("long").alias("through"),
    )


def feed_gaps_in_range(versions: DataFrame, ranges: DataFrame) -> DataFrame:
    """``table_id`` of tables with a version in ``(after, through]`` that has no feed."""
    v = distinct_versions(versions)
    return (
        v.join(ranges, "table_id")
        .where(
            (F.col("version") > F.col("after"))
            & (F.col("version") <= F.col("through"))
            & ~F.col("has_feed")
        )
        .select("table_id")
        .distinct()
    )


def in_range(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Feed rows inside each table's ``(after, through]``."""
    r = ranges.select("table_id", "after", "through")
    return (
        feed.join(r, "table_id")
        .where((F.col("_commit_version") > F.col("after")) & (F.col("_commit_version") <= F.col("through")))
        .drop("after", "through")
    )


def duplicate_key_tables(base_keyed: DataFrame) -> DataFrame:
    """``table_id`` of tables whose base rows repeat a key."""
    return (
        base_keyed.groupBy(*group_keys())
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("table_id")
        .distinct()
    )


def conflict_tables(last: DataFrame) -> DataFrame:
    """``table_id`` of tables with a key whose last change is ambiguous."""
    return last.where(F.col("conflict")).select("table_id").distinct()


def judge_tables(
    base_keyed: DataFrame, last: DataFrame, versions: DataFrame, ranges: DataFrame, based: DataFrame
) -> DataFrame:
    """``ranges`` with ``obstacle``: why a table's range cannot be merged exactly, null if it can.

    ``based`` lists the tables that have keys and a base, which may be empty.
    """
    causes = {
        NO_FEED: feed_gaps_in_range(versions, ranges),
        REPEATED_KEY: duplicate_key_tables(base_keyed),
        CONFLICT: conflict_tables(last),
    }
    found = None
    for cause, tables in causes.items():
        tables = tables.withColumn("cause", F.lit(cause))
        found = tables if found is None else found.unionByName(tables)
    found = found.groupBy("table_id").agg(F.array_join(F.array_sort(F.collect_set("cause")), ", ").alias("found"))
    based = based.select("table_id").distinct().withColumn("based", F.lit(True))
    obstacle = F.when(F.col("based").isNull(), NO_KEYS).otherwise(F.col("found"))
    return (
        ranges.join(based, "table_id", "left")
        .join(found, "table_id", "left")
        .select(*ranges.columns, obstacle.alias("obstacle"))
    )


def step_obstacles(base_keyed: DataFrame, net: DataFrame, versions: DataFrame, targets: DataFrame, keys: DataFrame) -> DataFrame:
    """``target, stop, obstacle``: the first step at which a replica cannot be merged exactly, and why.

    All but ``keys`` have a ``target``, the replica; ``net`` (last changes by step)
    and ``versions`` also have the ``step`` that merges them, and ``targets`` the
    ``last_step``. Short of that a later change may settle conflicting upserts,
    so a conflicting key takes its greatest row there. Only the first rows can
    repeat a key, since merged ones do not.
    """
    repeated = base_keyed.groupBy("target", *group_keys()).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    final = targets.select("target", F.col("last_step").alias("step"))
    causes = {
        NO_FEED: versions.where("NOT has_feed").select("target", "step"),
        REPEATED_KEY: repeated.select("target", F.lit(1).alias("step")),
        CONFLICT: net.where("conflict").join(final, ["target", "step"], "left_semi").select("target", "step"),
    }
    found = reduce(DataFrame.unionByName, [rows.distinct().withColumn("cause", F.lit(cause)) for cause, rows in causes.items()])
    # Without keys nothing else can be told.
    keyless = targets.join(keys, "table_id", "left_anti").select("target", F.lit(0).alias("step"), F.lit(NO_KEYS).alias("cause"))
    by_step = found.unionByName(keyless).groupBy("target", "step").agg(F.array_join(F.array_sort(F.collect_set("cause")), ", ").alias("obstacle"))
    first = by_step.groupBy("target").agg(F.min(F.struct("step", "obstacle")).alias("first"))
    return first.select("target", F.greatest("first.step", F.lit(1)).alias("stop"), "first.obstacle")


def merge(base_keyed: DataFrame, net: DataFrame) -> DataFrame:
    """Base rows without a net change, plus every net upsert. Keeps the key columns."""
    untouched = join_on_keys(base_keyed, net.select(*group_keys()), "left_anti")
    upserts = net.where(F.col("_change_type").isin(*UPSERTS))
    cols = [*group_keys(), *PAYLOAD]
    return untouched.select(*cols).unionByName(upserts.select(*cols))


def merge_marked(base_keyed: DataFrame, net: DataFrame, by: list[str] | None = None) -> DataFrame:
    """:func:`merge` with ``change``: ``updated``, ``inserted`` or null for a row left as it was.

    Whoever stores the mark can count a merge from what was written, without
    joining the changes with the rows before it a second time. ``by`` adds
    columns to the key, e.g. where a table has several replicas.
    """
    by = by or []
    keys = [*group_keys(), *by]
    new = net.select(*[F.col(k).alias("n__" + k) for k in keys], F.struct(*PAYLOAD).alias("new"), F.col("_change_type").alias("type"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("n__" + k)) for k in keys])
    joined = base_keyed.select(*keys, F.struct(*PAYLOAD).alias("old")).join(new, same, "full_outer")
    row = F.when(F.col("type").isNull(), F.col("old")).otherwise(F.col("new"))
    change = F.when(F.col("type").isNotNull(), F.when(F.col("old").isNull(), "inserted").otherwise("updated"))
    kept = joined.where(F.col("type").isNull() | F.col("type").isin(*UPSERTS))
    kept = kept.select(*[F.coalesce(k, "n__" + k).alias(k) for k in ["table_id", *by]], row.alias("row"), change.alias("change"))
    return kept.select("table_id", *by, *[F.col("row")[c].alias(c) for c in PAYLOAD], "change")


def classify(base_keyed: DataFrame, net: DataFrame) -> DataFrame:
    """Each net change with ``action``: updated, deleted, inserted or null (a no-op delete)."""
    present = base_keyed.select(*group_keys()).withColumn("present", F.lit(True))
    j = join_on_keys(net.select(*group_keys(), "_change_type", "_commit_version"), present, "left").withColumn(
        "present", F.coalesce(F.col("present"), F.lit(False))
    )
    upsert = F.col("_change_type").isin(*UPSERTS)
    action = (
        F.when(F.col("present") & upsert, "updated")
        .when(F.col("present") & (F.col("_change_type") == DELETE), "deleted")
        .when(~F.col("present") & upsert, "inserted")
    )
    return j.withColumn("action", action)


def merge_counts(base_keyed: DataFrame, net: DataFrame) -> DataFrame:
    """Per table: updated, deleted and inserted rows of a merge."""
    return (
        classify(base_keyed, net)
        .groupBy("table_id")
        .agg(
            F.count_if(F.col("action") == "updated").alias("num_updated_rows"),
            F.count_if(F.col("action") == "deleted").alias("num_deleted_rows"),
            F.count_if(F.col("action") == "inserted").alias("num_inserted_rows"),
        )
    )


class MergePlan:
    """The DataFrames of one merge of many tables, built lazily.

    ``base`` holds each table's replica before the range (table_id +
    payload), ``feed`` the de-duplicated change rows, ``keys`` the key
    columns per table and ``ranges`` the version range per table. With
    ``base_known`` every table of ``ranges`` has a base, be it an empty one;
    otherwise a table without base rows has none.

    ``tables`` are those that can be merged exactly, ``refused`` the others
    with their ``obstacle``. Without ``rows`` the tables are judged, but no
    changes are gathered to merge, so that there is no ``net``.
    """

    def __init__(
        self,
        base: DataFrame,
        feed: DataFrame,
        keys: DataFrame,
        versions: DataFrame,
        ranges: DataFrame,
        tie: str = UPSERT_WINS,
        exclude_conflicts: bool = True,
        base_known: bool = False,
        rows: bool = True,
    ):
        self.ranges = ranges = stage(ranges, "ranges")
        base_keyed = keyed(base.join(ranges.select("table_id"), "table_id", "left_semi"), keys)
        feed_keyed = keyed(in_range(feed, ranges), keys)
        last = stage(last_changes(feed_keyed, tie), "net") if rows else conflicting_keys(feed_keyed, tie)
        # Without exclusion a conflicting key takes its greatest row, but only
        # short of the newest version: a later one may resolve the conflict.
        final = ranges.where("through = newest").select("table_id")
        judged_rows = last if exclude_conflicts else last.join(final, "table_id", "left_semi")
        based = ranges.join(keys, "table_id", "left_semi") if base_known else base_keyed
        judged = stage(judge_tables(base_keyed, judged_rows, versions, ranges, based), "tables")
        self.tables = judged.where("obstacle IS NULL").drop("obstacle")
        self.refused = judged.where("obstacle IS NOT NULL").select("table_id", "obstacle")
        ok = self.tables.select("table_id")
        self.base = base_keyed.join(ok, "table_id", "left_semi")
        self.feed = feed_keyed.join(ok, "table_id", "left_semi")
        if rows:
            self.net = last.join(ok, "table_id", "left_semi").drop("conflict")

    def replica(self) -> DataFrame:
        """Merged rows with key columns (``table_id, k_*, payload``)."""
        return merge(self.base, self.net)

    def metrics(self) -> DataFrame:
        """Per table: rows before and after, and the merge counters."""
        before = self.base.groupBy("table_id").agg(F.count(F.lit(1)).alias("rows_before"))
        counts = merge_counts(self.base, self.net)
        m = (
            self.tables.select("table_id")
            .join(before, "table_id", "left")
            .join(counts, "table_id", "left")
            .fillna(0, ["rows_before", "num_updated_rows", "num_deleted_rows", "num_inserted_rows"])
        )
        return m.select(
            "table_id",
            "rows_before",
            (F.col("rows_before") + F.col("num_inserted_rows") - F.col("num_deleted_rows")).alias(
                "rows_after"
            ),
            (F.col("num_updated_rows") + F.col("num_deleted_rows") + F.col("num_inserted_rows")).alias(
                "num_affected_rows"
            ),
            "num_updated_rows",
            "num_deleted_rows",
            "num_inserted_rows",
        )

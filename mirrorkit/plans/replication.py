"""Replication jobs over a share store: net changes, merges, replays and diffs.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame covering
every table of the store in one Spark plan. :class:`Source` wires the
store's tables into the shared intermediate results (discovery, keys, the
de-duplicated feed, merge plans), so jobs differ only in their last steps.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorkit.functions.keys import group_keys, join_on_keys
from mirrorkit.functions.rows import comparable, distinct_rows
from mirrorkit.operators import changes as C
from mirrorkit.operators import keys as K
from mirrorkit.operators import membership as M
from mirrorkit.operators.merge import MergePlan, merge, version_ranges
from mirrorkit.operators.versions import distinct_versions, newest_versions
from mirrorkit.schema import DELETE, PAYLOAD, UPSERTS
from mirrorkit.sources.feed import feed_through_newest
from mirrorkit.session import stage
from mirrorkit.sources.tables import Store

HALF_WAY = "floor(newest / 2)"


class Source:
    """A share store seen by a recipient: discovery, keys, feed and merge plans."""

    def __init__(self, store: Store, versions: DataFrame | None = None, given_keys: dict[str, str] | None = None):
        self.store = store
        self._versions = versions
        self.given_keys = given_keys or {}

    def with_keys(self, keys: dict[str, str]) -> "Source":
        """This source with key lists by ``schema.table`` that replace the store's."""
        return Source(self.store, self._versions, self.given_keys | keys)

    @cached_property
    def versions(self) -> DataFrame:
        """The version log; a stream passes the versions it has seen so far."""
        return self._versions if self._versions is not None else self.store.versions

    @cached_property
    def contents(self) -> DataFrame:
        return M.share_contents(self.store.members)

    @cached_property
    def resolved_keys(self) -> DataFrame:
        specs = self.store.key_specs
        if self.given_keys:
            given = F.create_map(*(F.lit(text) for pair in self.given_keys.items() for text in pair))
            own = self.contents.select("share").distinct().select("share", F.explode(given).alias("table_ref", "key_list"))
            # Dated after all others, since the latest list of a table counts.
            own = own.withColumns({"spec_id": F.lit(None).cast("long"), "given_at": F.to_timestamp(F.lit("9999-12-31"))})
            specs = specs.select(*own.columns).unionByName(own)
        return K.key_spec_resolution(self.contents, specs)

    @cached_property
    def keys(self) -> DataFrame:
        """``table_id, key_columns``, computed once: every keyed step joins it."""
        return stage(K.table_keys(self.resolved_keys), "keys")

    @cached_property
    def feed(self) -> DataFrame:
        """Change rows up to each table's newest version, repeats kept.

        Net changes take the greatest and least row per key, which repeated
        rows cannot change, so no de-duplicating shuffle is needed here.
        """
        return feed_through_newest(self.store.changes, self.versions, dedupe=False)

    @cached_property
    def keyed_feed(self) -> DataFrame:
        return C.keyed(self.feed, self.keys)

    @cached_property
    def base(self) -> DataFrame:
        """Version-0 rows of every table: the starting point of a replica."""
        snaps = self.store.snapshots
        return snaps.where(F.col("snapshot_version") == 0).drop("snapshot_version")

    def plan(self, through: str = "newest", after: str = "0", base: DataFrame | None = None, tie: str = C.UPSERT_WINS) -> MergePlan:
        ranges = version_ranges(self.versions, through=through, after=after)
        return MergePlan(base if base is not None else self.base, self.feed, self.keys, self.versions, ranges, tie)

    def only(self, table_ids: list[int]) -> "Source":
        """This source restricted to some tables, with the filter applied at every scan."""
        versions = None
        if self._versions is not None:
            versions = self._versions.where(F.col("table_id").isin(list(table_ids)))
        subset = Source(self.store.only(table_ids), versions, self.given_keys)
        subset.keys = self.keys  # resolved over all tables, so computed once
        return subset

    def plan_for_ranges(self, base: DataFrame, ranges: DataFrame, exclude_conflicts: bool = True) -> MergePlan:
        """A merge of ``base`` (table_id + payload) over explicit ``table_id, after, through, newest`` ranges.

        The scan of the feed gets the lowest and the highest version as
        literals, so that Parquet skips what lies outside them.
        """
        after, through = ranges.agg(F.min("after"), F.max("through")).first()
        feed = self.feed.where((F.col("_commit_version") > F.lit(after)) & (F.col("_commit_version") <= F.lit(through)))
        return MergePlan(
            base, feed, self.keys, self.versions, ranges, exclude_conflicts=exclude_conflicts, base_known=True
        )

    @cached_property
    def latest(self) -> MergePlan:
        return self.plan()

    @cached_property
    def mergeable(self) -> DataFrame:
        """The tables of :attr:`latest`, judged without gathering their changes."""
        if "latest" in self.__dict__:
            return self.latest.tables
        return self.judged.tables

    @cached_property
    def judged(self) -> MergePlan:
        """:attr:`latest` without its net changes, for those who need the tables, their base and their feed."""
        return MergePlan(self.base, self.feed, self.keys, self.versions, version_ranges(self.versions), rows=False)

    @cached_property
    def half_way(self) -> MergePlan:
        return self.plan(through=HALF_WAY)

    def current_contents(self) -> DataFrame:
        """``table_id`` and payload of every table as of its newest version.

        Tables with a feed are merged from their version-0 rows; tables that
        never had a feed are read from their snapshot at the newest version.
        """
        merged = self.latest.replica().select("table_id", *PAYLOAD)
        return merged.unionByName(self.unfed_snapshots())

    @cached_property
    def best_known_versions(self) -> DataFrame:
        """``table_id, known_version, applied``: the version of each table that can be read.

        It is the newest one where the feed can be applied or where there never was a feed
        (``applied``); else that of the newest stored snapshot with a version row. A table
        without such a snapshot has no row.
        """
        log = distinct_versions(self.versions)
        unfed = log.groupBy("table_id").agg(F.max("version").alias("newest"), F.bool_or("has_feed").alias("fed")).where("NOT fed")
        # By what can be applied, not by rows: a table may have become empty.
        applied = self.latest.tables.select("table_id", "newest").union(unfed.select("table_id", "newest"))
        stored = self.store.snapshots.select("table_id", F.col("snapshot_version").alias("version")).distinct()
        fallback = (
            stored.join(log, ["table_id", "version"], "left_semi")
            .join(applied, "table_id", "left_anti")
            .groupBy("table_id")
            .agg(F.max("version").alias("known_version"))
        )
        known = applied.select("table_id", F.col("newest").alias("known_version"), F.lit(True).alias("applied"))
        return stage(known.union(fallback.withColumn("applied", F.lit(False))), "known-versions")

    def best_known_contents(self) -> DataFrame:
        """:meth:`current_contents`, plus, for a table whose feed cannot be applied
        (no keys, a gap, a repeated key), its newest stored snapshot that has a
        version row: the most recent state the store holds."""
        stored = self.best_known_versions.where("NOT applied").select("table_id", F.col("known_version").alias("snapshot_version"))
        fallback = self.store.snapshots.join(stored, ["table_id", "snapshot_version"], "left_semi")
        return self.current_contents().unionByName(fallback.select("table_id", *PAYLOAD))

    def linked_contents(self) -> DataFrame:
        """``table_id`` and payload of every table as a link to it shows it (see :mod:`mirrorkit.plans.links`).

        One plan reads all tables: their newest stored snapshots, merged with
        the feed after them where there is one that can be applied.
        """
        log = distinct_versions(self.versions).select("table_id", "version")
        stored = self.store.snapshots.select("table_id", F.col("snapshot_version").alias("version")).distinct()
        stored = stored.join(log, ["table_id", "version"], "left_semi").groupBy("table_id").agg(F.max("version").alias("after"))
        newest = log.groupBy("table_id").agg(F.max("version").alias("newest"))
        ranges = stage(stored.join(newest, "table_id").withColumn("through", F.col("newest")), "stored")
        shown = ranges.select("table_id", F.col("after").alias("snapshot_version"))
        rows = self.store.snapshots.join(F.broadcast(shown), ["table_id", "snapshot_version"], "left_semi").select("table_id", *PAYLOAD)
        behind = ranges.where("after < through")
        if behind.isEmpty():
            return rows
        plan = self.plan_for_ranges(rows, behind)
        return rows.join(plan.tables, "table_id", "left_anti").unionByName(plan.replica().select("table_id", *PAYLOAD))

    def unfed_snapshots(self) -> DataFrame:
        v = distinct_versions(self.versions)
        unfed = v.groupBy("table_id").agg(
            F.max("version").alias("newest"), F.max(F.col("has_feed").cast("int")).alias("fed")
        ).where(F.col("fed") == 0)
        snaps = self.store.snapshots
        return snaps.join(
            unfed, (snaps["table_id"] == unfed["table_id"]) & (snaps["snapshot_version"] == unfed["newest"]), "left_semi"
        ).select("table_id", *PAYLOAD)


def _source(spark: SparkSession, folder: str) -> Source:
    return Source(Store(spark, folder))


def _net_columns(df: DataFrame) -> DataFrame:
    return df.select("table_id", *PAYLOAD, "_change_type", "_commit_version")


# -- net changes -----------------------------------------------------------------


def net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One change per key: its last change, an upsert winning a tie with a delete."""
    return _net_columns(C.net_changes(_source(spark, folder).keyed_feed, C.UPSERT_WINS))


def net_changes_delete_tie(spark: SparkSession, folder: str) -> DataFrame:
    """One change per key, a delete winning over an upsert in the same version."""
    return _net_columns(C.net_changes(_source(spark, folder).keyed_feed, C.DELETE_WINS))


def change_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with more than one distinct change in one version."""
    src = _source(spark, folder)
    return C.change_conflicts(C.keyed(distinct_rows(src.feed), src.keys))


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one row of a stored snapshot; such tables are rejected."""
    src = _source(spark, folder)
    snaps = C.keyed(src.store.snapshots, src.keys)
    return (
        snaps.groupBy("table_id", "snapshot_version", *group_keys()[1:])
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(comparable(snaps, PAYLOAD)).alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
        .select(
            "table_id",
            "snapshot_version",
            F.col("k_rec_id").alias("rec_id"),
            F.col("k_line_no").alias("line_no"),
            "rows",
            "distinct_rows",
        )
    )


# -- merges ----------------------------------------------------------------------


def merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every replica brought from its version-0 rows to the newest version."""
    return _source(spark, folder).latest.replica().select("table_id", *PAYLOAD)


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after, and updated, deleted and inserted rows, per table."""
    return _source(spark, folder).latest.metrics()


def replica_as_of_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each table rebuilt as it stood half-way through its history (time travel)."""
    plan = _source(spark, folder).half_way
    return (
        plan.replica()
        .join(plan.tables.select("table_id", F.col("through").alias("as_of_version")), "table_id")
        .select("table_id", "as_of_version", *PAYLOAD)
    )


def _both_plans(src: Source) -> DataFrame:
    """Tables kept by both the half-way and the latest merge, with both versions."""
    return src.half_way.tables.select("table_id", F.col("through").alias("from_version")).join(
        src.latest.tables.select("table_id", F.col("through").alias("to_version")), "table_id"
    )


def snapshot_diff_between_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level differences of each table between the half-way and newest versions."""
    src = _source(spark, folder)
    both = _both_plans(src)
    # Other keys have the same row at both versions, so that neither replica is needed whole.
    changed = src.latest.net.join(both, "table_id").where("_commit_version > from_version")
    keys = changed.select(*group_keys())
    old = merge(*(join_on_keys(rows, keys, "left_semi") for rows in (src.half_way.base, src.half_way.net)))
    diff = C.capture_changes(old, changed.where(F.col("_change_type").isin(*UPSERTS))).join(both, "table_id")
    return diff.select("table_id", "from_version", "to_version", *PAYLOAD, "_change_type")


def capture_changes(spark: SparkSession, folder: str) -> DataFrame:
    """A change feed derived from two snapshots: version-0 rows against the merged rows."""
    src = _source(spark, folder)
    plan = src.latest
    version = plan.tables.select("table_id", (F.col("newest") + 1).alias("_commit_version"))
    diff = C.capture_changes(plan.base, plan.replica()).join(version, "table_id")
    return diff.select("table_id", *PAYLOAD, "_change_type", "_commit_version")


def _stand_in(src: Source) -> DataFrame:
    """Current rows of merged tables and of tables without a feed, with the next version."""
    newest = newest_versions(src.versions)
    rows = src.current_contents()
    return rows.join(newest, "table_id").withColumn("_commit_version", F.col("newest") + 1).drop("newest")


def dml_update_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Settle pending rows (status 'pending', any case and outer spaces) and emit the change rows."""
    rows = _stand_in(_source(spark, folder))
    pending = F.lower(F.trim(F.col("status"))) == "pending"
    _, changes = C.dml_changes(rows, "update", where=pending, assign={"status": F.lit("settled")})
    return changes.select("table_id", *PAYLOAD, "_change_type", "_commit_version")


def dml_delete_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Delete rows with a negative amount and emit the change rows."""
    rows = _stand_in(_source(spark, folder))
    _, changes = C.dml_changes(rows, "delete", where=F.col("amount") < 0)
    return changes.select("table_id", *PAYLOAD, "_change_type", "_commit_version")


def deleted_rows_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed from each replica: the values of the delete and its version."""
    plan = _source(spark, folder).latest
    present = plan.base.select(*group_keys())
    deletes = plan.net.where(F.col("_change_type") == DELETE)
    removed = join_on_keys(deletes, present, "left_semi")
    return removed.select("table_id", *PAYLOAD, F.col("_commit_version").alias("deleted_version"))


def status_totals_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Replica rows and total amount per normalised status after all changes."""
    rows = merge_changes(spark, folder)
    return rows.groupBy(F.lower(F.trim("status")).alias("status_norm")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("table_id").alias("tables"),
        F.sum("amount").alias("total_amount"),
    )


# -- replays ---------------------------------------------------------------------


def _stepwise(plan: MergePlan, step: F.Column) -> DataFrame:
    """Per key and step: whether the key exists before and after the step.

    ``step`` maps ``_commit_version`` to the step it belongs to. Changes
    are reduced per key and step, then a window over each key's own steps
    carries existence forward; a key's first step starts from the base rows.
    """
    per_step = C.last_changes(plan.feed.withColumn("_step", step), by=["_step"])
    present = plan.base.select(*group_keys()).withColumn("in_base", F.lit(True))
    j = join_on_keys(per_step.select(*group_keys(), "_step", "_change_type"), present, "left").withColumn(
        "in_base", F.coalesce(F.col("in_base"), F.lit(False))
    )
    after = F.col("_change_type").isin(*UPSERTS)
    w = Window.partitionBy(*group_keys()).orderBy("_step")
    return j.withColumn("exists_after", after).withColumn(
        "exists_before", F.coalesce(F.lag("exists_after").over(w), F.col("in_base"))
    )


def version_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replica size after every version, replaying one version at a time."""
    plan = _source(spark, folder).latest
    steps = _stepwise(plan, F.col("_commit_version"))
    delta = steps.groupBy("table_id", F.col("_step").alias("version")).agg(
        F.sum(F.col("exists_after").cast("long") - F.col("exists_before").cast("long")).alias("delta")
    )
    before = plan.base.groupBy("table_id").agg(F.count(F.lit(1)).alias("rows_before"))
    grid = plan.tables.select(
        "table_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("through"))).alias("version")
    )
    w = Window.partitionBy("table_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(delta, ["table_id", "version"], "left")
        .join(before, "table_id", "left")
        .select(
            "table_id",
            "version",
            (
                F.coalesce(F.col("rows_before"), F.lit(0))
                + F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w)
            ).alias("rows"),
        )
    )


BATCH_VERSIONS = 5


def catch_up_in_batches(spark: SparkSession, folder: str, batch_versions: int = BATCH_VERSIONS) -> DataFrame:
    """Per-batch counters of catching replicas up a few versions at a time."""
    plan = _source(spark, folder).latest
    batch = F.floor((F.col("_commit_version") + (batch_versions - 1)) / batch_versions).cast("int")
    steps = _stepwise(plan, batch)
    upsert = F.col("_change_type").isin(*UPSERTS)
    counts = steps.groupBy("table_id", F.col("_step").alias("batch")).agg(
        F.count_if(F.col("exists_before") & upsert).alias("num_updated_rows"),
        F.count_if(F.col("exists_before") & (F.col("_change_type") == DELETE)).alias("num_deleted_rows"),
        F.count_if(~F.col("exists_before") & upsert).alias("num_inserted_rows"),
    )
    before = plan.base.groupBy("table_id").agg(F.count(F.lit(1)).alias("rows_before"))
    n_batches = F.ceil(F.col("through") / F.lit(batch_versions)).cast("int")
    grid = plan.tables.where(F.col("through") > 0).select(
        "table_id", "through", F.explode(F.sequence(F.lit(1), n_batches)).alias("batch")
    )
    w = Window.partitionBy("table_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        grid.join(counts, ["table_id", "batch"], "left")
        .join(before, "table_id", "left")
        .fillna(0, ["num_updated_rows", "num_deleted_rows", "num_inserted_rows", "rows_before"])
    )
    return filled.select(
        "table_id",
        "batch",
        ((F.col("batch") - 1) * batch_versions).cast("long").alias("from_version"),
        F.least(F.col("batch").cast("long") * batch_versions, F.col("through")).alias("to_version"),
        "num_updated_rows",
        "num_deleted_rows",
        "num_inserted_rows",
        (
            F.col("rows_before")
            + F.sum(F.col("num_inserted_rows") - F.col("num_deleted_rows")).over(w)
        ).alias("rows_after"),
    )


def egress_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a full copy reads against rows an incremental catch-up reads, per table."""
    src = _source(spark, folder)
    both = _both_plans(src)
    full = src.latest.replica().groupBy("table_id").agg(F.count(F.lit(1)).alias("full_copy_rows"))
    changes = src.store.changes
    inc = (
        changes.join(both, "table_id")
        .where((F.col("_commit_version") > F.col("from_version")) & (F.col("_commit_version") <= F.col("to_version")))
        .groupBy("table_id")
        .agg(F.count(F.lit(1)).alias("incremental_rows"))
    )
    return (
        both.join(full, "table_id", "left")
        .join(inc, "table_id", "left")
        .fillna(0, ["full_copy_rows", "incremental_rows"])
        .select(
            "table_id",
            "full_copy_rows",
            "incremental_rows",
            F.when(
                F.col("full_copy_rows") > 0,
                1.0 - F.col("incremental_rows").cast("double") / F.col("full_copy_rows"),
            ).alias("saving"),
        )
    )

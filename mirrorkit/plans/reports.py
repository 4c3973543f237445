"""Read-only report jobs over a store folder.

Each job takes ``(spark, folder)``, reads the store's tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.operators import keys as K
from mirrorkit.operators import ledger as L
from mirrorkit.operators import membership as M
from mirrorkit.operators import versions as V
from mirrorkit.sources import feed as FD
from mirrorkit.sources.tables import Store

UTC = dt.timezone.utc
AUDIT_MOMENT = dt.datetime(2026, 4, 1, tzinfo=UTC)
REPORT_START = dt.datetime(2026, 3, 1, tzinfo=UTC)
REPORT_END = dt.datetime(2026, 4, 1, tzinfo=UTC)


# -- membership ---------------------------------------------------------------


def share_contents(spark: SparkSession, folder: str, share: str | None = None) -> DataFrame:
    """Discovery: the tables each share (or one share) holds now."""
    return M.share_contents(Store(spark, folder).members, share)


def share_contents_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = AUDIT_MOMENT) -> DataFrame:
    """What each share held at ``as_of``, for audits of past access."""
    return M.share_contents_as_of(Store(spark, folder).members, as_of)


def membership_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """When each table entered and left each share."""
    return M.membership_intervals(Store(spark, folder).members)


# -- versions -----------------------------------------------------------------


def unnamed_shared_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables added to a share without a schema or table name, which no sync can copy."""
    return M.unnamed_shared_tables(Store(spark, folder).members)


def source_version(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each published table and whether it has a change feed."""
    return V.source_version(Store(spark, folder).versions)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Versions without a feed in tables that otherwise have one; they force a full copy."""
    return V.feed_gaps(Store(spark, folder).versions)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose payload schema differs from the previous version's."""
    return V.schema_drift(Store(spark, folder).versions)


def recreated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Shared names now pointing at a recreated table whose versions restarted."""
    store = Store(spark, folder)
    return V.recreated_tables(store.members, store.versions)


def unpublished_feed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Feed versions not yet recorded as published; readers ignore them."""
    store = Store(spark, folder)
    return V.unpublished_feed_versions(store.changes, store.versions)


# -- ledger -------------------------------------------------------------------


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per sync run, folded from the append-only events."""
    return L.run_ledger(Store(spark, folder).events)


def last_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Mode, version and time of each replica's latest successful run."""
    return L.last_checkpoint(run_ledger(spark, folder))


def replaced_replica_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Replica folders that later runs replaced and that nothing refers to any more, so they may be cleared."""
    store = Store(spark, folder)
    return L.replaced_replica_folders(L.run_ledger(store.events), store.targets.select(F.col("location").alias("path")))


def run_summary(
    spark: SparkSession, folder: str, start: dt.datetime = REPORT_START, end: dt.datetime = REPORT_END
) -> DataFrame:
    """Runs started in a period, slowest first."""
    return L.run_summary(run_ledger(spark, folder), start, end)


def run_details(
    spark: SparkSession, folder: str, start: dt.datetime = REPORT_START, end: dt.datetime = REPORT_END
) -> DataFrame:
    """All ledger columns of runs started in a period, newest first."""
    return L.run_details(run_ledger(spark, folder), start, end)


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that never recorded an outcome, and whether a later run replaced them."""
    return L.unfinished_runs(run_ledger(spark, folder))


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring failures by target and error message."""
    return L.failed_runs(run_ledger(spark, folder))


def runs_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per user and month with their outcomes."""
    return L.runs_by_user(run_ledger(spark, folder))


def ledger_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose recorded outcome is internally inconsistent."""
    events = Store(spark, folder).events
    return L.ledger_consistency_check(L.run_ledger(events), events)


def approx_run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail sync durations per mode."""
    return L.approx_run_duration_quantiles(run_ledger(spark, folder))


# -- keys, names and scans ----------------------------------------------------


def key_spec_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns of every shared table, resolved from the caller's key lists."""
    store = Store(spark, folder)
    return K.key_spec_resolution(M.share_contents(store.members), store.key_specs)


def target_name_mapping(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Safe local target name of every shared table; colliding names are flagged."""
    return K.target_name_mapping(M.share_contents(Store(spark, folder).members), prefix)


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored snapshots of published versions, shaped by their published schema."""
    store = Store(spark, folder)
    return FD.snapshot_scan(store.snapshots, store.versions)


FEED_AFTER = 2
FEED_THROUGH = 12


def change_feed_scan(
    spark: SparkSession, folder: str, after: int = FEED_AFTER, through: int = FEED_THROUGH
) -> DataFrame:
    """Change rows of every table in the version range ``(after, through]``."""
    store = Store(spark, folder)
    return FD.change_feed_scan(store.changes, store.versions, after, through)

"""Jobs over the published change feed: counts, hot keys, update statistics, validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.operators import feed_checks as FC
from mirrorkit.operators import feed_stats as FS
from mirrorkit.session import new_work_dir
from mirrorkit.sources.feed import published_feed
from mirrorkit.sources.tables import Store

UTC = dt.timezone.utc
BUSY_START = dt.datetime(2026, 6, 1, tzinfo=UTC)
BUSY_END = dt.datetime(2026, 6, 29, tzinfo=UTC)


def _published(spark: SparkSession, folder: str) -> DataFrame:
    store = Store(spark, folder)
    return published_feed(store.changes, store.versions)


def change_counts_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows of each table version by kind."""
    store = Store(spark, folder)
    return FS.change_counts_by_version(published_feed(store.changes, store.versions), store.versions)


def table_change_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's published changes and first and last change time."""
    return FS.table_change_totals(_published(spark, folder))


def null_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows with a null key, which only a null-safe merge applies correctly."""
    return FS.null_key_changes(_published(spark, folder))


def busiest_tables(
    spark: SparkSession, folder: str, start: dt.datetime = BUSY_START, end: dt.datetime = BUSY_END
) -> DataFrame:
    """The twenty tables with most changes in a recent window."""
    return FS.busiest_tables(_published(spark, folder), start, end)


def hottest_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequently changed keys of each table."""
    return FS.hottest_keys(_published(spark, folder))


def key_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's life in the feed: first and last change, counts by kind, final change."""
    return FS.key_change_history(_published(spark, folder))


def column_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each payload column actually changes in updates, per table."""
    return FS.column_change_frequency(_published(spark, folder))


def amount_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How much updates moved the amount column, per table and day."""
    return FS.amount_changes_by_day(_published(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Identities drawing more than 0.1% of all change rows across tables."""
    return FS.approx_hot_keys(_published(spark, folder))


def approx_distinct_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys changed per table and day."""
    return FS.approx_distinct_changed_keys(_published(spark, folder))


def quarantine_feed(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the feed into ``out_dir``; return its valid and its quarantined rows.

    One write splits the rows between the folders ``valid=true`` and
    ``valid=false``, so that each row is in exactly one of them.
    """
    store = Store(spark, folder)
    checked = FC.validate_feed(store.changes, store.versions).withColumn("valid", F.col("reason").isNull())
    checked.hint("rebalance", "valid").write.partitionBy("valid").parquet(out_dir)
    written = spark.read.schema(checked.schema).parquet(out_dir)
    return written.where("valid").drop("valid", "reason"), written.where("NOT valid").drop("valid")


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined change rows with their reasons; valid rows are written for merging."""
    return quarantine_feed(spark, folder, new_work_dir(spark, "feed-validation"))[1]

"""How far streamed replicas trail what was published, and since when.

A replica can follow its source up to the newest version that can be rebuilt
exactly. A version without change rows, or whose row has not arrived, stops
it for good; conflicting upserts of a key stop it until a later version
settles the key.

After each micro-batch the lag is worked out anew for the tables in the
batch and recorded with all others, so every batch leaves a full report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorkit.functions.keys import group_keys
from mirrorkit.operators import changes as C
from mirrorkit.operators.merge import duplicate_key_tables
from mirrorkit.operators.versions import distinct_versions
from mirrorkit.plans.replication import Source
from mirrorkit.session import stage
from mirrorkit.sources.tables import Store
from mirrorkit.streaming.replica import record_versions, versions_seen
from mirrorkit.streaming.sinks import read_result, upsert_epoch


def unsettled_versions(keyed_digests: DataFrame, newest: DataFrame) -> DataFrame:
    """``table_id, version`` at which some key's last change is one of several conflicting upserts."""
    steps = C.conflicts_by_version(keyed_digests.where("_commit_version > 0")).withColumnRenamed("_commit_version", "version")
    settled = F.lead("version").over(Window.partitionBy(*group_keys()).orderBy("version"))
    open_from = steps.select(*group_keys(), "version", "conflict").withColumn("settled", settled).where("conflict")
    # One row per period and table, however many keys share it.
    periods = open_from.select("table_id", "version", "settled").distinct().join(newest, "table_id")
    last = F.coalesce(F.col("settled") - 1, F.col("newest"))
    return periods.select("table_id", F.explode(F.sequence("version", last)).alias("version")).distinct()


def replica_lag(source: Source, digests: DataFrame) -> DataFrame:
    """Per table with keys, a feed and first rows: the version that it can be followed to, and what lies beyond.

    ``digests`` holds the :func:`~mirrorkit.operators.changes.upsert_digests` of the changes in all versions of the source.
    Returns ``table_id, applied_version, published_version, versions_behind, behind_since``.
    """
    log = stage(distinct_versions(source.versions), "versions")
    per_table = log.groupBy("table_id").agg(F.max("version").alias("newest"), F.bool_or("has_feed").alias("fed"))
    base = C.keyed(source.base, source.keys)
    tables = per_table.where("fed").join(base, "table_id", "left_semi").join(duplicate_key_tables(base), "table_id", "left_anti")
    tables = stage(tables.select("table_id", "newest"), "tables")
    # Counted from 0 on, a version's place is its number until one is missing.
    place = F.row_number().over(Window.partitionBy("table_id").orderBy("version")) - 1
    stops = log.withColumn("place", place).where((F.col("place") != F.col("version")) | ((F.col("version") > 0) & ~F.col("has_feed")))
    first_stop = stops.groupBy("table_id").agg(F.min("place").alias("stop"))
    reachable = log.join(first_stop, "table_id", "left").where("stop IS NULL OR version < stop").select("table_id", "version")
    unsettled = unsettled_versions(C.keyed(digests.join(tables.select("table_id"), "table_id", "left_semi"), source.keys), tables)
    applied = reachable.join(unsettled, ["table_id", "version"], "left_anti").groupBy("table_id").agg(F.max("version").alias("applied_version"))
    ahead = F.when(F.col("version") > F.coalesce("applied_version", F.lit(-1)), F.struct("version", "published_at"))
    return (
        tables.join(applied, "table_id", "left")
        .join(log.select("table_id", "version", "published_at"), "table_id")
        .groupBy("table_id", "applied_version", F.col("newest").alias("published_version"))
        .agg(F.count(ahead).alias("versions_behind"), F.min(ahead)["published_at"].alias("behind_since"))
    )


def stream_replica_lag(
    versions_stream: DataFrame, source_folder: str, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Record the lag of every table in ``source_folder`` under ``root`` after each micro-batch of version rows."""
    spark = versions_stream.sparkSession
    kept = f"{root}/digests"

    def handle(batch: DataFrame, epoch: int) -> None:
        record_versions(batch, epoch, root)
        # A version's changes are all stored before its version row, so that they need to be read only once.
        arrived = batch.select("table_id", F.col("version").alias("_commit_version")).distinct()
        changes = Store(spark, source_folder).changes.join(arrived, ["table_id", "_commit_version"], "left_semi")
        C.upsert_digests(changes).write.mode("overwrite").parquet(f"{kept}/batch={epoch}")
        touched = [row["table_id"] for row in batch.select("table_id").distinct().collect()]
        source = Source(Store(spark, source_folder), versions=versions_seen(spark, root)).only(touched)
        upsert_epoch(stage(replica_lag(source, spark.read.parquet(kept).where(F.col("batch") <= epoch)), "lag"), f"{root}/lag", epoch, ["table_id"])

    writer = versions_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_lag(spark: SparkSession, root: str) -> DataFrame:
    """The latest report, with ``behind_seconds`` up to the latest publish of any table."""
    latest = versions_seen(spark, root).agg(F.max(F.unix_micros("published_at"))).first()[0]
    seconds = F.floor((F.lit(latest) - F.unix_micros("behind_since")) / 1_000_000)
    return read_result(spark, f"{root}/lag").withColumn("behind_seconds", F.coalesce(seconds, F.lit(0)).cast("long"))

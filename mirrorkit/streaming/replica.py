"""Keeping replicas current as versions are published.

The stream reads version rows, not change rows: a version may be applied
only once its version row exists, and then all of its change rows are
already stored. Each micro-batch:

1. records the version rows it received (a replayed batch overwrites its
   own records);
2. finds, per table, the highest version ``ready`` up to which every
   version from 0 has arrived;
3. merges, for every table whose replica is behind ``ready``, the versions
   in ``(applied, ready]`` into its current replica (the version-0 rows at
   first; a table without any has no replica), writes the new replica to its own folder and appends one
   ``SUCCESS`` event per table with the new version and folder.

A range that cannot be applied exactly (a version without a feed, keys
with conflicting upserts) is held back and retried with the longer range
of a later batch; merging a longer range equals merging its parts. A
batch whose events are already in the ledger is a replay and is skipped,
so no version is ever applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from mirrorkit.operators.merge import merge_marked
from mirrorkit.operators.versions import distinct_versions
from mirrorkit.plans.recipient import Recipient
from mirrorkit.plans.replication import Source
from mirrorkit.schema import PAYLOAD, VERSION_SCHEMA
from mirrorkit.session import stage
from mirrorkit.sources.tables import Store

STREAM_SHARE = "stream"
SEEN_SCHEMA = T.StructType(VERSION_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def record_versions(batch: DataFrame, epoch: int, root: str) -> None:
    """Keep the version rows of a micro-batch; a replay overwrites its own."""
    batch.withColumn("batch", F.lit(epoch).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(f"{root}/versions_seen")


def versions_seen(spark, root: str) -> DataFrame:
    """All version rows received so far."""
    try:
        return spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/versions_seen").drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], VERSION_SCHEMA)


def ready_versions(versions: DataFrame) -> DataFrame:
    """``table_id, ready``: the highest version such that versions 0..ready have all arrived."""
    v = distinct_versions(versions).select("table_id", "version")
    rank = F.row_number().over(Window.partitionBy("table_id").orderBy("version")) - 1
    return (
        v.withColumn("rank", rank)
        .groupBy("table_id")
        .agg(F.max(F.when(F.col("version") == F.col("rank"), F.col("version"))).alias("ready"))
        .where(F.col("ready").isNotNull())
    )


def _applied(rec: Recipient) -> DataFrame:
    return rec.checkpoints().where(F.col("share") == STREAM_SHARE).select(
        "table_id",
        F.col("checkpoint_version").alias("applied"),
        F.element_at(F.split("target_path", "run_id="), -1).alias("run_id"),
    )


def stream_replica(
    versions_stream: DataFrame, source_folder: str, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply published versions of every table in ``source_folder`` to replicas under ``root``."""
    spark = versions_stream.sparkSession
    rec = Recipient(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        # Run ids of a batch share what stands before the dash, so that its replicas can be read without listing others.
        tag = f"stream{epoch:012d}."
        if rec.events().where(F.col("sync_id").startswith(tag)).limit(1).count() > 0:
            return
        record_versions(batch, epoch, root)
        seen = versions_seen(spark, root)
        src = Source(Store(spark, source_folder), versions=seen)
        fed = distinct_versions(seen).groupBy("table_id").agg(F.max(F.col("has_feed").cast("int")).alias("fed"))
        applied = _applied(rec)
        based = src.base.select("table_id").distinct().withColumn("based", F.lit(True))
        todo = (
            ready_versions(seen)
            .join(fed.where(F.col("fed") == 1), "table_id", "left_semi")
            .join(applied, "table_id", "left")
            .join(based, "table_id", "left")
            .where(F.when(F.col("applied").isNull(), F.col("based")).otherwise(F.col("ready") > F.col("applied")))
        )
        todo = stage(todo, "todo")
        if todo.isEmpty():
            return
        first = todo.where(F.col("applied").isNull()).select("table_id")
        base = src.base.join(first, "table_id", "left_semi").unionByName(
            rec.replica_rows(todo.where(F.col("applied").isNotNull()).select("run_id"))
            .join(todo.select("table_id", "run_id"), ["table_id", "run_id"], "left_semi")
            .select("table_id", *PAYLOAD)
        )
        ranges = todo.select(
            "table_id",
            F.coalesce("applied", F.lit(0)).alias("after"),
            F.col("ready").alias("through"),
            F.col("ready").alias("newest"),
        )
        plan = src.plan_for_ranges(base, ranges)
        # A replay after a stop must not add to what the stopped attempt wrote.
        sync = f"{tag}{uuid.uuid4().hex}"
        run_id = F.concat(F.lit(f"{sync}-"), F.col("table_id").cast("string"))
        sizes = plan.base.groupBy("table_id").agg(F.count(F.lit(1)).alias("rows_before"))
        before = plan.tables.select("table_id", "through", run_id.alias("run_id")).join(sizes, "table_id", "left").fillna(0, ["rows_before"])
        m = rec.write_merged(merge_marked(plan.base, plan.net).withColumn("run_id", run_id), sync, before)
        m = m.withColumn("num_affected_rows", F.col("num_updated_rows") + F.col("num_deleted_rows") + F.col("num_inserted_rows"))
        rec.append(
            m.select(
                run_id.alias("sync_id"),
                F.lit(2).alias("event_seq"),
                F.lit(STREAM_SHARE).alias("share"),
                F.col("table_id").cast("string").alias("source_table"),
                F.col("through").alias("source_last_sync_version"),
                F.col("table_id").cast("string").alias("target_table"),
                F.current_user().alias("started_by"),
                F.current_timestamp().alias("started_time"),
                F.current_timestamp().alias("completion_time"),
                F.lit("SUCCESS").alias("status"),
                F.lit("incremental").alias("sync_type"),
                "num_affected_rows",
                "num_updated_rows",
                "num_deleted_rows",
                "num_inserted_rows",
                F.concat(F.lit(f"applied versions in batch {epoch}")).alias("message"),
                "table_id",
                F.concat(F.lit(rec.data_path + "/run_id="), run_id).alias("target_path"),
                F.lit("behind").alias("reason"),
            )
        )

    writer = versions_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_replicas(spark, root: str) -> DataFrame:
    """Rows of every replica that is current with all versions received so far.

    A table whose latest range is still held back (it cannot be applied
    exactly) is left out rather than shown at an older version.
    """
    rec = Recipient(spark, root)
    current = _applied(rec).join(ready_versions(versions_seen(spark, root)), "table_id").where(
        F.col("applied") == F.col("ready")
    )
    return (
        rec.replica_rows(current.select("run_id"))
        .join(current.select("table_id", "run_id"), ["table_id", "run_id"], "left_semi")
        .select("table_id", *PAYLOAD)
    )

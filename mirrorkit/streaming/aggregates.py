"""Streaming aggregates: discovery listing, folded run ledger and hourly change counts.

What a job must remember of earlier micro-batches it keeps beside its result,
by micro-batch. A restarted query resumes exactly where it stopped: no event
is lost and none is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorkit.functions.rows import row_digest
from mirrorkit.operators import membership as M
from mirrorkit.schema import DELETE, INSERT, LEDGER_COLUMNS, POSTIMAGE, PREIMAGE
from mirrorkit.streaming.sinks import latest_epoch, write_epoch


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _fold(batch: DataFrame, reduced: Callable[[DataFrame], DataFrame], out: str, epoch: int) -> DataFrame:
    """All events up to this micro-batch, ``reduced`` to what the job needs of them.

    ``reduced`` must also take what it returned before. That is kept in
    ``{out}-state`` and not in Spark's state store, which works in all shuffle
    partitions at each micro-batch, however few events there are.
    """
    spark, kept = batch.sparkSession, f"{out}-state"
    previous = latest_epoch(spark, kept, before=epoch)
    events = reduced(batch)
    if previous is not None:
        events = reduced(spark.read.parquet(f"{kept}/epoch={previous}").unionByName(events))
    write_epoch(events, kept, epoch)
    return spark.read.parquet(f"{kept}/epoch={epoch}")


def membership_state(events: DataFrame) -> DataFrame:
    """Per add name and per remove scope, the latest ``seq``: the whole state discovery needs.

    Adds keep their latest ``seq`` and ``table_id`` per table name; removes
    keep their latest ``seq`` per covered scope. Events may arrive in any
    order; only ``seq`` decides.
    """
    return events.groupBy("share", "catalog", "db_name", "table_name", "action").agg(
        F.max("seq").alias("seq"), F.max_by("table_id", "seq").alias("table_id")
    )


def stream_share_contents(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the discovery listing in ``out`` current as membership events stream in."""

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(M.share_contents(_fold(batch, membership_state, out, epoch)), out, epoch)

    return _start(events, handle, checkpoint, available_now)


def stream_run_ledger(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the folded run ledger in ``out`` current from events arriving out of order and repeated.

    The state holds one row per run: its highest-``event_seq`` event.
    """
    body = [c for c in LEDGER_COLUMNS if c != "sync_id"]

    def last_events(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sync_id").agg(F.max(F.struct("event_seq", *body)).alias("last")).select("sync_id", "last.*")

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = _fold(batch, last_events, out, epoch).withColumn(
            "source_last_sync_version",
            F.when(F.col("source_last_sync_version") != -1, F.col("source_last_sync_version")),
        )
        write_epoch(rows.select(*LEDGER_COLUMNS), out, epoch)

    return _start(events, handle, checkpoint, available_now)


def stream_change_counts_hourly(changes: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count changes per table and commit hour, however late they arrive.

    Exact repeats count once. Instead of the rows, their digests are kept in
    ``{out}-rows``, by week; each micro-batch adds the rows whose digest no
    earlier one had to the counts. A replayed batch replaces its digests.
    """
    t, kept = F.col("_change_type"), f"{out}-rows"
    # Two 64-bit digests, since one alone may be the same for different rows of a long feed.
    digests = [row_digest(changes, changes.columns, salt).alias(f"digest_{salt}") for salt in (1, 2)]
    hour = ["table_id", "window_start", "window_end"]

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select("table_id", F.window("_commit_timestamp", "1 hour").alias("hour"), "_change_type", *digests)
        rows = rows.select(
            "table_id",
            F.col("hour.start").alias("window_start"),
            "_change_type",
            "digest_1",
            "digest_2",
            F.to_date(F.date_trunc("week", "hour.start")).alias("week"),
        )
        # Few files a week, however many tasks there are, since every later batch reads them.
        rows.hint("rebalance", "week").write.mode("overwrite").partitionBy("week").parquet(f"{kept}/batch={epoch}")
        spark = batch.sparkSession
        weeks = [row["week"] for row in spark.read.parquet(f"{kept}/batch={epoch}").select("week").distinct().collect()]
        known = spark.read.parquet(kept).where(F.col("week").isin(weeks) & (F.col("batch") <= epoch))
        first = known.groupBy("table_id", "window_start", "_change_type", "digest_1", "digest_2").agg(F.min("batch").alias("first"))
        new = first.where(F.col("first") == epoch).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
        counts = new.groupBy(*hour).agg(
            F.count_if(t == INSERT).alias("inserts"),
            F.count_if(t == DELETE).alias("deletes"),
            F.count_if(t == PREIMAGE).alias("preimages"),
            F.count_if(t == POSTIMAGE).alias("postimages"),
            F.count(F.lit(1)).alias("rows"),
        )
        previous = latest_epoch(spark, out, before=epoch)
        if previous is not None:
            both = spark.read.parquet(f"{out}/epoch={previous}").unionByName(counts)
            counts = both.groupBy(*hour).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in hour])
        write_epoch(counts, out, epoch)

    return _start(changes.where("_commit_timestamp is not null"), handle, checkpoint, available_now)


__all__ = [
    "membership_state",
    "stream_change_counts_hourly",
    "stream_run_ledger",
    "stream_share_contents",
]

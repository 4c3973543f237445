"""Streaming jobs equal their batch counterparts after a stop and a restart."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import spark_rows
from mirrorkit.functions.rows import distinct_rows
from mirrorkit.operators import feed_checks, ledger, membership
from mirrorkit.plans import replication
from mirrorkit.plans.recipient import Recipient
from mirrorkit.schema import CHANGE_SCHEMA, LEDGER_EVENT_SCHEMA, MEMBERSHIP_SCHEMA, VERSION_SCHEMA
from mirrorkit.sources.tables import Store, read_table
from mirrorkit.streaming import aggregates, lag, quarantine, replica
from mirrorkit.streaming.sinks import read_result, stream_files, write_epoch


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def chunks(spark, folder, name, schema, n=4):
    df = read_table(spark, folder, name).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    tiled = df.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
        "_chunk", F.ntile(n).over(Window.orderBy("_pos"))
    )
    return [tiled.where(F.col("_chunk") == c).drop("_pos", "_chunk") for c in range(1, n + 1)]


def deliver(parts, stage):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(stage)


def run_twice(parts, stage, start):
    deliver(parts[:2], stage)
    start().awaitTermination()
    deliver(parts[2:], stage)
    start().awaitTermination()


def same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_discovery_stream(spark, small, tmp_path):
    stage, out, ck = (str(tmp_path / x) for x in ("stage", "out", "ck"))
    parts = chunks(spark, small, "share_members", MEMBERSHIP_SCHEMA)
    run_twice(parts, stage, lambda: aggregates.stream_share_contents(
        stream_files(spark, stage, MEMBERSHIP_SCHEMA, max_files=1), out, ck))
    same(read_result(spark, out), membership.share_contents(Store(spark, small).members))
    # So few rows take one task, not one for each shuffle partition.
    assert len(read_result(spark, out).inputFiles()) == 1


def test_ledger_stream(spark, small, tmp_path):
    stage, out, ck = (str(tmp_path / x) for x in ("stage", "out", "ck"))
    parts = chunks(spark, small, "sync_events", LEDGER_EVENT_SCHEMA)
    # Deliver the chunks newest first, so outcomes arrive before their starts.
    parts = parts[::-1]
    run_twice(parts, stage, lambda: aggregates.stream_run_ledger(
        stream_files(spark, stage, LEDGER_EVENT_SCHEMA, max_files=1), out, ck))
    same(read_result(spark, out), ledger.run_ledger(Store(spark, small).events))


@pytest.mark.parametrize("versions_last", [False, True])
def test_quarantine_stream(spark, small, tmp_path, versions_last):
    """Rows are judged again when their version row arrives, also if no change row comes with it."""
    stage, versions, root, ck = (str(tmp_path / x) for x in ("stage", "versions", "root", "ck"))
    v_parts = chunks(spark, small, "table_versions", VERSION_SCHEMA, n=2)
    deliver(v_parts[:1], versions)
    parts = chunks(spark, small, "change_rows", CHANGE_SCHEMA)

    def start():
        return quarantine.stream_feed_quarantine(
            stream_files(spark, stage, CHANGE_SCHEMA, max_files=1),
            stream_files(spark, versions, VERSION_SCHEMA),
            lambda: spark.read.schema(VERSION_SCHEMA).parquet(versions),
            root,
            ck,
        )

    first = 4 if versions_last else 2
    deliver(parts[:first], stage)
    start().awaitTermination()
    deliver(v_parts[1:], versions)
    deliver(parts[first:], stage)
    start().awaitTermination()
    store = Store(spark, small)
    expected = feed_checks.quarantined(feed_checks.validate_feed(store.changes, store.versions))
    same(quarantine.quarantine(spark, root), expected)
    assert quarantine.valid_rows(spark, root).count() + quarantine.quarantine(spark, root).count() == store.changes.count()


def test_replica_stream(spark, small, tmp_path):
    stage, root, ck = (str(tmp_path / x) for x in ("stage", "root", "ck"))
    parts = chunks(spark, small, "table_versions", VERSION_SCHEMA)
    run_twice(parts, stage, lambda: replica.stream_replica(
        stream_files(spark, stage, VERSION_SCHEMA, max_files=1), small, root, ck))
    same(replica.current_replicas(spark, root), replication.merge_changes(spark, small))


def test_a_streamed_batch_counts_what_it_merged_and_reads_no_other_batch(spark, small, tmp_path):
    stage, root, ck = (str(tmp_path / x) for x in ("stage", "root", "ck"))
    versions = Store(spark, small).versions
    run_twice([versions.where("version = 0"), versions.limit(0), versions.where("version > 0"), versions.limit(0)], stage, lambda: replica.stream_replica(
        stream_files(spark, stage, VERSION_SCHEMA), small, root, ck))
    rec = Recipient(spark, root)
    counters = ["table_id", "num_affected_rows", "num_updated_rows", "num_deleted_rows", "num_inserted_rows"]
    last = rec.checkpoints().join(rec.events().where("source_last_sync_version > 0"), "sync_id", "left_semi")
    events = rec.events().join(last, "sync_id", "left_semi")
    merged = replication.merge_metrics(spark, small).join(events, "table_id", "left_semi")
    assert events.count() > 1
    same(events.select(*counters), merged.select(*counters))
    files = rec.replica_rows(events.select(F.col("sync_id").alias("run_id"))).inputFiles()
    batches = {file.split("run_id=")[1].split("-")[0] for file in files}
    assert len(batches) == 1


def test_a_table_without_first_rows_gets_no_replica(spark, small, tmp_path):
    stage, source, root, ck = (str(tmp_path / x) for x in ("stage", "source", "root", "ck"))
    given = Store(spark, small)
    for name in ("share_members", "key_specs", "change_rows"):
        given.table(name).write.parquet(f"{source}/{name}.parquet")
    given.snapshots.where("table_id <> 7").write.parquet(f"{source}/snapshot_rows.parquet")
    deliver([given.versions.where("table_id IN (7, 8)")], stage)
    replica.stream_replica(stream_files(spark, stage, VERSION_SCHEMA), source, root, ck).awaitTermination()
    assert {r["table_id"] for r in replica.current_replicas(spark, root).select("table_id").distinct().collect()} <= {8}


def test_lag_stream_tells_how_far_each_table_can_be_followed(spark, small, tmp_path):
    stage, root, ck = (str(tmp_path / x) for x in ("stage", "root", "ck"))
    run_twice(chunks(spark, small, "table_versions", VERSION_SCHEMA, n=2), stage, lambda: lag.stream_replica_lag(
        stream_files(spark, stage, VERSION_SCHEMA), small, root, ck))
    # The changes of a version are read when it arrives, and not again with each later batch.
    assert 0 < spark.read.parquet(f"{root}/digests").count() <= read_table(spark, small, "change_rows").count()
    found = {r["table_id"]: r for r in lag.current_lag(spark, root).collect()}
    source = replication.Source(Store(spark, small))
    current = {r["table_id"] for r in source.latest.tables.collect()}
    assert current == {i for i, r in found.items() if r["versions_behind"] == r["behind_seconds"] == 0}
    held = [r for r in found.values() if r["versions_behind"]]
    assert held
    for r in held:
        one = source.only([r["table_id"]])
        merged = [one.plan(through=str(v)).tables.count() for v in range(r["applied_version"], r["published_version"] + 1)]
        assert merged == [1] + [0] * r["versions_behind"] and r["behind_since"] is not None


def test_hourly_counts_keep_late_rows(spark, small, tmp_path):
    """The oldest changes arrive last, months late."""
    stage, out, ck = (str(tmp_path / x) for x in ("stage", "out", "ck"))
    rows = read_table(spark, small, "change_rows").select(*[F.col(f.name).cast(f.dataType) for f in CHANGE_SCHEMA.fields])
    early = F.col("_commit_timestamp") < "2026-03-01"
    run_twice([rows.where(~early), rows.limit(50), rows.where(early), rows.limit(5)], stage, lambda: aggregates.stream_change_counts_hourly(
        stream_files(spark, stage, CHANGE_SCHEMA, max_files=1), out, ck))
    counted = read_result(spark, out).groupBy("table_id").agg(F.sum("rows").alias("rows"))
    same(counted, distinct_rows(rows).where("_commit_timestamp is not null").groupBy("table_id").agg(F.count("*").alias("rows")))


def test_hourly_counts_keep_few_files_and_count_a_repeat_of_an_earlier_batch_once(spark, tmp_path):
    """Rows made up for the test: 3 weeks of hourly changes, delivered twice."""
    stage, out, ck = (str(tmp_path / x) for x in ("stage", "out", "ck"))
    ids = spark.range(0, 504, 1, 8)
    made = {"table_id": F.col("id") % 2, "_change_type": F.lit("insert"), "_commit_version": F.col("id"),
            "_commit_timestamp": F.timestamp_seconds(F.lit(1767571200) + F.col("id") * 3600), "rec_id": F.col("id")}
    rows = ids.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA.fields])
    more = rows.where("rec_id = 7").withColumn("rec_id", F.lit(None).cast("long"))
    run_twice([rows, rows.limit(0), rows, more], stage, lambda: aggregates.stream_change_counts_hourly(
        stream_files(spark, stage, CHANGE_SCHEMA), out, ck))
    counted = read_result(spark, out)
    assert counted.count() == 504 and counted.where("rows > 1").select("table_id", "rows", "inserts").collect() == [(1, 2, 2)]
    # The tasks that read the rows do not each leave a file for every day.
    assert len(spark.read.parquet(f"{out}-rows").inputFiles()) == 6


def test_a_result_without_rows_is_the_current_one(spark, tmp_path):
    out = str(tmp_path / "out")
    write_epoch(spark.range(3), out, 1)
    write_epoch(spark.range(0), out, 2)
    assert read_result(spark, out).count() == 0

"""Syncing, publishing and plan shape on the smallest store."""

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from mirrorkit.plans import replication
from mirrorkit.plans.recipient import Recipient
from mirrorkit.plans.replication import Source
from mirrorkit.schema import LEDGER_EVENT_SCHEMA, PAYLOAD, PAYLOAD_SCHEMA
from mirrorkit.sources import feed
from mirrorkit.sources.tables import Store


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_full_copy_matches_current_contents(spark, small, tmp_path):
    src = Source(Store(spark, small))
    rec = Recipient(spark, str(tmp_path / "r"))
    runs = rec.sync(src, "full", ["ops_core"]).collect()
    assert runs and all(r["status"] == "SUCCESS" for r in runs)
    expected = src.best_known_contents()
    for r in runs:
        got = rec.table(r["target_table"]).select("table_id", *PAYLOAD)
        want = expected.where(F.col("table_id") == r["table_id"])
        assert _sorted(got) == _sorted(want)
        assert r["num_affected_rows"] == r["num_inserted_rows"] == want.count()
        assert r["num_updated_rows"] is None and r["num_deleted_rows"] is None


def test_collision_fails_and_the_rest_proceed(spark, small, tmp_path):
    src = Source(Store(spark, small))
    runs = Recipient(spark, str(tmp_path / "r")).sync(src, "full").collect()
    failed = [r for r in runs if r["status"] == "FAILED"]
    assert failed and all("collides" in r["message"] for r in failed)
    assert any(r["status"] == "SUCCESS" for r in runs)


def test_incremental_after_full_skips_current_tables(spark, small, tmp_path):
    src = Source(Store(spark, small))
    rec = Recipient(spark, str(tmp_path / "r"))
    rec.sync(src, "full", ["ops_core"])
    second = rec.sync(src, "incremental", ["ops_core"]).collect()
    for r in second:
        assert r["status"] == "SUCCESS"
        if r["num_updated_rows"] is not None:
            assert (r["num_updated_rows"], r["num_deleted_rows"], r["num_inserted_rows"]) == (0, 0, 0)


def test_rerun_after_a_stop_converges(spark, small, tmp_path):
    src = Source(Store(spark, small))
    rec = Recipient(spark, str(tmp_path / "r"))
    stopped = rec.plan_runs(src, "full", ["ops_core"])
    rec.start(stopped)
    rec.write_data(src, stopped)
    stopped_ids = {r["sync_id"] for r in stopped.collect()}
    assert {r["status"] for r in rec.ledger().collect()} == {"STARTED"}
    rec.sync(src, "full", ["ops_core"])
    ledger = rec.ledger().collect()
    assert all(r["status"] == "STARTED" for r in ledger if r["sync_id"] in stopped_ids)
    visible = {r["target_path"] for r in rec.checkpoints().collect()}
    assert not any(path.endswith(tuple(stopped_ids)) for path in visible)
    for r in rec.checkpoints().collect():
        got = rec.table(r["target_table"]).select("table_id", *PAYLOAD)
        assert _sorted(got) == _sorted(src.best_known_contents().where(F.col("table_id") == r["table_id"]))


def test_link_reads_the_source(spark, small, tmp_path):
    src = Source(Store(spark, small))
    rec = Recipient(spark, str(tmp_path / "r"))
    runs = rec.sync(src, "linked", ["ops_core"]).collect()
    for r in runs:
        assert r["source_last_sync_version"] is None and r["num_affected_rows"] is None
        got = rec.table(r["target_table"])
        assert _sorted(got) == _sorted(src.current_contents().where(F.col("table_id") == r["table_id"]))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_pushes_the_version_range_to_parquet(spark, small):
    store = Store(spark, small)
    df = feed.change_feed_scan(store.changes, store.versions, 2, 12)
    plan = _plan(df)
    assert "PushedFilters" in plan and "_commit_version" in plan.split("PushedFilters", 1)[1][:400]


@pytest.mark.parametrize(
    "job",
    [replication.merge_changes, replication.net_changes, replication.capture_changes, replication.version_replay],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plans(spark, small, job):
    plan = _plan(job(spark, small))
    assert "Python" not in plan


class BrokenStore(Store):
    """A store whose rows of table 7 cannot be read: a made-up fault for the test."""

    def table(self, name):
        df = super().table(name)
        if name not in ("snapshot_rows", "change_rows"):
            return df
        fault = F.when(F.col("table_id") == 7, F.raise_error(F.lit("unreadable table 7"))).otherwise(F.col("holder"))
        return df.withColumn("holder", fault)


def test_a_broken_table_fails_alone(spark, small, tmp_path):
    src = Source(BrokenStore(spark, small))
    runs = Recipient(spark, str(tmp_path / "r")).sync(src, "full", ["ops_core"]).collect()
    bad = [r for r in runs if r["table_id"] == 7]
    assert len(bad) == 1 and bad[0]["status"] == "FAILED" and "unreadable table 7" in bad[0]["message"]
    others = [r for r in runs if r["table_id"] != 7]
    assert others and all(r["status"] == "SUCCESS" for r in others)


def test_an_unnamed_table_is_rejected_and_views_still_register(spark, odd, tmp_path):
    rec = Recipient(spark, str(tmp_path / "r"))
    runs = rec.sync(Source(Store(spark, odd)), "full").collect()
    unnamed = [r for r in runs if r["target_table"] is None]
    assert unnamed and all(r["status"] == "FAILED" and "no schema or table name" in r["message"] for r in unnamed)
    views = rec.register_views()
    assert len(views) == len([r for r in runs if r["status"] == "SUCCESS"])


def test_a_retry_does_not_double_rows(spark, small, tmp_path, monkeypatch):
    """The first attempt stops after its rows were written."""
    src = Source(Store(spark, small))
    rec = Recipient(spark, str(tmp_path / "r"))
    read, stops = rec.replica_rows, [True]

    def stop_once(runs):
        if stops and stops.pop():
            raise RuntimeError("stopped")
        return read(runs)

    monkeypatch.setattr(rec, "replica_rows", stop_once)
    share = src.contents.groupBy("share").count().orderBy("count", "share").first()["share"]
    runs = [r for r in rec.sync(src, "full", [share]).collect() if r["status"] == "SUCCESS"]
    expected = src.best_known_contents()
    assert runs and not stops
    for r in runs:
        assert rec.table(r["target_table"]).count() == expected.where(F.col("table_id") == r["table_id"]).count() == r["num_affected_rows"]


def test_names_collide_across_shares(spark, small, tmp_path):
    """Syncing one share rejects what a sync of all would."""
    src = Source(Store(spark, small))
    rec = Recipient(spark, str(tmp_path / "r"))
    every = {(r["share"], r["table_id"]): r["action"] for r in rec.plan_runs(src, "full").collect()}
    for share in {share for share, _ in every}:
        for r in rec.plan_runs(src, "full", [share]).collect():
            assert r["action"] == every[share, r["table_id"]]


class UnreadableStore(Store):
    """A store that has control tables only: a made-up fault for the test."""

    def table(self, name):
        df = super().table(name)
        return df.where(F.raise_error(F.lit("rows were read")).cast("boolean")) if name in ("snapshot_rows", "change_rows") else df


def test_a_link_reads_no_rows(spark, small, tmp_path):
    runs = Recipient(spark, str(tmp_path / "r")).sync(Source(UnreadableStore(spark, small)), "linked", ["ops_core"]).collect()
    assert runs and {r["status"] for r in runs} == {"SUCCESS"}


def test_views_and_replicas_read_no_other_syncs_files(spark, tmp_path):
    """Made-up replicas: two syncs of two tables each, of which one is empty."""
    rec = Recipient(spark, str(tmp_path / "r"))
    runs = [("first-a", "own.a", 1), ("first-b", "own.b", 2), ("second-a", "other.a", 3), ("second-b", "other.b", 4)]
    events = spark.createDataFrame([(*run, f"{rec.data_path}/run_id={run[0]}") for run in runs], "sync_id string, target_table string, table_id long, target_path string")
    rows = events.where("table_id <> 2").select("table_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in PAYLOAD_SCHEMA.fields], F.col("sync_id").alias("run_id"))
    rows.write.partitionBy("run_id").parquet(rec.data_path)
    known = {"event_seq": 2, "share": "s", "status": "SUCCESS", "sync_type": "full", "source_last_sync_version": 1}
    events = events.withColumns({name: F.lit(value) for name, value in known.items()}).withColumn("source_table", F.col("target_table"))
    events = events.withColumns({name: F.current_timestamp() for name in ("started_time", "completion_time")})
    rec.append(events.withColumns({f.name: F.lit(None) for f in LEDGER_EVENT_SCHEMA.fields if f.name not in events.columns}))
    assert sorted(rec.register_views()) == ["`other`.`a`", "`other`.`b`", "`own`.`a`", "`own`.`b`"]
    assert [spark.table(name).count() for name in ("own.a", "own.b")] == [1, 0]
    assert spark.table("own.a").dtypes == spark.table("own.b").dtypes
    assert all("run_id=first-a/" in file for file in spark.table("own.a").inputFiles())
    read = rec.replica_rows(events.where("table_id < 3").select(F.col("sync_id").alias("run_id")))
    assert read.count() == 1 and all("run_id=first-" in file for file in read.inputFiles())
    assert rec.table("own.b").count() == 0

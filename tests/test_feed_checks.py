"""Validation of a feed with repeats and lone images."""

from collections import Counter

from pyspark.sql import functions as F

from mirrorkit.operators.feed_checks import validate_feed
from mirrorkit.schema import CHANGE_SCHEMA, VERSION_SCHEMA
from mirrorkit.streaming import quarantine
from mirrorkit.streaming.sinks import stream_files


def typed(rows, schema):
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def change_rows(spark):
    """Made up for the test: version 1 has three copies of an insert, a whole update and two halves of others."""
    rows = [(1, 1, "insert")] * 3 + [(1, None, "update_preimage"), (1, None, "update_postimage"), (1, 3, "update_preimage"), (1, 4, "update_postimage")]
    return typed(spark.createDataFrame([(*r, 1) for r in rows], "table_id long, rec_id long, _change_type string, _commit_version long"), CHANGE_SCHEMA)


def version_rows(spark, count, tables=1):
    rows = spark.range(tables).select((F.col("id") + 1).alias("table_id"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("version"))
    return typed(rows.withColumn("has_feed", F.lit(True)), VERSION_SCHEMA)


def test_rows_without_a_copy_are_not_shuffled(spark):
    checked = validate_feed(change_rows(spark), version_rows(spark, 2))
    found = Counter((r["rec_id"], r["reason"]) for r in checked.collect())
    assert found == {(1, None): 1, (1, "repeat"): 2, (None, None): 2, (3, "orphan_preimage"): 1, (4, "orphan_postimage"): 1}
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert "monotonically_increasing_id" not in plan and "_rid" not in plan


def test_files_do_not_multiply_with_commits(spark, tmp_path):
    stage, versions, root, ck = (str(tmp_path / x) for x in ("stage", "versions", "root", "ck"))
    changes = change_rows(spark).drop("table_id").crossJoin(spark.range(1, 101).withColumnRenamed("id", "table_id"))
    typed(changes, CHANGE_SCHEMA).coalesce(1).write.parquet(stage)
    version_rows(spark, 2, tables=100).coalesce(1).write.parquet(versions)
    quarantine.stream_feed_quarantine(
        stream_files(spark, stage, CHANGE_SCHEMA), stream_files(spark, versions, VERSION_SCHEMA),
        lambda: spark.read.schema(VERSION_SCHEMA).parquet(versions), root, ck,
    ).awaitTermination()
    assert (quarantine.valid_rows(spark, root).count(), quarantine.quarantine(spark, root).count()) == (300, 400)
    assert len(list((tmp_path / "root").rglob("*.parquet"))) < 100

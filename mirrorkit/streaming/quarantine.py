"""Validating the change feed as it streams in.

A row's verdict (see :mod:`mirrorkit.operators.feed_checks`) depends only
on the rows of its own commit ``(table_id, _commit_version)`` and on its
table's version rows. Change rows and version rows both wake the job. Each
micro-batch:

1. stashes its change rows under ``received/`` (partitioned by batch and by
   groups of tables; a replayed batch overwrites its own partitions);
2. finds the commits to judge again: those that got a change row or a
   version row, and those of the tables with new version rows that were
   held back for want of one;
3. re-judges only those commits and writes their rows with a reason, null for
   valid rows, under ``checked/``, and then the list of these commits under
   ``judged/``, both partitioned by batch. A commit's rows are those of the
   latest batch that judged it.

The valid rows and the quarantine are both read from ``checked/``, so
they always split exactly the rows received. The number of files follows the
batches and the amount of rows, not the number of commits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from mirrorkit.operators.feed_checks import validate_feed
from mirrorkit.schema import CHANGE_SCHEMA
from mirrorkit.session import stage

CHECKED_SCHEMA = T.StructType(CHANGE_SCHEMA.fields + [T.StructField("reason", T.StringType())])
BATCH = T.StructField("batch", T.LongType())
RECEIVED_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, BATCH, T.StructField("part", T.LongType())])
JUDGED_SCHEMA = T.StructType(
    [T.StructField("table_id", T.LongType()), T.StructField("_commit_version", T.LongType()), T.StructField("waiting", T.BooleanType()), BATCH]
)
#: Groups of tables whose received rows are stored apart.
PARTS = 16
#: Reasons that a later version row can settle.
WAITING = ["unknown_table", "unpublished", "no_feed"]
COMMIT = ["table_id", "_commit_version"]


def _part(table_id: str) -> Column:
    return F.pmod(F.col(table_id), F.lit(PARTS)).cast("long")


def _read(spark, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def last_judged(judged: DataFrame) -> DataFrame:
    """Per commit the latest batch that judged it, and whether it waits for a version row."""
    return judged.groupBy(*COMMIT).agg(F.max("batch").alias("batch"), F.max_by("waiting", "batch").alias("waiting"))


def stream_feed_quarantine(
    changes: DataFrame,
    versions: DataFrame,
    read_versions: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate streamed change rows into ``<root>/checked``.

    ``changes`` and ``versions`` are streams of the feed and of the version
    log; ``read_versions`` reads the log as a whole.
    """
    received, checked, judged = (f"{root}/{name}" for name in ("received", "checked", "judged"))
    published = versions.select("table_id", F.col("version").alias("_commit_version"), F.lit(True).alias("published"))
    arriving = changes.withColumn("published", F.lit(False)).unionByName(published, allowMissingColumns=True)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new_rows = batch.where(~F.col("published")).drop("published").withColumn("part", _part("table_id"))
        new_rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{received}/batch={epoch}")
        waiting = last_judged(_read(spark, judged, JUDGED_SCHEMA).where(F.col("batch") < epoch)).where("waiting")
        woken = waiting.join(batch.where("published").select("table_id").distinct(), "table_id", "left_semi")
        commits = stage(batch.select(*COMMIT).union(woken.select(*COMMIT)).distinct(), "commits-to-judge")
        parts = [row["part"] for row in commits.select(_part("table_id").alias("part")).distinct().collect()]
        rows = _read(spark, received, RECEIVED_SCHEMA).where(F.col("part").isin(parts)).drop("batch", "part")
        rows = validate_feed(rows.join(commits, COMMIT, "left_semi"), read_versions())
        rows.write.mode("overwrite").parquet(f"{checked}/batch={epoch}")
        written = spark.read.schema(CHECKED_SCHEMA).parquet(f"{checked}/batch={epoch}")
        waits = F.coalesce(F.bool_or(F.col("reason").isin(WAITING)), F.lit(False))
        written.groupBy(*COMMIT).agg(waits.alias("waiting")).write.mode("overwrite").parquet(f"{judged}/batch={epoch}")

    writer = arriving.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def checked_rows(spark, root: str) -> DataFrame:
    """Every received row with its latest verdict."""
    latest = last_judged(_read(spark, f"{root}/judged", JUDGED_SCHEMA)).drop("waiting")
    rows = _read(spark, f"{root}/checked", T.StructType([*CHECKED_SCHEMA.fields, BATCH]))
    return rows.join(latest, [*COMMIT, "batch"], "left_semi").select(*CHECKED_SCHEMA.fieldNames())


def quarantine(spark, root: str) -> DataFrame:
    """Quarantined rows with their reasons."""
    c = checked_rows(spark, root)
    return c.where(F.col("reason").isNotNull()).select(*CHANGE_SCHEMA.fieldNames(), "reason")


def valid_rows(spark, root: str) -> DataFrame:
    """Rows that passed every check, ready for merging."""
    return checked_rows(spark, root).where(F.col("reason").isNull()).drop("reason")

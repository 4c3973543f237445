"""The recipient's run ledger.

Each sync run appends a ``STARTED`` event (``event_seq`` 1) and later an
outcome event (``SUCCESS`` or ``FAILED``, ``event_seq`` 2). Events are
append-only, may be repeated and arrive in any order; a run's state is the
values of its highest ``event_seq`` event. Folding is an aggregate on
``sync_id`` with a map-side partial step, so a run with many repeated
events never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.schema import LEDGER_COLUMNS

RUN_LEDGER_SQL = """
WITH d AS (SELECT DISTINCT * FROM sync_events),
r AS (SELECT *, row_number() OVER (PARTITION BY sync_id ORDER BY event_seq DESC) AS rn FROM d)
SELECT sync_id, share, source_table,
       CASE WHEN source_last_sync_version = -1 THEN NULL ELSE source_last_sync_version END AS source_last_sync_version,
       target_table, started_by, started_time, completion_time, status, sync_type,
       num_affected_rows, num_updated_rows, num_deleted_rows, num_inserted_rows,
       message, table_id, target_path, reason
FROM r WHERE rn = 1
"""

_LEDGER_VIEW = "WITH ledger AS (" + RUN_LEDGER_SQL + ")\n"

LAST_CHECKPOINT_SQL = _LEDGER_VIEW + """,
s AS (SELECT *, row_number() OVER (PARTITION BY share, source_table, target_table
                                   ORDER BY completion_time DESC, sync_id DESC) AS rk
      FROM ledger WHERE status = 'SUCCESS')
SELECT share, source_table, target_table, sync_id, sync_type, table_id, completion_time, target_path,
       CASE WHEN sync_type = 'linked' THEN NULL ELSE source_last_sync_version END AS checkpoint_version
FROM s WHERE rk = 1
"""

REPLACED_REPLICA_FOLDERS_SQL = f"""
WITH ckpt AS ({LAST_CHECKPOINT_SQL}), runs AS ({RUN_LEDGER_SQL})
SELECT target_path, arg_max(target_table, (completion_time, sync_id)) AS target_table,
       arg_max(sync_id, (completion_time, sync_id)) AS sync_id, max(completion_time) AS completion_time
FROM runs
WHERE status = 'SUCCESS' AND sync_type IN ('full', 'incremental') AND target_path IS NOT NULL
  AND target_path NOT IN (SELECT target_path FROM ckpt WHERE target_path IS NOT NULL)
  AND target_path NOT IN (SELECT location FROM target_catalog)
GROUP BY target_path
"""

_DURATION = (
    "CAST(epoch(date_trunc('second', completion_time)) - epoch(date_trunc('second', started_time)) AS BIGINT)"
)
_WINDOW = (
    "started_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND started_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)

RUN_SUMMARY_SQL = _LEDGER_VIEW + f"""
SELECT sync_id, status, source_table, target_table, num_affected_rows,
       {_DURATION} AS duration_seconds, message
FROM ledger WHERE {_WINDOW}
ORDER BY duration_seconds DESC NULLS LAST, sync_id
"""

RUN_DETAILS_SQL = _LEDGER_VIEW + f"""
SELECT * FROM ledger WHERE {_WINDOW}
ORDER BY completion_time DESC NULLS LAST, sync_id
"""

UNFINISHED_RUNS_SQL = _LEDGER_VIEW + """
SELECT a.sync_id, a.share, a.source_table, a.target_table, a.started_by, a.started_time, a.sync_type,
       EXISTS (SELECT 1 FROM ledger b WHERE b.target_table = a.target_table
                 AND b.started_time > a.started_time) AS superseded
FROM ledger a WHERE a.status = 'STARTED'
"""

FAILED_RUNS_SQL = _LEDGER_VIEW + """
SELECT target_table, message, count(*) AS failures,
       min(completion_time) AS first_failed_at, max(completion_time) AS last_failed_at,
       arg_max(sync_id, (completion_time, sync_id)) AS last_sync_id
FROM ledger WHERE status = 'FAILED'
GROUP BY target_table, message
"""

RUNS_BY_USER_SQL = _LEDGER_VIEW + """
SELECT lower(trim(started_by)) AS "user", strftime(timezone('UTC', started_time), '%Y-%m') AS month,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'STARTED') AS unfinished
FROM ledger GROUP BY ALL
"""

LEDGER_CONSISTENCY_CHECK_SQL = _LEDGER_VIEW + """,
conflicts AS (
  SELECT DISTINCT sync_id FROM (SELECT DISTINCT * FROM sync_events)
  GROUP BY sync_id, event_seq HAVING count(*) > 1),
p AS (
  SELECT l.sync_id, l.target_table, l.status,
    list_filter([
      CASE WHEN l.status = 'SUCCESS' AND l.num_affected_rows IS NOT NULL AND l.num_updated_rows IS NOT NULL
                AND l.num_deleted_rows IS NOT NULL AND l.num_inserted_rows IS NOT NULL
                AND l.num_affected_rows <> l.num_updated_rows + l.num_deleted_rows + l.num_inserted_rows
           THEN 'counter_sum' END,
      CASE WHEN l.num_affected_rows < 0 OR l.num_updated_rows < 0 OR l.num_deleted_rows < 0
                OR l.num_inserted_rows < 0 THEN 'negative_counter' END,
      CASE WHEN l.completion_time < l.started_time THEN 'ends_before_start' END,
      CASE WHEN l.status = 'SUCCESS' AND l.sync_type IN ('full', 'incremental')
                AND l.source_last_sync_version IS NULL THEN 'success_without_version' END,
      CASE WHEN c.sync_id IS NOT NULL THEN 'conflicting_events' END], lambda x: x IS NOT NULL) AS problems
  FROM ledger l LEFT JOIN conflicts c USING (sync_id))
SELECT * FROM p WHERE len(problems) > 0
"""


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of a timestamp, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.to_timestamp_ntz(ts))


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds between two timestamps, each truncated to the second first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def run_ledger(events: DataFrame) -> DataFrame:
    """One row per run with the values of its highest ``event_seq`` event.

    Exact repeats collapse; a version of -1 (a failed run in older ledgers)
    is reported as null.
    """
    body = [c for c in LEDGER_COLUMNS if c != "sync_id"]
    folded = events.groupBy("sync_id").agg(
        F.max(F.struct("event_seq", *body)).alias("last")
    )
    cols = [F.col(f"last.{c}").alias(c) for c in body]
    out = folded.select("sync_id", *cols)
    return out.withColumn(
        "source_last_sync_version",
        F.when(F.col("source_last_sync_version") != -1, F.col("source_last_sync_version")),
    ).select(*LEDGER_COLUMNS)


def last_checkpoint(ledger: DataFrame) -> DataFrame:
    """Latest successful run of each (share, source, target); a link clears the version."""
    names = ["share", "source_table", "target_table"]
    best = (
        ledger.where(F.col("status") == "SUCCESS")
        .groupBy(*names)
        .agg(
            F.max(
                F.struct(
                    "completion_time",
                    "sync_id",
                    "sync_type",
                    "table_id",
                    "target_path",
                    "source_last_sync_version",
                )
            ).alias("b")
        )
    )
    return best.select(
        *names,
        F.col("b.sync_id").alias("sync_id"),
        F.col("b.sync_type").alias("sync_type"),
        F.col("b.table_id").alias("table_id"),
        F.col("b.completion_time").alias("completion_time"),
        F.col("b.target_path").alias("target_path"),
        F.when(F.col("b.sync_type") != "linked", F.col("b.source_last_sync_version")).alias(
            "checkpoint_version"
        ),
    )


def replaced_replica_folders(ledger: DataFrame, in_use: DataFrame) -> DataFrame:
    """Folders of successful copies that no replica needs any more, with the latest run that wrote each.

    A folder is needed while it is that of some target's latest successful
    run, or listed in ``in_use`` (``path``). A link has no folder, so a target
    that became a link needs none of its older ones.
    """
    needed = last_checkpoint(ledger).select(F.col("target_path").alias("path")).union(in_use.select("path")).distinct()
    copies = ledger.where((F.col("status") == "SUCCESS") & F.col("sync_type").isin("full", "incremental") & F.col("target_path").isNotNull())
    latest = F.max(F.struct("completion_time", "sync_id", "target_table")).alias("run")
    return (
        copies.groupBy("target_path")
        .agg(latest)
        .join(needed, F.col("target_path") == F.col("path"), "left_anti")
        .select("target_path", "run.target_table", "run.sync_id", "run.completion_time")
    )


def _started_between(ledger: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return ledger.where(
        (F.col("started_time") >= F.lit(start).cast("timestamp"))
        & (F.col("started_time") < F.lit(end).cast("timestamp"))
    )


def run_summary(ledger: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Runs started in ``[start, end)``, slowest first."""
    return (
        _started_between(ledger, start, end)
        .select(
            "sync_id",
            "status",
            "source_table",
            "target_table",
            "num_affected_rows",
            duration_seconds(F.col("started_time"), F.col("completion_time")).alias(
                "duration_seconds"
            ),
            "message",
        )
        .orderBy(F.desc_nulls_last("duration_seconds"), "sync_id")
    )


def run_details(ledger: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """All ledger columns of runs started in ``[start, end)``, newest first."""
    return _started_between(ledger, start, end).orderBy(
        F.desc_nulls_last("completion_time"), "sync_id"
    )


def runs_for_ids(ledger: DataFrame, run_ids: list[str] | DataFrame) -> DataFrame:
    """Ledger rows of the given run ids: a list, or a DataFrame with a ``sync_id`` column."""
    if isinstance(run_ids, DataFrame):
        return ledger.join(run_ids.select("sync_id").distinct(), "sync_id", "left_semi")
    return ledger.where(F.col("sync_id").isin(run_ids))


def summarise_runs(ledger: DataFrame, run_ids: list[str] | DataFrame, full_summary: bool = False) -> DataFrame:
    """What one sync call reports: its runs slowest first, or with every ledger column newest first."""
    runs = runs_for_ids(ledger, run_ids)
    if full_summary:
        return runs.orderBy(F.desc_nulls_last("completion_time"), "sync_id")
    return runs.select(
        "sync_id",
        "status",
        "source_table",
        "target_table",
        "num_affected_rows",
        duration_seconds(F.col("started_time"), F.col("completion_time")).alias("duration_seconds"),
        "message",
    ).orderBy(F.desc_nulls_last("duration_seconds"), "sync_id")


def unfinished_runs(ledger: DataFrame) -> DataFrame:
    """Runs still ``STARTED``, and whether a later run of the same target replaced them."""
    latest = ledger.groupBy("target_table").agg(F.max("started_time").alias("latest_start"))
    return (
        ledger.where(F.col("status") == "STARTED")
        .join(latest, "target_table", "left")
        .select(
            "sync_id",
            "share",
            "source_table",
            "target_table",
            "started_by",
            "started_time",
            "sync_type",
            F.coalesce(F.col("latest_start") > F.col("started_time"), F.lit(False)).alias(
                "superseded"
            ),
        )
    )


def failed_runs(ledger: DataFrame) -> DataFrame:
    """Failed runs grouped by target and exact error message."""
    return (
        ledger.where(F.col("status") == "FAILED")
        .groupBy("target_table", "message")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("completion_time").alias("first_failed_at"),
            F.max("completion_time").alias("last_failed_at"),
            F.max(F.struct("completion_time", "sync_id"))["sync_id"].alias("last_sync_id"),
        )
    )


def runs_by_user(ledger: DataFrame) -> DataFrame:
    """Runs per user (case and outer spaces ignored) and UTC month, by outcome."""
    return (
        ledger.select(
            F.lower(F.trim("started_by")).alias("user"),
            F.date_format(utc_wall_clock(F.col("started_time")), "yyyy-MM").alias("month"),
            "status",
        )
        .groupBy("user", "month")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("status") == "STARTED").alias("unfinished"),
        )
    )


def ledger_consistency_check(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Runs whose recorded outcome contradicts itself, with every problem found."""
    body = [c for c in events.columns]
    conflicts = (
        events.groupBy("sync_id", "event_seq")
        .agg(F.min(F.struct(*body)).alias("lo"), F.max(F.struct(*body)).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("sync_id")
        .distinct()
        .withColumn("conflict", F.lit(True))
    )
    counters = ["num_affected_rows", "num_updated_rows", "num_deleted_rows", "num_inserted_rows"]
    all_set = F.lit(True)
    for c in counters:
        all_set = all_set & F.col(c).isNotNull()
    negative = F.lit(False)
    for c in counters:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    success = F.col("status") == "SUCCESS"
    checks = [
        (
            success
            & all_set
            & (
                F.col("num_affected_rows")
                != F.col("num_updated_rows") + F.col("num_deleted_rows") + F.col("num_inserted_rows")
            ),
            "counter_sum",
        ),
        (negative, "negative_counter"),
        (F.coalesce(F.col("completion_time") < F.col("started_time"), F.lit(False)), "ends_before_start"),
        (
            success
            & F.col("sync_type").isin("full", "incremental")
            & F.col("source_last_sync_version").isNull(),
            "success_without_version",
        ),
        (F.coalesce(F.col("conflict"), F.lit(False)), "conflicting_events"),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )
    return (
        ledger.join(conflicts, "sync_id", "left")
        .select("sync_id", "target_table", "status", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def approx_run_duration_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and tail durations per mode; each value is an observed duration.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``runs / accuracy``) and merges sketches map-side.
    """
    d = ledger.where(F.col("completion_time").isNotNull()).select(
        "sync_type",
        duration_seconds(F.col("started_time"), F.col("completion_time")).alias("d"),
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (
        d.groupBy("sync_type")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
        .select(
            "sync_type",
            "runs",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )

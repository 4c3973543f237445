"""A recipient: local replicas of shared tables and the run ledger.

Layout under the recipient's root folder::

    <root>/ledger/                  append-only run events (Parquet)
    <root>/data/run_id=<run id>/    the rows of one replica, one folder per run

A sync of many tables is one Spark job per step, not one job per table:
all replicas of a sync are written by a single write partitioned by run
id, and all events of a step by a single append. A run becomes visible
only through its ``SUCCESS`` event, which records the new folder and the
source version together, so a crash before that event leaves an unused
folder and a ``STARTED`` run; the previous replica stays current. Replica
folders are never overwritten, so a rerun cannot damage what readers see.

Modes:

- ``linked``: no copy; reading the target evaluates the source's current
  contents, so it follows later publishes.
- ``full``: copy the current contents.
- ``incremental``: per table, copy in full, merge the versions the replica
  is behind, or skip, following :func:`mirrorkit.operators.refresh.refresh_report`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from mirrorkit.functions.names import qualified
from mirrorkit.operators import keys as K
from mirrorkit.operators import ledger as L
from mirrorkit.operators import refresh as R
from mirrorkit.operators.changes import keyed, last_changes
from mirrorkit.operators.merge import merge_marked, step_obstacles
from mirrorkit.operators.versions import distinct_versions
from mirrorkit.plans.links import link_query, smallest_parts
from mirrorkit.plans.replication import Source
from mirrorkit.schema import LEDGER_EVENT_SCHEMA, PAYLOAD, PAYLOAD_SCHEMA
from mirrorkit.session import new_work_dir, stage
from mirrorkit.sources.tables import Store

MODES = ("linked", "full", "incremental")

REPLICA_SCHEMA = T.StructType(
    [T.StructField("table_id", T.LongType())] + PAYLOAD_SCHEMA.fields + [T.StructField("run_id", T.StringType())]
)

#: Replicas written by :func:`~mirrorkit.operators.merge.merge_marked` keep its marks beside their rows.
MARKED_SCHEMA = T.StructType([T.StructField("change", T.StringType())] + REPLICA_SCHEMA.fields)

LINK_PREFIX = "link:"
VIEWS_AT_ONCE = 16


def _event_columns() -> list[str]:
    return [f.name for f in LEDGER_EVENT_SCHEMA.fields]


@dataclass
class Recipient:
    """The replicas and run ledger kept under one root folder."""

    spark: SparkSession
    root: str

    @property
    def ledger_path(self) -> str:
        return f"{self.root.rstrip('/')}/ledger"

    @property
    def data_path(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    # -- reading ------------------------------------------------------------------

    def _read(self, schema: T.StructType, path: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def events(self) -> DataFrame:
        return self._read(LEDGER_EVENT_SCHEMA, self.ledger_path)

    def ledger(self) -> DataFrame:
        return L.run_ledger(self.events())

    def checkpoints(self) -> DataFrame:
        return L.last_checkpoint(self.ledger())

    def replicas(self) -> DataFrame:
        return self._read(REPLICA_SCHEMA, self.data_path)

    def targets(self) -> DataFrame:
        """Targets that currently exist: those with a successful run."""
        return self.checkpoints().select("target_table").distinct()

    def replica_rows(self, run_ids: DataFrame) -> DataFrame:
        """Rows of the replicas written by the given runs (``run_id`` column).

        The ids (one per table of a sync) become a literal filter on the
        ``run_id`` partition column. Only folders of the same syncs are looked
        into, however many replicas the root has accumulated.
        """
        return self._replicas_of([r["run_id"] for r in run_ids.select("run_id").distinct().collect() if r["run_id"] is not None])

    def _replicas_of(self, ids: list[str]) -> DataFrame:
        syncs = ",".join(sorted({run_id.split("-")[0] for run_id in ids}))
        try:
            found = self.spark.read.schema(REPLICA_SCHEMA).option("basePath", self.data_path).parquet(f"{self.data_path}/run_id={{{syncs}}}*")
        except AnalysisException:  # all of them are empty
            found = self.spark.createDataFrame([], REPLICA_SCHEMA)
        return found.where(F.col("run_id").isin(ids))

    def rows_of_sync(self, sync: str) -> DataFrame:
        """Rows, with their marks, of all replicas whose run id starts with ``sync``."""
        try:
            return self.spark.read.schema(MARKED_SCHEMA).option("basePath", self.data_path).parquet(f"{self.data_path}/run_id={sync}*")
        except AnalysisException:  # all of them are empty
            return self.spark.createDataFrame([], MARKED_SCHEMA)

    def table(self, target: str) -> DataFrame:
        """The current contents of a local target, following its latest successful run."""
        latest = self.checkpoints().where(F.col("target_table") == target)
        row = latest.select("sync_type", "target_path", "table_id").first()
        if row is None:
            raise LookupError(f"no successful run for target {target!r}")
        if row["sync_type"] == "linked":
            return self.spark.sql(self._link_queries([row])[row["table_id"]])
        run_id = row["target_path"].rsplit("run_id=", 1)[1]
        return self._replicas_of([run_id]).drop("run_id")

    def tables(self, targets: list[str]) -> DataFrame:
        """The current contents of several local targets, with their ``target_table``.

        Links to one source are read together, in one plan, however many there are.
        """
        latest = self.checkpoints().where(F.col("target_table").isin(targets))
        rows = latest.select("target_table", "sync_type", "target_path", "table_id").collect()
        if missing := set(targets) - {row["target_table"] for row in rows}:
            raise LookupError(f"no successful run for targets {sorted(missing)}")
        names = "target_table string, table_id long, run_id string"
        pieces = []
        for folder in sorted({row["target_path"][len(LINK_PREFIX):] for row in rows if row["sync_type"] == "linked"}):
            linked = [(row["target_table"], row["table_id"], None) for row in rows if row["target_path"] == LINK_PREFIX + folder]
            source = Source(Store(self.spark, folder)).only([table_id for _, table_id, _ in linked])
            pieces.append(source.linked_contents().join(self.spark.createDataFrame(linked, names).drop("run_id"), "table_id"))
        copied = [(r["target_table"], r["table_id"], r["target_path"].rsplit("run_id=", 1)[1]) for r in rows if r["sync_type"] != "linked"]
        if copied:
            found = self._replicas_of([run_id for _, _, run_id in copied])
            pieces.append(found.join(self.spark.createDataFrame(copied, names).drop("table_id"), "run_id"))
        return reduce(DataFrame.unionByName, [piece.select("target_table", "table_id", *PAYLOAD) for piece in pieces])

    def register_views(self) -> list[str]:
        """Point one view per current target at its latest successful run; return the view names.

        Each target becomes ``CREATE OR REPLACE VIEW db.table``: over its
        replica folder if it is a copy, so each new run repoints it and
        readers never see a half-written copy; over the source's files if it
        is a link (see :mod:`mirrorkit.plans.links`), so it follows later
        publishes. Databases are created under the recipient's root.
        """
        current = self.checkpoints().where(F.col("target_table").isNotNull())
        rows = current.select("target_table", "sync_type", "target_path", "table_id").collect()
        links = self._link_queries([row for row in rows if row["sync_type"] == "linked"])
        for db in sorted({row["target_table"].partition(".")[0] for row in rows}):
            location = f"{self.root.rstrip('/')}/catalog/{db}.db"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")

        def point(row: Row) -> str:
            db, _, table = row["target_table"].partition(".")
            name = f"`{db}`.`{table}`"
            if row["sync_type"] == "linked":
                self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {links[row['table_id']]}")
            else:
                # Only the run's own folder, since looking into all of them for each view takes ever longer.
                columns = ", ".join(["table_id", *PAYLOAD])
                try:
                    self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{row['target_path']}`")
                except AnalysisException as error:
                    if error.getCondition() != "PATH_NOT_FOUND":
                        raise
                    # An empty replica has no folder.
                    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in REPLICA_SCHEMA.fields[:-1])
                    self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {nulls} WHERE false")
            return name

        # A view costs the driver some waiting and the cluster almost nothing.
        with ThreadPoolExecutor(VIEWS_AT_ONCE) as pool:
            return list(pool.map(point, rows))

    def _link_queries(self, links: list[Row]) -> dict[int, str]:
        """The query of each linked table, by table id, with the keys that its source names now."""
        queries = {}
        for folder in {row["target_path"][len(LINK_PREFIX):] for row in links}:
            tables = [row["table_id"] for row in links if row["target_path"] == LINK_PREFIX + folder]
            resolved = K.table_keys(Source(Store(self.spark, folder)).resolved_keys).where(F.col("table_id").isin(tables))
            keys = {row["table_id"]: row["key_columns"] for row in resolved.collect()}
            parts = smallest_parts(self.spark, folder)
            queries |= {table_id: link_query(folder, table_id, keys.get(table_id, []), parts) for table_id in tables}
        return queries

    # -- writing ------------------------------------------------------------------

    def append(self, events: DataFrame) -> None:
        events.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_EVENT_SCHEMA.fields]).write.mode(
            "append"
        ).parquet(self.ledger_path)

    def plan_runs(
        self,
        source: Source,
        mode: str,
        shares: list[str] | None = None,
        prefix: str = "",
        tables: list[str] | None = None,
        targets: dict[str, str] | None = None,
    ) -> DataFrame:
        """One run per shared table, with its target, run id and action.

        ``targets`` gives some tables (``schema.table``) a target of the caller's choice.

        Run ids are fixed here (a batch id and a digest of the table's
        names), so every later step refers to the same runs.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        # Names collide across all shares, also those that this run leaves out.
        mapping = K.target_name_mapping(source.contents, prefix, targets)
        if shares is not None:
            mapping = mapping.where(F.col("share").isin(shares))
        if tables is not None:
            mapping = mapping.where(qualified(F.col("schema"), F.col("table")).isin(tables))
        batch = uuid.uuid4().hex
        digest = F.substring(F.sha2(F.concat_ws("\u0001", "share", "schema", "table"), 256), 1, 16)
        runs = mapping.select(
            "share",
            "schema",
            "table",
            "table_id",
            "target_table",
            qualified(F.col("schema"), F.col("table")).alias("source_table"),
            F.concat(F.lit(batch + "-"), digest).alias("sync_id"),
            F.col("status").alias("name_status"),
        )
        if mode == "incremental":
            decisions = R.refresh_report(
                mapping,
                source.resolved_keys,
                self.checkpoints(),
                source.versions,
                self.targets(),
            ).select("share", "source_table", "action", "reason", "checkpoint_version", "source_version")
            runs = runs.join(decisions, ["share", "source_table"], "left")
        else:
            collided = F.col("name_status") == "collision"
            newest = distinct_versions(source.versions).groupBy("table_id").agg(
                F.max("version").alias("source_version")
            )
            runs = runs.join(newest, "table_id", "left").select(
                "*",
                F.when(collided, "reject").otherwise("link" if mode == "linked" else "full").alias("action"),
                F.when(collided, "name_collision").otherwise("requested" if mode == "full" else "linked").alias(
                    "reason"
                ),
                F.lit(None).cast("long").alias("checkpoint_version"),
            )
        # A shared table with a null schema or table name has no local name.
        unnamed = F.col("target_table").isNull()
        runs = runs.withColumns(
            {
                "action": F.when(unnamed, "reject").otherwise(F.col("action")),
                "reason": F.when(unnamed, "no_name").otherwise(F.col("reason")),
            }
        )
        prior = self.checkpoints().select(
            "share",
            "source_table",
            "target_table",
            F.col("target_path").alias("prior_path"),
        )
        runs = runs.join(prior, ["share", "source_table", "target_table"], "left")
        return stage(runs.withColumn("sync_type", F.lit(mode)), "runs")

    def write_merged(self, rows: DataFrame, sync: str, before: DataFrame) -> DataFrame:
        """Store marked rows (``run_id``, ``table_id``, payload, ``change``) of the runs of ``sync``; return their counters.

        ``before`` holds ``run_id, rows_before``, with a row for each run. What
        was deleted is what is neither updated nor left as it was.
        """
        # Rebalancing by run lets adaptive execution gather each replica into
        # few files and split a large replica over several tasks by size.
        rows.select("table_id", *PAYLOAD, "change", "run_id").hint("rebalance", "run_id").write.mode("append").partitionBy(
            "run_id"
        ).parquet(self.data_path)
        change = F.col("change")
        stored = self.rows_of_sync(sync).groupBy("run_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(change == "updated").alias("num_updated_rows"),
            F.count_if(change == "inserted").alias("num_inserted_rows"),
        )
        counted = before.join(stored, "run_id", "left").fillna(0, ["rows", "num_updated_rows", "num_inserted_rows"])
        return counted.withColumn("num_deleted_rows", F.col("rows_before") + F.col("num_inserted_rows") - F.col("rows"))

    def start(self, runs: DataFrame) -> None:
        """Append one ``STARTED`` event per run, at its ``started_time`` if it has one."""
        self.append(
            runs.select(
                "sync_id",
                F.lit(1).alias("event_seq"),
                "share",
                "source_table",
                F.lit(None).cast("long").alias("source_last_sync_version"),
                "target_table",
                F.current_user().alias("started_by"),
                F.col("started_time") if "started_time" in runs.columns else F.current_timestamp().alias("started_time"),
                F.lit(None).cast("timestamp").alias("completion_time"),
                F.lit("STARTED").alias("status"),
                "sync_type",
                *[F.lit(None).cast("long").alias(c) for c in _COUNTERS],
                F.lit(None).cast("string").alias("message"),
                "table_id",
                F.lit(None).cast("string").alias("target_path"),
                "reason",
            )
        )

    def write_data(
        self,
        source: Source,
        runs: DataFrame,
        contents: DataFrame | None = None,
        exclude_conflicts: bool = True,
        attempt: str = "",
    ) -> DataFrame:
        """Write every full copy and merge of ``runs`` in one job; return per-run outcomes.

        Full copies take ``contents`` (``table_id`` + payload), by default the
        source's best known contents. Only the tables of these runs are read,
        and nothing is when all are links or skips. Returns ``sync_id, rows,
        merged_ok, num_updated_rows, num_deleted_rows, num_inserted_rows`` for
        the runs that wrote data, ``held_version``, the version that the rows
        are of, ``error``, why a merge was refused, and ``data_id``, the run id
        its rows are stored under.
        Another ``attempt`` at the same runs stores them apart from what a
        failed one may have left.
        """
        data_id = F.concat("sync_id", F.lit(attempt))
        tables = {
            row["action"]: row["table_ids"]
            for row in runs.groupBy("action").agg(F.collect_set("table_id").alias("table_ids")).collect()
        }
        pieces = []
        metrics = None
        merged_tables = None
        held = runs.select("sync_id", F.col("source_version").alias("held_version"))
        if "full" in tables:
            copied = contents
            if copied is None:
                subset = source.only(tables["full"])
                copied = subset.best_known_contents()
                # An older snapshot may be all that can be read of a table.
                known = F.when(F.col("action") == "full", F.col("known_version")).otherwise(F.col("source_version"))
                held = runs.join(subset.best_known_versions, "table_id", "left").select("sync_id", known.alias("held_version"))
            pieces.append(copied.join(runs.where(F.col("action") == "full").select("sync_id", "table_id"), "table_id"))
        if "merge" in tables:
            merge_runs = runs.where(F.col("action") == "merge")
            prior_runs = merge_runs.select(
                "table_id", F.element_at(F.split("prior_path", "run_id="), -1).alias("run_id")
            )
            base = self.replica_rows(prior_runs).join(prior_runs, ["table_id", "run_id"], "left_semi").drop("run_id")
            plan = source.only(tables["merge"]).plan_for_ranges(
                base,
                merge_runs.select(
                    "table_id",
                    F.col("checkpoint_version").alias("after"),
                    F.col("source_version").alias("through"),
                    F.col("goal" if "goal" in runs.columns else "source_version").alias("newest"),
                ),
                exclude_conflicts,
            )
            merged_tables = plan.tables.select("table_id")
            merged = plan.replica().select("table_id", *PAYLOAD).join(merge_runs.select("sync_id", "table_id"), "table_id")
            pieces.append(merged)
            metrics = plan.metrics()
        if pieces:
            rows = reduce(DataFrame.unionByName, pieces)
            # Rebalancing by run lets adaptive execution gather each replica into
            # few files and split a large replica over several tasks by size.
            rows.select("table_id", *PAYLOAD, data_id.alias("run_id")).hint("rebalance", "run_id").write.mode(
                "append"
            ).partitionBy("run_id").parquet(self.data_path)
        written = (
            self.replica_rows(runs.select(data_id.alias("run_id")))
            .groupBy(F.col("run_id").alias("data_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        out = runs.where(F.col("action").isin("full", "merge")).select(
            "sync_id", "table_id", "action", data_id.alias("data_id")
        ).join(written, "data_id", "left").join(held, "sync_id", "left")
        if metrics is not None:
            out = out.join(metrics.drop("rows_before", "rows_after", "num_affected_rows"), "table_id", "left").join(
                merged_tables.withColumn("merged_ok", F.lit(True)), "table_id", "left"
            )
            cause = F.when(F.col("action") == "merge", F.concat(F.lit("feed cannot be merged exactly: "), F.col("obstacle")))
            out = out.join(plan.refused, "table_id", "left").withColumn("error", cause).drop("obstacle")
        else:
            out = out.select(
                "*",
                *[F.lit(None).cast("long").alias(c) for c in ("num_updated_rows", "num_deleted_rows", "num_inserted_rows")],
                F.lit(None).cast("boolean").alias("merged_ok"),
                F.lit(None).cast("string").alias("error"),
            )
        return stage(out.fillna(0, ["rows"]), "written")

    def write_isolated(self, source: Source, runs: DataFrame) -> DataFrame:
        """:meth:`write_data` for all runs in one job; if that job fails, one job per run.

        The common case costs one job for the whole sync. When it fails, each
        table is written on its own, reading only that table's rows, so a
        table whose data cannot be read or written fails alone (its
        ``error`` is logged) and the others succeed.
        """
        try:
            return self.write_data(source, runs)
        except Exception:
            pieces, errors = [], []
            writing = runs.where(F.col("action").isin("full", "merge")).select("sync_id", "table_id").collect()
            for row in writing:
                one = runs.where(F.col("sync_id") == row["sync_id"])
                try:
                    pieces.append(self.write_data(source.only([row["table_id"]]), one, attempt="-retry"))
                except Exception as exc:  # logged as this run's failure; the other runs go on
                    errors.append((row["sync_id"], str(exc) or type(exc).__name__))
            failed = self.spark.createDataFrame(
                [(sync_id, *[None] * 9, error) for sync_id, error in errors],
                "sync_id string, data_id string, table_id bigint, action string, rows bigint, held_version bigint, num_updated_rows bigint, "
                "num_deleted_rows bigint, num_inserted_rows bigint, merged_ok boolean, error string",
            )
            written = failed
            for piece in pieces:
                written = piece.unionByName(written, allowMissingColumns=True)
            return written

    def finish(self, source: Source, runs: DataFrame, written: DataFrame) -> None:
        """Append one outcome event per run: ``SUCCESS`` with counters, path and version, or ``FAILED``."""
        if "started_time" in runs.columns:
            started = runs.select("sync_id", "started_time", F.current_user().alias("started_by"))
            runs = runs.drop("started_time")
        else:
            started = (
                self.events()
                .where(F.col("event_seq") == 1)
                .join(runs.select("sync_id"), "sync_id", "left_semi")
                .groupBy("sync_id")
                .agg(F.min("started_time").alias("started_time"), F.min("started_by").alias("started_by"))
            )
        j = runs.join(written.drop("table_id", "action"), "sync_id", "left").join(started, "sync_id", "left")
        action = F.col("action")
        errored = F.col("error").isNotNull()
        merge_failed = (action == "merge") & ~F.coalesce(F.col("merged_ok"), F.lit(False)) & ~errored
        failed = (action == "reject") | merge_failed | errored
        rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
        path = (
            F.when(action == "link", F.lit(LINK_PREFIX + source.store.folder))
            .when(action.isin("full", "merge"), F.concat(F.lit(self.data_path + "/run_id="), F.col("data_id")))
            .when(action == "skip", F.col("prior_path"))
        )
        version = (
            F.when(action.isin("full", "merge"), F.col("held_version"))
            .when(action == "skip", F.col("checkpoint_version"))
        )
        counters = {
            "num_affected_rows": F.when(action == "full", rows)
            .when(action == "merge", F.col("num_updated_rows") + F.col("num_deleted_rows") + F.col("num_inserted_rows"))
            .when(action == "skip", F.lit(0)),
            "num_updated_rows": F.when(action == "merge", F.col("num_updated_rows")).when(action == "skip", F.lit(0)),
            "num_deleted_rows": F.when(action == "merge", F.col("num_deleted_rows")).when(action == "skip", F.lit(0)),
            "num_inserted_rows": F.when(action == "full", rows)
            .when(action == "merge", F.col("num_inserted_rows"))
            .when(action == "skip", F.lit(0)),
        }
        message = (
            F.when(errored, F.col("error"))
            .when(
                (action == "reject") & F.col("target_table").isNull(),
                F.lit("shared table has no schema or table name to map to a local target"),
            )
            .when(action == "reject", F.concat(F.lit("target name collides after cleaning: "), F.col("target_table")))
            .when(merge_failed, F.lit("the merge left no result"))
            .when(action == "link", F.lit("linked to the shared table"))
            .when(
                (action == "full") & ~F.col("held_version").eqNullSafe(F.col("source_version")),
                F.lit("the feed cannot be applied: copied the newest stored snapshot"),
            )
            .when(action == "full", F.concat(F.lit("copied in full ("), F.col("reason"), F.lit(")")))
            .when(action == "merge", F.lit("merged the versions after the checkpoint"))
            .when(action == "skip", F.lit("up to date"))
        )
        self.append(
            j.select(
                "sync_id",
                F.lit(2).alias("event_seq"),
                "share",
                "source_table",
                F.when(~failed, version).alias("source_last_sync_version"),
                "target_table",
                F.coalesce(F.col("started_by"), F.current_user()).alias("started_by"),
                F.coalesce(F.col("started_time"), F.current_timestamp()).alias("started_time"),
                F.current_timestamp().alias("completion_time"),
                F.when(failed, "FAILED").otherwise("SUCCESS").alias("status"),
                "sync_type",
                *[F.when(~failed, counters[c]).alias(c) for c in _COUNTERS],
                message.alias("message"),
                "table_id",
                F.when(~failed, path).alias("target_path"),
                "reason",
            )
        )

    def catch_up(self, source: Source, goals: DataFrame, batch_versions: int = 5) -> DataFrame:
        """Merge replicas forward at most ``batch_versions`` versions per batch until each reaches its goal.

        ``goals`` holds ``share, source_table, target_table, table_id, goal``;
        each target must already have a checkpoint. Every batch is one merge
        of all lagging tables and records one ``SUCCESS`` event per table, the
        checkpoint, before the next batch starts; a stopped catch-up resumes
        from the last recorded batch. A table whose batch fails stops there.
        Returns one row per table and batch with the batch's counters; batches
        are numbered from version 0 on, so a resumed catch-up goes on counting.

        The feed is read once and stored by batch, so that a batch reads only
        its own changes, however many batches there are.
        """
        names = ["share", "source_table", "target_table"]
        target = F.substring(F.sha2(F.concat_ws("\u0001", *names), 256), 1, 16)
        ck = self.checkpoints().select(*names, F.col("checkpoint_version").alias("held"), F.col("target_path").alias("prior_path"))
        behind = goals.select(*names, "table_id", "goal").join(ck, names).where(F.col("held") < F.col("goal"))
        run_id = F.element_at(F.split("prior_path", "run_id="), -1)
        behind = stage(behind.select("*", target.alias("target"), run_id.alias("run_id")), "behind")
        bounds = behind.agg(F.collect_set("table_id"), F.min("held"), F.max("goal")).first()
        if not bounds[0]:
            return self.spark.createDataFrame(
                [], "table_id bigint, batch int, from_version bigint, to_version bigint, num_updated_rows bigint, "
                "num_deleted_rows bigint, num_inserted_rows bigint, rows_after bigint"
            )
        source = source.only(bounds[0])

        def by_step(rows: DataFrame, version: str) -> DataFrame:
            """Rows of the versions to merge, with the ``target`` and the ``step`` that merges them."""
            step = F.ceil((F.col(version) - F.col("held")) / batch_versions).cast("int")
            within = (F.col(version) > F.col("held")) & (F.col(version) <= F.col("goal"))
            return rows.join(behind.select("table_id", "target", "held", "goal"), "table_id").where(within).withColumn("step", step)

        feed = source.feed.where((F.col("_commit_version") > bounds[1]) & (F.col("_commit_version") <= bounds[2]))
        net = last_changes(keyed(by_step(feed, "_commit_version"), source.keys), by=["target", "step"])
        path = new_work_dir(self.spark, "net-by-step")
        net.hint("rebalance", "step").write.partitionBy("step").parquet(path)
        net = self.spark.read.schema(net.schema).parquet(path)

        rows = self.replica_rows(behind.select("run_id")).join(behind.select("table_id", "run_id", "target"), ["table_id", "run_id"])
        last_step = F.ceil((F.col("goal") - F.col("held")) / batch_versions).cast("int")
        obstacles = step_obstacles(
            keyed(rows, source.keys), net, by_step(distinct_versions(source.versions), "version"),
            behind.select("table_id", "target", last_step.alias("last_step")), source.keys,
        )
        steps = behind.withColumn("step", F.explode(F.sequence(F.lit(1), last_step))).join(obstacles, "target", "left")
        after = F.col("held") + (F.col("step") - 1) * batch_versions
        steps = stage(
            steps.where("stop IS NULL OR step <= stop").select(
                *names,
                "table_id",
                "target",
                "step",
                F.lit("merge").alias("action"),
                F.lit("behind").alias("reason"),
                after.alias("checkpoint_version"),
                F.least(after + batch_versions, F.col("goal")).alias("source_version"),
                "prior_path",
                F.lit("incremental").alias("sync_type"),
                F.when(F.col("step") == F.col("stop"), F.concat(F.lit("feed cannot be merged exactly: "), "obstacle")).alias("error"),
            ),
            "steps",
        )
        first_rows = stage(rows.groupBy("target").agg(F.count(F.lit(1)).alias("first_rows")), "first-rows")
        syncs = []
        for step in range(1, steps.agg(F.max("step")).first()[0] + 1):
            sync = uuid.uuid4().hex
            now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
            runs = steps.where(F.col("step") == step).withColumns({"sync_id": F.concat(F.lit(sync + "-"), "target"), "started_time": now})
            self.start(runs.drop("step"))
            merging = runs.where("error IS NULL").select("target", F.col("sync_id").alias("run_id"))
            if syncs:
                rows = self.rows_of_sync(syncs[-1]).withColumn("target", F.substring_index("run_id", "-", -1))
                sizes = rows.groupBy("target").agg(F.count(F.lit(1)).alias("rows_before"))
            else:
                sizes = first_rows.withColumnRenamed("first_rows", "rows_before")
            rows = rows.join(merging.select("target"), "target", "left_semi")
            changes = net.where(F.col("step") == step).join(merging.select("target"), "target", "left_semi")
            merged = merge_marked(keyed(rows, source.keys), changes, ["target"])
            before = merging.join(sizes, "target", "left").select("run_id", F.coalesce("rows_before", F.lit(0)).alias("rows_before"))
            counted = self.write_merged(merged.withColumn("run_id", F.concat(F.lit(sync + "-"), "target")), sync, before)
            written = runs.select(
                "sync_id", "table_id", "action", F.col("sync_id").alias("data_id"), F.col("source_version").alias("held_version"), "error"
            ).join(counted.withColumn("merged_ok", F.lit(True)).withColumnRenamed("run_id", "sync_id"), "sync_id", "left")
            self.finish(source, runs.drop("error", "step"), written)
            syncs.append(sync)
        sync_of_step = F.element_at(F.array(*map(F.lit, syncs)), F.col("step"))
        so_far = Window.partitionBy("target").orderBy("step")
        grown = F.sum(F.col("num_inserted_rows") - F.col("num_deleted_rows")).over(so_far)
        return (
            self.ledger()
            .select("sync_id", "status", "num_updated_rows", "num_deleted_rows", "num_inserted_rows")
            .join(steps.withColumn("sync_id", F.concat(sync_of_step, F.lit("-"), "target")), "sync_id")
            .join(first_rows, "target", "left")
            .select(
                "table_id",
                (F.floor(F.col("checkpoint_version") / batch_versions) + 1).cast("int").alias("batch"),
                F.col("checkpoint_version").alias("from_version"),
                F.col("source_version").alias("to_version"),
                "num_updated_rows",
                "num_deleted_rows",
                "num_inserted_rows",
                F.when(F.col("status") == "SUCCESS", F.coalesce("first_rows", F.lit(0)) + grown).otherwise(0).alias("rows_after"),
            )
        )

    def sync(
        self,
        source: Source,
        mode: str,
        shares: list[str] | None = None,
        prefix: str = "",
        tables: list[str] | None = None,
        keys: dict[str, str] | None = None,
        targets: dict[str, str] | None = None,
    ) -> DataFrame:
        """Sync every table of the given shares (all shares when ``None``); return the runs' ledger rows.

        ``tables`` (``schema.table``) limits the sync to some tables. ``keys``
        gives key lists by table, which take precedence over the provider's,
        and ``targets`` local names (``db.table``) in place of the usual ones.

        A table that cannot be synced (a colliding name, a feed that cannot
        be merged) is logged ``FAILED`` and the others proceed.
        """
        source = source.with_keys(keys) if keys else source
        runs = self.plan_runs(source, mode, shares, prefix, tables, targets)
        self.start(runs)
        written = self.write_isolated(source, runs)
        self.finish(source, runs, written)
        return self.ledger().join(runs.select("sync_id"), "sync_id", "left_semi")


_COUNTERS = ["num_affected_rows", "num_updated_rows", "num_deleted_rows", "num_inserted_rows"]


def run_outcomes(ledger_rows: DataFrame) -> DataFrame:
    """The per-run columns a sync reports: names, status, mode, version and counters."""
    return ledger_rows.select(
        "share",
        "source_table",
        "target_table",
        "table_id",
        "status",
        "sync_type",
        "source_last_sync_version",
        *_COUNTERS,
    )

"""Refresh decisions and replica health, for all shared tables at once.

These combine the discovery listing, the key lists, the version log, the
run ledger and the recipient's catalog. All inputs are small control
tables (one row per table, version or run); joins are on names and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.names import qualified
from mirrorkit.operators.keys import KEY_SPEC_RESOLUTION_SQL, TARGET_NAME_MAPPING_SQL
from mirrorkit.operators.ledger import LAST_CHECKPOINT_SQL, RUN_LEDGER_SQL
from mirrorkit.operators.membership import SHARE_CONTENTS_SQL
from mirrorkit.operators.versions import distinct_versions

REFRESH_REPORT_SQL = f"""
WITH mapping AS ({TARGET_NAME_MAPPING_SQL}),
resolved AS ({KEY_SPEC_RESOLUTION_SQL}),
ckpt AS ({LAST_CHECKPOINT_SQL}),
tv AS (SELECT DISTINCT * FROM table_versions),
newest AS (SELECT table_id, max(version) AS newest FROM tv GROUP BY table_id),
base AS (
  SELECT m.share, m.schema || '.' || m."table" AS source_table, m.table_id, m.target_table, m.status AS mstatus,
         c.checkpoint_version, c.table_id AS ckpt_table_id, n.newest AS source_version,
         len(r.key_columns) AS nkeys,
         EXISTS (SELECT 1 FROM target_catalog t WHERE t.target_table = m.target_table) AS has_target
  FROM mapping m
  LEFT JOIN ckpt c ON c.share = m.share AND c.source_table = m.schema || '.' || m."table"
                  AND c.target_table = m.target_table
  LEFT JOIN newest n ON n.table_id = m.table_id
  LEFT JOIN resolved r ON r.share = m.share AND r.schema = m.schema AND r."table" = m."table"),
d AS (
  SELECT b.*,
    (SELECT has_feed FROM tv WHERE tv.table_id = b.table_id AND tv.version = b.source_version) AS newest_feed,
    (SELECT schema_json FROM tv WHERE tv.table_id = b.table_id AND tv.version = b.checkpoint_version) AS ckpt_schema,
    (SELECT schema_json FROM tv WHERE tv.table_id = b.table_id AND tv.version = b.source_version) AS src_schema,
    (SELECT count(*) FROM tv WHERE tv.table_id = b.table_id AND tv.version > b.checkpoint_version
       AND tv.version <= b.source_version AND tv.has_feed) AS fed_in_range
  FROM base b)
SELECT share, source_table, table_id, target_table,
  CASE WHEN mstatus = 'collision' THEN 'reject'
       WHEN NOT has_target OR checkpoint_version IS NULL OR source_version IS NULL OR NOT newest_feed
         OR checkpoint_version > source_version
         OR (ckpt_table_id IS NOT NULL AND ckpt_table_id <> table_id) OR coalesce(nkeys, 0) = 0 THEN 'full'
       WHEN checkpoint_version = source_version THEN 'skip'
       WHEN ckpt_schema IS DISTINCT FROM src_schema THEN 'full'
       WHEN fed_in_range < source_version - checkpoint_version THEN 'full'
       ELSE 'merge' END AS action,
  CASE WHEN mstatus = 'collision' THEN 'name_collision'
       WHEN NOT has_target THEN 'no_target'
       WHEN checkpoint_version IS NULL THEN 'no_checkpoint'
       WHEN source_version IS NULL OR NOT newest_feed THEN 'no_feed'
       WHEN checkpoint_version > source_version
         OR (ckpt_table_id IS NOT NULL AND ckpt_table_id <> table_id) THEN 'source_recreated'
       WHEN coalesce(nkeys, 0) = 0 THEN 'no_keys'
       WHEN checkpoint_version = source_version THEN 'up_to_date'
       WHEN ckpt_schema IS DISTINCT FROM src_schema THEN 'schema_changed'
       WHEN fed_in_range < source_version - checkpoint_version THEN 'feed_gap'
       ELSE 'behind' END AS reason,
  checkpoint_version, source_version
FROM d
"""

SYNC_LAG_SQL = f"""
WITH ckpt AS ({LAST_CHECKPOINT_SQL}),
tv AS (SELECT DISTINCT * FROM table_versions),
newest AS (SELECT table_id, max(version) AS newest FROM tv GROUP BY table_id)
SELECT c.share, c.source_table, c.target_table, c.checkpoint_version, n.newest AS source_version,
       CASE WHEN n.newest >= c.checkpoint_version THEN n.newest - c.checkpoint_version END AS versions_behind,
       (SELECT arg_min(published_at, version) FROM tv
         WHERE tv.table_id = c.table_id AND tv.version > c.checkpoint_version) AS stale_since
FROM ckpt c LEFT JOIN newest n ON n.table_id = c.table_id
WHERE c.checkpoint_version IS NOT NULL
"""

SHARE_OVERVIEW_SQL = f"""
WITH contents AS ({SHARE_CONTENTS_SQL}),
mapping AS ({TARGET_NAME_MAPPING_SQL}),
resolved AS ({KEY_SPEC_RESOLUTION_SQL}),
tv AS (SELECT DISTINCT * FROM table_versions),
nf AS (SELECT table_id, arg_max(has_feed, version) AS feed, max(published_at) AS last_pub FROM tv GROUP BY table_id)
SELECT c.share, count(*) AS tables,
       count(*) FILTER (WHERE nf.feed) AS with_feed,
       count(*) FILTER (WHERE r.status = 'ok') AS with_keys,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM target_catalog t WHERE t.target_table = m.target_table)) AS replicated,
       max(nf.last_pub) AS latest_publish
FROM contents c
LEFT JOIN nf ON nf.table_id = c.table_id
LEFT JOIN resolved r ON r.share = c.share AND r.schema = c.schema AND r."table" = c."table"
LEFT JOIN mapping m ON m.share = c.share AND m.schema = c.schema AND m."table" = c."table"
GROUP BY c.share
"""

ORPHAN_TARGETS_SQL = f"""
WITH contents AS ({SHARE_CONTENTS_SQL}),
ledger AS ({RUN_LEDGER_SQL})
SELECT t.target_table, t.source_table, t.kind, t.created_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM contents c WHERE c.schema || '.' || c."table" = t.source_table)
            THEN 'source_unshared' ELSE 'no_successful_run' END AS reason
FROM target_catalog t
WHERE t.source_table IS NOT NULL
  AND (NOT EXISTS (SELECT 1 FROM contents c WHERE c.schema || '.' || c."table" = t.source_table)
       OR NOT EXISTS (SELECT 1 FROM ledger l WHERE l.status = 'SUCCESS' AND l.target_table = t.target_table))
"""


def _version_facts(versions: DataFrame) -> DataFrame:
    """Per table: newest version, whether it has a feed, and its schema."""
    v = distinct_versions(versions)
    return v.groupBy("table_id").agg(
        F.max("version").alias("source_version"),
        F.max_by("has_feed", "version").alias("newest_feed"),
        F.max_by("schema_json", "version").alias("src_schema"),
    )


def refresh_report(
    mapping: DataFrame,
    resolved: DataFrame,
    checkpoints: DataFrame,
    versions: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Full copy, merge or skip for every shared table in incremental mode, and why.

    The first matching rule wins: a colliding name is rejected; a missing
    target, missing checkpoint, missing feed, recreated source or missing
    keys force a full copy; equal versions skip; a schema change or a
    version without a feed in the range force a full copy; otherwise the
    replica merges the versions it is behind.
    """
    m = mapping.select(
        "share",
        "schema",
        "table",
        qualified(F.col("schema"), F.col("table")).alias("source_table"),
        "table_id",
        "target_table",
        F.col("status").alias("mstatus"),
    )
    ck = checkpoints.select(
        "share",
        "source_table",
        "target_table",
        "checkpoint_version",
        F.col("table_id").alias("ckpt_table_id"),
    )
    keys = resolved.select("share", "schema", "table", F.size("key_columns").alias("nkeys"))
    present = targets.select("target_table").distinct().withColumn("has_target", F.lit(True))
    v = distinct_versions(versions)
    ckpt_schema = v.select(
        "table_id", F.col("version").alias("checkpoint_version"), F.col("schema_json").alias("ckpt_schema")
    )
    base = (
        m.join(ck, ["share", "source_table", "target_table"], "left")
        .join(_version_facts(versions), "table_id", "left")
        .join(keys, ["share", "schema", "table"], "left")
        .join(present, "target_table", "left")
        .join(ckpt_schema, ["table_id", "checkpoint_version"], "left")
    )
    in_range = (
        base.select("share", "source_table", "table_id", "checkpoint_version", "source_version")
        .join(v.select("table_id", "version", "has_feed"), "table_id")
        .where(
            (F.col("version") > F.col("checkpoint_version"))
            & (F.col("version") <= F.col("source_version"))
            & F.col("has_feed")
        )
        .groupBy("share", "source_table")
        .agg(F.count(F.lit(1)).alias("fed_in_range"))
    )
    d = base.join(in_range, ["share", "source_table"], "left").fillna(0, ["fed_in_range"])
    ckv, srcv = F.col("checkpoint_version"), F.col("source_version")
    recreated = (ckv > srcv) | (F.col("ckpt_table_id").isNotNull() & (F.col("ckpt_table_id") != F.col("table_id")))
    rules = [
        (F.col("mstatus") == "collision", "reject", "name_collision"),
        (F.col("has_target").isNull(), "full", "no_target"),
        (ckv.isNull(), "full", "no_checkpoint"),
        (srcv.isNull() | ~F.coalesce(F.col("newest_feed"), F.lit(False)), "full", "no_feed"),
        (recreated, "full", "source_recreated"),
        (F.coalesce(F.col("nkeys"), F.lit(0)) == 0, "full", "no_keys"),
        (ckv == srcv, "skip", "up_to_date"),
        (~F.col("ckpt_schema").eqNullSafe(F.col("src_schema")), "full", "schema_changed"),
        (F.col("fed_in_range") < srcv - ckv, "full", "feed_gap"),
    ]
    action, reason = F.lit("merge"), F.lit("behind")
    for cond, a, r in reversed(rules):
        action = F.when(cond, a).otherwise(action)
        reason = F.when(cond, r).otherwise(reason)
    return d.select(
        "share",
        "source_table",
        "table_id",
        "target_table",
        action.alias("action"),
        reason.alias("reason"),
        "checkpoint_version",
        "source_version",
    )


def sync_lag(checkpoints: DataFrame, versions: DataFrame) -> DataFrame:
    """How many versions each replica trails its source, and since when."""
    v = distinct_versions(versions)
    newest = v.groupBy("table_id").agg(F.max("version").alias("source_version"))
    ck = checkpoints.where(F.col("checkpoint_version").isNotNull())
    after = (
        ck.select("share", "source_table", "target_table", "table_id", "checkpoint_version")
        .join(v.select("table_id", "version", "published_at"), "table_id")
        .where(F.col("version") > F.col("checkpoint_version"))
        .groupBy("share", "source_table", "target_table")
        .agg(F.min_by("published_at", "version").alias("stale_since"))
    )
    return (
        ck.join(newest, "table_id", "left")
        .join(after, ["share", "source_table", "target_table"], "left")
        .select(
            "share",
            "source_table",
            "target_table",
            "checkpoint_version",
            "source_version",
            F.when(
                F.col("source_version") >= F.col("checkpoint_version"),
                F.col("source_version") - F.col("checkpoint_version"),
            ).alias("versions_behind"),
            "stale_since",
        )
    )


def share_overview(
    contents: DataFrame, resolved: DataFrame, mapping: DataFrame, versions: DataFrame, targets: DataFrame
) -> DataFrame:
    """One status line per share: tables, feeds, keys, replicas and latest publish."""
    v = distinct_versions(versions)
    facts = v.groupBy("table_id").agg(
        F.max_by("has_feed", "version").alias("feed"), F.max("published_at").alias("last_pub")
    )
    ident = ["share", "schema", "table"]
    present = targets.select("target_table").distinct().withColumn("replica", F.lit(True))
    rows = (
        contents.join(facts, "table_id", "left")
        .join(resolved.select(*ident, "status"), ident, "left")
        .join(mapping.select(*ident, "target_table"), ident, "left")
        .join(present, "target_table", "left")
    )
    return rows.groupBy("share").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(F.coalesce(F.col("feed"), F.lit(False))).alias("with_feed"),
        F.count_if(F.col("status") == "ok").alias("with_keys"),
        F.count_if(F.coalesce(F.col("replica"), F.lit(False))).alias("replicated"),
        F.max("last_pub").alias("latest_publish"),
    )


def orphan_targets(targets: DataFrame, contents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Local replicas whose source is no longer shared, or that no successful run produced."""
    shared = contents.select(qualified(F.col("schema"), F.col("table")).alias("source_table")).distinct()
    shared = shared.withColumn("shared", F.lit(True))
    produced = (
        ledger.where(F.col("status") == "SUCCESS")
        .select("target_table")
        .distinct()
        .withColumn("produced", F.lit(True))
    )
    t = targets.where(F.col("source_table").isNotNull())
    j = t.join(shared, "source_table", "left").join(produced, "target_table", "left")
    reason = F.when(F.col("shared").isNull(), "source_unshared").when(
        F.col("produced").isNull(), "no_successful_run"
    )
    return j.select("target_table", "source_table", "kind", "created_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )

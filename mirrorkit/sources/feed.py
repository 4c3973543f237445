"""Reading shared snapshots and change feeds.

A change row belongs to a commit ``(table_id, _commit_version)``. A
commit is published once its version row exists; change rows above a
table's newest version row come from a publish that has not finished and
must be ignored. The version log is small next to the feed, and Spark
plans these lookups as broadcast or shuffle joins from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.rows import distinct_rows
from mirrorkit.operators.versions import distinct_versions, newest_versions, schema_fields
from mirrorkit.schema import PAYLOAD

CHANGE_FEED_SCAN_SQL = """
WITH n AS (SELECT table_id, max(version) AS newest FROM table_versions GROUP BY table_id)
SELECT c.* FROM change_rows c JOIN n USING (table_id)
WHERE c._commit_version > 2 AND c._commit_version <= least(12, n.newest)
"""

SNAPSHOT_SCAN_SQL = """
WITH v AS (
  SELECT DISTINCT table_id, version,
         [json_extract_string(f, '$.name') FOR f IN json_extract(schema_json, '$.fields[*]')] AS names
  FROM table_versions)
SELECT s.table_id, s.snapshot_version,
""" + ",\n".join(
    f"       CASE WHEN list_contains(v.names, '{c}') THEN s.{c} END AS {c}" for c in PAYLOAD
) + """
FROM snapshot_rows s JOIN v ON v.table_id = s.table_id AND v.version = s.snapshot_version
"""


def published_feed(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Change rows of published commits, each exact repeat once."""
    known = distinct_versions(versions).select(
        "table_id", F.col("version").alias("_commit_version")
    )
    return distinct_rows(changes.join(known, ["table_id", "_commit_version"], "left_semi"))


def feed_through_newest(changes: DataFrame, versions: DataFrame, dedupe: bool = True) -> DataFrame:
    """Change rows at or below each table's newest version.

    With ``dedupe`` each exact repeat counts once. Reductions that take a
    greatest or least row per key are unaffected by repeats and skip that
    extra shuffle.
    """
    newest = newest_versions(versions)
    within = changes.join(newest, "table_id").where(F.col("_commit_version") <= F.col("newest"))
    within = within.drop("newest")
    return distinct_rows(within) if dedupe else within


def change_feed_scan(changes: DataFrame, versions: DataFrame, after: int, through: int) -> DataFrame:
    """Change rows with ``after < _commit_version <= min(through, newest)``.

    The range filter is applied to the scan itself, so Parquet skips row
    groups (or partitions, in a store partitioned by version) outside it.
    """
    ranged = changes.where((F.col("_commit_version") > after) & (F.col("_commit_version") <= through))
    newest = newest_versions(versions)
    return (
        ranged.join(newest, "table_id")
        .where(F.col("_commit_version") <= F.col("newest"))
        .select(*changes.columns)
    )


def snapshot_scan(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored snapshot rows of published versions, shaped by that version's schema.

    Snapshots without a version row are not yet published and are skipped;
    a payload column missing from the published schema reads as null.
    """
    published = distinct_versions(versions).select(
        "table_id",
        F.col("version").alias("snapshot_version"),
        F.transform(schema_fields(F.col("schema_json")), lambda f: f["name"]).alias("_fields"),
    )
    joined = snapshots.join(published, ["table_id", "snapshot_version"])
    return joined.select(
        "table_id",
        "snapshot_version",
        *[F.when(F.array_contains("_fields", c), F.col(c)).alias(c) for c in PAYLOAD],
    )

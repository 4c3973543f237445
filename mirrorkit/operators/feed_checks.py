"""Validating a change feed before it is merged.

Every change row gets the first reason that applies, or none:

1. ``unknown_table``: the table has no version rows;
2. ``unpublished``: the version is above the table's newest version;
3. ``no_feed``: no version row for that version, or it has no feed;
4. ``repeat``: of ``n`` identical rows, ``n - 1`` are quarantined;
5. ``orphan_preimage``: a pre-image without a post-image of the same
   identity and version;
6. ``orphan_postimage``: the reverse.

Rows with no reason are valid. Valid plus quarantined rows are exactly the
input: nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.rows import comparable
from mirrorkit.operators.versions import distinct_versions
from mirrorkit.schema import POSTIMAGE, PREIMAGE
from mirrorkit.session import stage

REASONS = ["unknown_table", "unpublished", "no_feed", "repeat", "orphan_preimage", "orphan_postimage"]

_ALL = (
    "table_id, rec_id, line_no, holder, region, status, amount, qty, tags, attrs, detail, note, "
    "updated_at, _change_type, _commit_version, _commit_timestamp"
)

FEED_VALIDATION_SQL = f"""
WITH v AS (SELECT DISTINCT table_id, version, has_feed FROM table_versions),
n AS (SELECT table_id, max(version) AS newest FROM v GROUP BY table_id),
img AS (
  SELECT table_id, rec_id, line_no, _commit_version,
         bool_or(_change_type = 'update_preimage') AS has_pre,
         bool_or(_change_type = 'update_postimage') AS has_post
  FROM change_rows GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {_ALL}) AS copy_no FROM change_rows),
j AS (
  SELECT r.*,
    CASE WHEN n.newest IS NULL THEN 'unknown_table'
         WHEN r._commit_version > n.newest THEN 'unpublished'
         WHEN v.has_feed IS NULL OR NOT v.has_feed THEN 'no_feed'
         WHEN r.copy_no > 1 THEN 'repeat'
         WHEN r._change_type = 'update_preimage' AND NOT coalesce(i.has_post, false) THEN 'orphan_preimage'
         WHEN r._change_type = 'update_postimage' AND NOT coalesce(i.has_pre, false) THEN 'orphan_postimage'
    END AS reason
  FROM r LEFT JOIN n USING (table_id)
  LEFT JOIN v ON v.table_id = r.table_id AND v.version = r._commit_version
  LEFT JOIN img i ON i.table_id = r.table_id AND i.rec_id IS NOT DISTINCT FROM r.rec_id
                 AND i.line_no IS NOT DISTINCT FROM r.line_no AND i._commit_version = r._commit_version)
SELECT {_ALL}, reason FROM j WHERE reason IS NOT NULL
"""


def validate_feed(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """All change rows with a ``reason`` column (null for valid rows).

    Most rows have no copy and both images, so the rows themselves stay where
    they are read. Only hashes and identities are grouped, and what they find,
    hashes that occur again and updates that lack an image, is joined to the
    rows. Rows with such a hash are compared whole.
    """
    cols = list(changes.columns)
    v = distinct_versions(versions)
    newest = v.groupBy("table_id").agg(F.max("version").alias("_newest"))
    ver = v.select("table_id", F.col("version").alias("_commit_version"), F.col("has_feed").alias("_fed"))
    t = F.col("_change_type")

    hashed = changes.withColumn("_hash", F.xxhash64(comparable(changes, cols)))
    again = stage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"), "repeated")
    copies = (
        hashed.join(again, "_hash", "left_semi")
        .groupBy(comparable(changes, cols).alias("_row"))
        .agg(F.first(F.struct(*cols)).alias("_one"), F.count(F.lit(1)).alias("_copies"))
        .select("_one.*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    )
    rows = hashed.join(again, "_hash", "left_anti").drop("_hash").withColumn("_copy", F.lit(1).cast("long")).unionByName(copies)

    images = changes.where(t.isin(PREIMAGE, POSTIMAGE)).groupBy(
        F.col("table_id").alias("_i_table"),
        F.col("rec_id").alias("_i_rec"),
        F.col("line_no").alias("_i_line"),
        F.col("_commit_version").alias("_i_version"),
    )
    alone = stage(images.agg(F.min(t).alias("_alone"), F.max(t).alias("_last")).where("_alone = _last").drop("_last"), "alone")

    j = (
        rows.join(newest, "table_id", "left")
        .join(ver, ["table_id", "_commit_version"], "left")
        .join(
            alone,
            (F.col("table_id") == F.col("_i_table"))
            & F.col("rec_id").eqNullSafe(F.col("_i_rec"))
            & F.col("line_no").eqNullSafe(F.col("_i_line"))
            & (F.col("_commit_version") == F.col("_i_version"))
            & (t == F.col("_alone")),
            "left",
        )
    )
    reason = (
        F.when(F.col("_newest").isNull(), "unknown_table")
        .when(F.col("_commit_version") > F.col("_newest"), "unpublished")
        .when(~F.coalesce(F.col("_fed"), F.lit(False)), "no_feed")
        .when(F.col("_copy") > 1, "repeat")
        .when(F.col("_alone") == PREIMAGE, "orphan_preimage")
        .when(F.col("_alone") == POSTIMAGE, "orphan_postimage")
    )
    return j.select(*cols, reason.alias("reason"))


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull())


def valid(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")

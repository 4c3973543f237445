"""The version log: one row per published commit of each source table.

Version rows arrive unordered and sometimes repeated; a repeated
``(table_id, version)`` is an exact copy, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_VERSION_SQL = """
WITH v AS (SELECT DISTINCT * FROM table_versions)
SELECT table_id, max(version) AS latest_version,
       arg_max(has_feed, version) AS has_feed,
       arg_max(published_at, version) AS published_at,
       arg_max(operation, version) AS operation,
       count(DISTINCT version) AS versions
FROM v GROUP BY table_id
"""

FEED_GAPS_SQL = """
WITH v AS (SELECT DISTINCT * FROM table_versions),
fed AS (SELECT DISTINCT table_id FROM v WHERE has_feed)
SELECT g.table_id, g.version, g.operation, g.published_at,
       (SELECT min(n.version) FROM v n
         WHERE n.table_id = g.table_id AND n.version > g.version AND n.has_feed) AS next_feed_version
FROM v g JOIN fed USING (table_id)
WHERE g.version >= 1 AND NOT g.has_feed
"""

SCHEMA_DRIFT_SQL = """
WITH v AS (SELECT DISTINCT table_id, version, schema_json FROM table_versions),
o AS (
  SELECT table_id, version, schema_json,
         lag(version) OVER (PARTITION BY table_id ORDER BY version) AS previous_version,
         lag(schema_json) OVER (PARTITION BY table_id ORDER BY version) AS previous_json
  FROM v),
f AS (
  SELECT table_id, version, previous_version,
         [{'name': json_extract_string(f, '$.name'), 'type': CAST(json_extract(f, '$.type') AS VARCHAR)}
          FOR f IN json_extract(schema_json, '$.fields[*]')] AS cur,
         [{'name': json_extract_string(f, '$.name'), 'type': CAST(json_extract(f, '$.type') AS VARCHAR)}
          FOR f IN json_extract(previous_json, '$.fields[*]')] AS prev
  FROM o WHERE previous_version IS NOT NULL)
SELECT table_id, version, previous_version,
       list_sort(list_filter([x.name FOR x IN cur], lambda n: NOT list_contains([y.name FOR y IN prev], n))) AS added_columns,
       list_sort(list_filter([x.name FOR x IN prev], lambda n: NOT list_contains([y.name FOR y IN cur], n))) AS removed_columns,
       list_sort(list_distinct([x.name FOR x IN cur
          IF len(list_filter(prev, lambda y: y.name = x.name AND CAST(y.type AS VARCHAR) <> CAST(x.type AS VARCHAR))) > 0])) AS retyped_columns
FROM f
WHERE CAST(cur AS VARCHAR) <> CAST(prev AS VARCHAR)
"""

RECREATED_TABLES_SQL = """
WITH adds AS (SELECT * FROM share_members WHERE action = 'add'),
ids AS (
  SELECT share, catalog, db_name, table_name, table_id, min(seq) AS first_seq, max(seq) AS last_seq
  FROM adds GROUP BY ALL),
names AS (
  SELECT share, catalog, db_name, table_name,
         list(table_id ORDER BY first_seq) AS table_ids,
         arg_max(table_id, last_seq) AS latest_table_id
  FROM ids GROUP BY ALL HAVING count(*) > 1),
prev AS (
  SELECT n.share, n.catalog, n.db_name, n.table_name, arg_max(i.table_id, i.last_seq) AS previous_id
  FROM names n JOIN ids i USING (share, catalog, db_name, table_name)
  WHERE i.table_id <> n.latest_table_id GROUP BY ALL),
mv AS (SELECT table_id, max(version) AS v FROM table_versions GROUP BY table_id)
SELECT n.share, n.catalog, n.db_name, n.table_name, n.table_ids, n.latest_table_id,
       pm.v AS previous_latest_version, lm.v AS latest_version
FROM names n JOIN prev p USING (share, catalog, db_name, table_name)
LEFT JOIN mv pm ON pm.table_id = p.previous_id
LEFT JOIN mv lm ON lm.table_id = n.latest_table_id
"""

UNPUBLISHED_FEED_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT table_id, version FROM table_versions),
newest AS (SELECT table_id, max(version) AS newest FROM v GROUP BY table_id),
c AS (
  SELECT table_id, _commit_version, count(*) AS rows,
         min(_commit_timestamp) AS first_commit, max(_commit_timestamp) AS last_commit
  FROM change_rows GROUP BY table_id, _commit_version)
SELECT c.table_id, c._commit_version, c.rows, c.first_commit, c.last_commit,
       CASE WHEN n.newest IS NULL THEN 'unknown_table'
            WHEN c._commit_version > n.newest THEN 'above_newest'
            ELSE 'missing_version' END AS reason
FROM c LEFT JOIN newest n USING (table_id)
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.table_id = c.table_id AND v.version = c._commit_version)
"""


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per ``(table_id, version)``; repeated rows are copies."""
    return versions.dropDuplicates(["table_id", "version"])


def newest_versions(versions: DataFrame) -> DataFrame:
    """``table_id, newest``: the highest published version of each table."""
    return versions.groupBy("table_id").agg(F.max("version").alias("newest"))


def source_version(versions: DataFrame) -> DataFrame:
    """Latest version of each table, whether it has a feed, and how many versions exist."""
    v = distinct_versions(versions)
    return v.groupBy("table_id").agg(
        F.max("version").alias("latest_version"),
        F.max_by("has_feed", "version").alias("has_feed"),
        F.max_by("published_at", "version").alias("published_at"),
        F.max_by("operation", "version").alias("operation"),
        F.count(F.lit(1)).alias("versions"),
    )


def feed_gaps(versions: DataFrame) -> DataFrame:
    """Versions >= 1 without a feed in tables that have a feed elsewhere."""
    v = distinct_versions(versions)
    w = (
        Window.partitionBy("table_id")
        .orderBy(F.desc("version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_next = v.withColumns(
        {
            "next_feed_version": F.min(F.when(F.col("has_feed"), F.col("version"))).over(w),
            "table_has_feed": F.max(F.col("has_feed").cast("int")).over(
                Window.partitionBy("table_id")
            ),
        }
    )
    return with_next.where(
        (F.col("version") >= 1) & ~F.col("has_feed") & (F.col("table_has_feed") == 1)
    ).select("table_id", "version", "operation", "published_at", "next_feed_version")


_FIELDS = T.StructType(
    [
        T.StructField(
            "fields",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("type", T.StringType())]
                )
            ),
        )
    ]
)


def schema_fields(schema_json):
    """Top-level ``(name, type)`` list of a Spark JSON schema; nested types stay as JSON text."""
    return F.from_json(schema_json, _FIELDS)["fields"]


def schema_drift(versions: DataFrame) -> DataFrame:
    """Versions whose top-level fields differ from the next lower version's."""
    v = distinct_versions(versions).select("table_id", "version", "schema_json")
    w = Window.partitionBy("table_id").orderBy("version")
    paired = v.withColumns(
        {
            "previous_version": F.lag("version").over(w),
            "cur": schema_fields(F.col("schema_json")),
            "prev": schema_fields(F.lag("schema_json").over(w)),
        }
    ).where(F.col("previous_version").isNotNull())
    cur_names = F.transform("cur", lambda f: f["name"])
    prev_names = F.transform("prev", lambda f: f["name"])
    retyped = F.transform(
        F.filter(
            "cur",
            lambda f: F.exists(
                "prev", lambda g: (g["name"] == f["name"]) & ~g["type"].eqNullSafe(f["type"])
            ),
        ),
        lambda f: f["name"],
    )
    return paired.where(~F.col("cur").eqNullSafe(F.col("prev"))).select(
        "table_id",
        "version",
        "previous_version",
        F.sort_array(F.array_except(cur_names, prev_names)).alias("added_columns"),
        F.sort_array(F.array_except(prev_names, cur_names)).alias("removed_columns"),
        F.sort_array(F.array_distinct(retyped)).alias("retyped_columns"),
    )


def recreated_tables(members: DataFrame, versions: DataFrame) -> DataFrame:
    """Shared names whose adds carry more than one table id, with both ids' newest versions."""
    name = ["share", "catalog", "db_name", "table_name"]
    ids = (
        members.where(F.col("action") == "add")
        .groupBy(*name, "table_id")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    )
    per_name = (
        ids.groupBy(*name)
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.sort_array(F.collect_list(F.struct("first_seq", "table_id"))).alias("ordered"),
            F.max_by("table_id", "last_seq").alias("latest_table_id"),
        )
        .where(F.col("n_ids") > 1)
    )
    previous = (
        ids.join(per_name.select(*name, "latest_table_id"), name)
        .where(F.col("table_id") != F.col("latest_table_id"))
        .groupBy(*name)
        .agg(F.max_by("table_id", "last_seq").alias("previous_id"))
    )
    newest = newest_versions(versions)
    return (
        per_name.join(previous, name)
        .join(
            newest.select(F.col("table_id").alias("previous_id"), F.col("newest").alias("previous_latest_version")),
            "previous_id",
            "left",
        )
        .join(
            newest.select(F.col("table_id").alias("latest_table_id"), F.col("newest").alias("latest_version")),
            "latest_table_id",
            "left",
        )
        .select(
            *name,
            F.transform("ordered", lambda s: s["table_id"]).alias("table_ids"),
            "latest_table_id",
            "previous_latest_version",
            "latest_version",
        )
    )


def unpublished_feed_versions(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Feed versions with no version row, and why readers must ignore them."""
    per_version = changes.groupBy("table_id", "_commit_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_commit_timestamp").alias("first_commit"),
        F.max("_commit_timestamp").alias("last_commit"),
    )
    known = distinct_versions(versions).select("table_id", F.col("version").alias("_commit_version"))
    newest = newest_versions(versions)
    return (
        per_version.join(known, ["table_id", "_commit_version"], "left_anti")
        .join(newest, "table_id", "left")
        .select(
            "table_id",
            "_commit_version",
            "rows",
            "first_commit",
            "last_commit",
            F.when(F.col("newest").isNull(), "unknown_table")
            .when(F.col("_commit_version") > F.col("newest"), "above_newest")
            .otherwise("missing_version")
            .alias("reason"),
        )
    )

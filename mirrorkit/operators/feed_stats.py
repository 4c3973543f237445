"""Statistics over the published change feed.

All of these read the *published feed*: change rows whose commit has a
version row, each exact repeat once. A row's identity is ``(table_id,
rec_id, line_no)``, compared null-safely. Every statistic is an aggregate
with a map-side partial step, so a hot identity or table is reduced before
it is shuffled; top-k reports rank already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.functions.rows import comparable
from mirrorkit.operators.ledger import utc_date
from mirrorkit.operators.versions import distinct_versions
from mirrorkit.schema import DELETE, INSERT, PAYLOAD, POSTIMAGE, PREIMAGE, UPSERTS

IDENTITY = ["table_id", "rec_id", "line_no"]
COMPARED_COLUMNS = ["holder", "region", "status", "amount", "qty", "tags", "attrs", "detail", "note", "updated_at"]

_PUB = """pub AS (
  SELECT DISTINCT c.* FROM change_rows c
  WHERE EXISTS (SELECT 1 FROM table_versions v WHERE v.table_id = c.table_id AND v.version = c._commit_version))"""

CHANGE_COUNTS_BY_VERSION_SQL = f"""
WITH {_PUB},
v AS (SELECT DISTINCT table_id, version, published_at FROM table_versions)
SELECT p.table_id, p._commit_version,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(*) FILTER (WHERE _change_type = 'update_preimage') AS preimages,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS postimages,
       count(*) AS rows, any_value(v.published_at) AS commit_time
FROM pub p JOIN v ON v.table_id = p.table_id AND v.version = p._commit_version
GROUP BY p.table_id, p._commit_version
"""

TABLE_CHANGE_TOTALS_SQL = f"""
WITH {_PUB}
SELECT table_id, count(DISTINCT _commit_version) AS versions,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates,
       min(_commit_timestamp) AS first_commit, max(_commit_timestamp) AS last_commit
FROM pub GROUP BY table_id
"""

NULL_KEY_CHANGES_SQL = f"""
WITH {_PUB}
SELECT table_id, _commit_version, _change_type, count(*) AS rows
FROM pub WHERE rec_id IS NULL GROUP BY ALL
"""

BUSIEST_TABLES_SQL = f"""
WITH {_PUB},
t AS (
  SELECT table_id, count(*) AS changes, count(DISTINCT _commit_version) AS versions FROM pub
  WHERE _change_type <> 'update_preimage'
    AND _commit_timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND _commit_timestamp < TIMESTAMPTZ '2026-06-29 00:00:00+00'
  GROUP BY table_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY changes DESC, table_id) AS INTEGER) AS rank, * FROM t)
SELECT rank, table_id, changes, versions FROM r WHERE rank <= 20
"""

HOTTEST_KEYS_SQL = f"""
WITH {_PUB},
c AS (SELECT table_id, rec_id, line_no, count(*) AS changes FROM pub
      WHERE _change_type <> 'update_preimage' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY table_id
        ORDER BY changes DESC, rec_id ASC NULLS FIRST, line_no ASC NULLS FIRST) AS INTEGER) AS rank FROM c)
SELECT table_id, rank, rec_id, line_no, changes FROM r WHERE rank <= 10
"""

KEY_CHANGE_HISTORY_SQL = f"""
WITH {_PUB},
f AS (SELECT *, CASE WHEN _change_type = 'delete' THEN 0 ELSE 1 END AS r FROM pub
      WHERE _change_type <> 'update_preimage'),
a AS (SELECT table_id, rec_id, line_no, min(_commit_version) AS first_version,
             max(_commit_version) AS last_version,
             count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
             count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
             count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates
      FROM f GROUP BY ALL),
t AS (SELECT a.table_id, a.rec_id, a.line_no, max(f.r) AS top_r,
             count(DISTINCT ({', '.join('f.' + c for c in PAYLOAD)}, f._change_type, f._commit_timestamp))
               FILTER (WHERE f.r = 1) AS ups,
             any_value(f._change_type) FILTER (WHERE f.r = 1) AS up_type
      FROM a JOIN f ON f.table_id = a.table_id AND f.rec_id IS NOT DISTINCT FROM a.rec_id
                   AND f.line_no IS NOT DISTINCT FROM a.line_no AND f._commit_version = a.last_version
      GROUP BY ALL)
SELECT a.*, CASE WHEN t.top_r = 0 THEN 'delete' WHEN t.ups > 1 THEN 'conflict' ELSE t.up_type END AS last_change
FROM a JOIN t ON t.table_id = a.table_id AND t.rec_id IS NOT DISTINCT FROM a.rec_id
             AND t.line_no IS NOT DISTINCT FROM a.line_no
"""

APPROX_HOT_KEYS_SQL = f"""
WITH {_PUB},
f AS (SELECT * FROM pub WHERE _change_type <> 'update_preimage'),
c AS (SELECT table_id, rec_id, line_no, count(*) AS approx_rows FROM f GROUP BY ALL)
SELECT * FROM c WHERE approx_rows > (SELECT count(*) FROM f) * 0.001
"""

APPROX_DISTINCT_CHANGED_KEYS_SQL = f"""
WITH {_PUB}
SELECT table_id, CAST(timezone('UTC', _commit_timestamp) AS DATE) AS day,
       count(DISTINCT (rec_id, line_no)) AS keys
FROM pub GROUP BY ALL
"""

_PAIRS = f""",
pp AS (
  SELECT table_id, rec_id, line_no, _commit_version,
         count(*) FILTER (WHERE _change_type = 'update_preimage') AS n_pre,
         count(*) FILTER (WHERE _change_type = 'update_postimage') AS n_post,
         {', '.join(f"any_value({c}) FILTER (WHERE _change_type = 'update_preimage') AS pre_{c}" for c in PAYLOAD)},
         {', '.join(f"any_value({c}) FILTER (WHERE _change_type = 'update_postimage') AS post_{c}" for c in PAYLOAD)},
         min(_commit_timestamp) AS ts
  FROM pub WHERE _change_type IN ('update_preimage', 'update_postimage') GROUP BY ALL),
pairs AS (SELECT * FROM pp WHERE n_pre = 1 AND n_post = 1)"""

COLUMN_CHANGE_FREQUENCY_SQL = (
    f"WITH {_PUB}"
    + _PAIRS
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT table_id, '{c}' AS \"column\", count(*) AS pairs, "
        f"count(*) FILTER (WHERE pre_{c} IS DISTINCT FROM post_{c}) AS changed FROM pairs GROUP BY table_id"
        for c in COMPARED_COLUMNS
    )
)

AMOUNT_CHANGES_BY_DAY_SQL = (
    f"WITH {_PUB}"
    + _PAIRS
    + """
SELECT table_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS pairs,
       count(*) FILTER (WHERE pre_amount IS DISTINCT FROM post_amount) AS changed_pairs,
       CAST(coalesce(sum(post_amount - pre_amount) FILTER (WHERE pre_amount IS NOT NULL AND post_amount IS NOT NULL), 0)
            AS DECIMAL(28, 2)) AS net_delta
FROM pairs GROUP BY ALL
"""
)


def change_counts_by_version(pub: DataFrame, versions: DataFrame) -> DataFrame:
    """Change rows of each published version by kind, with the version's publish time."""
    t = F.col("_change_type")
    counts = pub.groupBy("table_id", "_commit_version").agg(
        F.count_if(t == INSERT).alias("inserts"),
        F.count_if(t == DELETE).alias("deletes"),
        F.count_if(t == PREIMAGE).alias("preimages"),
        F.count_if(t == POSTIMAGE).alias("postimages"),
        F.count(F.lit(1)).alias("rows"),
    )
    v = distinct_versions(versions).select(
        "table_id", F.col("version").alias("_commit_version"), F.col("published_at").alias("commit_time")
    )
    return counts.join(v, ["table_id", "_commit_version"])


def table_change_totals(pub: DataFrame) -> DataFrame:
    """Per table: distinct versions, inserts, deletes, updates and first and last commit."""
    t = F.col("_change_type")
    return pub.groupBy("table_id").agg(
        F.count_distinct("_commit_version").alias("versions"),
        F.count_if(t == INSERT).alias("inserts"),
        F.count_if(t == DELETE).alias("deletes"),
        F.count_if(t == POSTIMAGE).alias("updates"),
        F.min("_commit_timestamp").alias("first_commit"),
        F.max("_commit_timestamp").alias("last_commit"),
    )


def null_key_changes(pub: DataFrame) -> DataFrame:
    """Change rows with a null ``rec_id``, per version and kind."""
    return (
        pub.where(F.col("rec_id").isNull())
        .groupBy("table_id", "_commit_version", "_change_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def busiest_tables(pub: DataFrame, start: dt.datetime, end: dt.datetime, top: int = 20) -> DataFrame:
    """The ``top`` tables with most changes (pre-images aside) committed in ``[start, end)``."""
    window = pub.where(
        (F.col("_change_type") != PREIMAGE)
        & (F.col("_commit_timestamp") >= F.lit(start).cast("timestamp"))
        & (F.col("_commit_timestamp") < F.lit(end).cast("timestamp"))
    )
    per_table = window.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("_commit_version").alias("versions")
    )
    leaders = per_table.orderBy(F.desc("changes"), "table_id").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("changes"), "table_id"))
    return leaders.select(rank.alias("rank"), "table_id", "changes", "versions")


def hottest_keys(pub: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most changed identities of each table.

    Ranking keeps only the first ``top`` rows per table; Spark applies that
    limit within each task before the shuffle, so a table with millions of
    keys sends at most ``top`` rows per task.
    """
    counts = (
        pub.where(F.col("_change_type") != PREIMAGE)
        .groupBy(*IDENTITY)
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    w = Window.partitionBy("table_id").orderBy(
        F.desc("changes"), F.asc_nulls_first("rec_id"), F.asc_nulls_first("line_no")
    )
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("table_id", "rank", "rec_id", "line_no", "changes")


def key_change_history(pub: DataFrame) -> DataFrame:
    """Each identity's life in the feed: span, counts by kind and its final change."""
    f = pub.where(F.col("_change_type") != PREIMAGE)
    t = F.col("_change_type")
    v = F.col("_commit_version")
    rank = F.when(t == DELETE, 0).otherwise(1)
    row = comparable(f, [*PAYLOAD, "_change_type", "_commit_timestamp"])
    agg = f.groupBy(*IDENTITY).agg(
        F.min(v).alias("first_version"),
        F.max(v).alias("last_version"),
        F.count_if(t == INSERT).alias("inserts"),
        F.count_if(t == DELETE).alias("deletes"),
        F.count_if(t == POSTIMAGE).alias("updates"),
        F.max(F.struct(v.alias("v"), rank.alias("r"), row.alias("row"))).alias("hi"),
        F.min(F.struct((-v).alias("v"), (-rank).alias("r"), row.alias("row"))).alias("lo"),
    )
    top = F.col("hi.row._change_type")
    conflict = top.isin(*UPSERTS) & ~F.col("hi.row").eqNullSafe(F.col("lo.row"))
    return agg.select(
        *IDENTITY,
        "first_version",
        "last_version",
        "inserts",
        "deletes",
        "updates",
        F.when(conflict, "conflict").otherwise(top).alias("last_change"),
    )


def update_pairs(pub: DataFrame) -> DataFrame:
    """Update pairs: exactly one pre-image and one post-image of an identity in a version.

    Columns: identity, ``_commit_version``, ``ts`` and orderable ``pre`` and
    ``post`` payload structs.
    """
    t = F.col("_change_type")
    images = pub.where(t.isin(PREIMAGE, POSTIMAGE))
    row = comparable(images, PAYLOAD)
    grouped = images.groupBy(*IDENTITY, "_commit_version").agg(
        F.count_if(t == PREIMAGE).alias("n_pre"),
        F.count_if(t == POSTIMAGE).alias("n_post"),
        F.max(F.when(t == PREIMAGE, row)).alias("pre"),
        F.max(F.when(t == POSTIMAGE, row)).alias("post"),
        F.min("_commit_timestamp").alias("ts"),
    )
    return grouped.where((F.col("n_pre") == 1) & (F.col("n_post") == 1)).drop("n_pre", "n_post")


def _differs(c: str) -> Column:
    return ~F.col(f"pre.{c}").eqNullSafe(F.col(f"post.{c}"))


def column_change_frequency(pub: DataFrame) -> DataFrame:
    """How often each payload column actually changes in updates, per table."""
    pairs = update_pairs(pub)
    per_table = pairs.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.count_if(_differs(c)).alias(f"changed_{c}") for c in COMPARED_COLUMNS],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"changed_{c}").alias("changed")) for c in COMPARED_COLUMNS]
    )
    return per_table.select("table_id", "pairs", F.explode(entries).alias("e")).select(
        "table_id", F.col("e.column").alias("column"), "pairs", F.col("e.changed").alias("changed")
    )


def amount_changes_by_day(pub: DataFrame) -> DataFrame:
    """How much updates moved ``amount``, per table and UTC day."""
    pairs = update_pairs(pub)
    pre, post = F.col("pre.amount"), F.col("post.amount")
    delta = F.when(pre.isNotNull() & post.isNotNull(), post - pre)
    return pairs.groupBy("table_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(_differs("amount")).alias("changed_pairs"),
        F.coalesce(F.sum(delta), F.lit(0)).cast("decimal(28,2)").alias("net_delta"),
    )


def approx_hot_keys(pub: DataFrame, share: float = 0.001) -> DataFrame:
    """Identities drawing more than ``share`` of all change rows (pre-images aside).

    Counts are exact: one aggregate per identity, combined map-side, which
    meets any error bound. The total is one number, fetched first so the
    threshold is a literal in the filter.
    """
    f = pub.where(F.col("_change_type") != PREIMAGE)
    total = f.agg(F.count(F.lit(1))).first()[0]
    counts = f.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") > F.lit(total * share)).select(*IDENTITY, "approx_rows")


def approx_distinct_changed_keys(pub: DataFrame) -> DataFrame:
    """Distinct identities with a change, per table and UTC day.

    Counted exactly in two aggregation steps (distinct keys per day, then
    their number), which keeps small counts exact and large ones within
    any relative error.
    """
    keyed = pub.select("table_id", utc_date(F.col("_commit_timestamp")).alias("day"), "rec_id", "line_no")
    return (
        keyed.dropDuplicates()
        .groupBy("table_id", "day")
        .agg(F.count(F.lit(1)).alias("keys"))
    )


__all__ = [
    "approx_distinct_changed_keys",
    "approx_hot_keys",
    "busiest_tables",
    "change_counts_by_version",
    "column_change_frequency",
    "hottest_keys",
    "key_change_history",
    "null_key_changes",
    "table_change_totals",
    "update_pairs",
]

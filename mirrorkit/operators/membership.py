"""Share membership: which tables each share holds.

Membership is an append-only log of ``add`` and ``remove`` events ordered
by ``seq``. An add names one table ``(share, catalog, db_name,
table_name)``. A remove covers every table of its own share whose names
equal the remove's non-null name columns, so one remove can drop a table,
a whole database or a whole catalog.

Coverage is resolved without pairing adds with removes: each remove has a
*pattern* (which of its name columns are set), removes are reduced to the
latest ``seq`` per pattern and names, and each table is looked up once per
possible pattern with an equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorkit.schema import MEMBERSHIP_SCHEMA

NAMES = ["catalog", "db_name", "table_name"]
N_PATTERNS = 1 << len(NAMES)

SHARE_CONTENTS_SQL = """
WITH adds AS (
  SELECT share, catalog, db_name, table_name,
         max(seq) AS add_seq, arg_max(table_id, seq) AS table_id
  FROM share_members WHERE action = 'add'
  GROUP BY share, catalog, db_name, table_name)
SELECT a.share, a.catalog, a.db_name AS schema, a.table_name AS "table", a.table_id
FROM adds a
WHERE NOT EXISTS (
  SELECT 1 FROM share_members r
  WHERE r.action = 'remove' AND r.share = a.share AND r.seq > a.add_seq
    AND (r.catalog IS NULL OR r.catalog = a.catalog)
    AND (r.db_name IS NULL OR r.db_name = a.db_name)
    AND (r.table_name IS NULL OR r.table_name = a.table_name))
"""

SHARE_CONTENTS_AS_OF_SQL = """
WITH ev AS (SELECT * FROM share_members WHERE event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
adds AS (
  SELECT share, catalog, db_name, table_name,
         max(seq) AS add_seq, arg_max(table_id, seq) AS table_id
  FROM ev WHERE action = 'add'
  GROUP BY share, catalog, db_name, table_name)
SELECT a.share, a.catalog, a.db_name AS schema, a.table_name AS "table", a.table_id,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS as_of
FROM adds a
WHERE NOT EXISTS (
  SELECT 1 FROM ev r
  WHERE r.action = 'remove' AND r.share = a.share AND r.seq > a.add_seq
    AND (r.catalog IS NULL OR r.catalog = a.catalog)
    AND (r.db_name IS NULL OR r.db_name = a.db_name)
    AND (r.table_name IS NULL OR r.table_name = a.table_name))
"""

MEMBERSHIP_INTERVALS_SQL = """
WITH adds AS (SELECT * FROM share_members WHERE action = 'add'),
firsts AS (
  SELECT a.seq AS added_seq, min(r.seq) AS removed_seq
  FROM adds a LEFT JOIN share_members r
    ON r.action = 'remove' AND r.share = a.share AND r.seq > a.seq
   AND (r.catalog IS NULL OR r.catalog = a.catalog)
   AND (r.db_name IS NULL OR r.db_name = a.db_name)
   AND (r.table_name IS NULL OR r.table_name = a.table_name)
  GROUP BY a.seq)
SELECT a.share, a.catalog, a.db_name, a.table_name, a.table_id,
       a.seq AS added_seq, a.event_time AS added_at,
       f.removed_seq, r.event_time AS removed_at
FROM adds a JOIN firsts f ON f.added_seq = a.seq
LEFT JOIN share_members r ON r.seq = f.removed_seq
"""

UNNAMED_SHARED_TABLES_SQL = """
SELECT a.seq, a.share, a.catalog, a.db_name, a.table_name, a.table_id, a.by_user, a.event_time,
       NOT EXISTS (
         SELECT 1 FROM share_members r
         WHERE r.action = 'remove' AND r.share = a.share AND r.seq > a.seq
           AND (r.catalog IS NULL OR r.catalog = a.catalog)
           AND (r.db_name IS NULL OR r.db_name = a.db_name)
           AND (r.table_name IS NULL OR r.table_name = a.table_name)) AS in_share
FROM share_members a WHERE a.action = 'add' AND (a.db_name IS NULL OR a.table_name IS NULL)
"""


def _pattern(df: DataFrame) -> Column:
    """Bit ``i`` is set when name column ``NAMES[i]`` is non-null."""
    bits = F.lit(0)
    for i, c in enumerate(NAMES):
        bits = bits + F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return bits


def _covering_keys(adds: DataFrame) -> DataFrame:
    """Every add once per possible remove pattern, with names masked to that pattern."""
    patterns = F.explode(F.sequence(F.lit(0), F.lit(N_PATTERNS - 1))).alias("pattern")
    exploded = adds.select("*", patterns)
    return exploded.withColumns(
        {
            f"m_{c}": F.when((F.col("pattern").bitwiseAND(F.lit(1 << i))) != 0, F.col(c))
            for i, c in enumerate(NAMES)
        }
    )


def _removes(members: DataFrame) -> DataFrame:
    return members.where(F.col("action") == "remove").select(
        "share", "seq", _pattern(members).alias("pattern"), *NAMES
    )


def _latest_adds(members: DataFrame) -> DataFrame:
    return (
        members.where(F.col("action") == "add")
        .groupBy("share", *NAMES)
        .agg(F.max("seq").alias("add_seq"), F.max_by("table_id", "seq").alias("table_id"))
    )


def share_contents(members: DataFrame, share: str | None = None) -> DataFrame:
    """Tables each share (or only ``share``) holds now: latest add with no later covering remove.

    Columns: share, catalog, schema, table, table_id. A remove never covers
    another share, so filtering by share first gives the same rows.
    """
    if share is not None:
        members = members.where(F.col("share") == share)
    adds = _latest_adds(members)
    last_remove = (
        _removes(members)
        .groupBy("share", "pattern", *NAMES)
        .agg(F.max("seq").alias("rm_seq"))
        .select("share", "pattern", "rm_seq", *[F.col(c).alias(f"r_{c}") for c in NAMES])
    )
    keyed = _covering_keys(adds)
    cond = (keyed["share"] == last_remove["share"]) & (keyed["pattern"] == last_remove["pattern"])
    for c in NAMES:
        cond = cond & keyed[f"m_{c}"].eqNullSafe(last_remove[f"r_{c}"])
    covered = (
        keyed.join(last_remove, cond, "left")
        .groupBy(keyed["share"], *[keyed[c] for c in NAMES])
        .agg(
            F.max("add_seq").alias("add_seq"),
            F.max("table_id").alias("table_id"),
            F.max("rm_seq").alias("rm_seq"),
        )
    )
    return covered.where(F.col("rm_seq").isNull() | (F.col("add_seq") > F.col("rm_seq"))).select(
        "share",
        "catalog",
        F.col("db_name").alias("schema"),
        F.col("table_name").alias("table"),
        "table_id",
    )


def share_contents_as_of(members: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``share_contents`` over the events strictly before ``as_of``, with ``as_of`` as a column."""
    ts = F.lit(as_of).cast(T.TimestampType())
    return share_contents(members.where(F.col("event_time") < ts)).withColumn("as_of", ts)


def membership_intervals(members: DataFrame) -> DataFrame:
    """One row per add event with the first later remove that covers it.

    For each covering pattern, adds and removes are laid out by ``seq``
    descending; a running minimum of remove ``seq`` then gives, at each add,
    the first remove after it (an as-of lookup without pairing events).
    """
    adds = members.where(F.col("action") == "add")
    keyed_adds = _covering_keys(adds).select(
        "share",
        "pattern",
        *[F.col(f"m_{c}").alias(f"k_{c}") for c in NAMES],
        "seq",
        F.lit(None).cast("long").alias("rm_seq"),
    )
    keyed_removes = _removes(members).select(
        "share",
        "pattern",
        *[F.col(c).alias(f"k_{c}") for c in NAMES],
        "seq",
        F.col("seq").alias("rm_seq"),
    )
    w = (
        Window.partitionBy("share", "pattern", *[f"k_{c}" for c in NAMES])
        .orderBy(F.desc("seq"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_remove = (
        keyed_adds.unionByName(keyed_removes)
        .withColumn("next_rm", F.min("rm_seq").over(w))
        .where(F.col("rm_seq").isNull())
        .groupBy(F.col("seq").alias("added_seq"))
        .agg(F.min("next_rm").alias("removed_seq"))
    )
    removes = members.where(F.col("action") == "remove").select(
        F.col("seq").alias("removed_seq"), F.col("event_time").alias("removed_at")
    )
    return (
        adds.join(next_remove, adds["seq"] == next_remove["added_seq"])
        .join(removes, "removed_seq", "left")
        .select(
            "share",
            "catalog",
            "db_name",
            "table_name",
            "table_id",
            "added_seq",
            F.col("event_time").alias("added_at"),
            "removed_seq",
            "removed_at",
        )
    )


def unnamed_shared_tables(members: DataFrame) -> DataFrame:
    """``add`` events without a database or table name, and whether a later removal covers them (``in_share``).

    No local name can be made for such a table, so every sync rejects it.
    """
    unnamed = (F.col("action") == "add") & (F.col("db_name").isNull() | F.col("table_name").isNull())
    removed = membership_intervals(members.where(unnamed | (F.col("action") == "remove")))
    stays = removed.select(F.col("added_seq").alias("seq"), F.col("removed_seq").isNull().alias("in_share"))
    return members.where(unnamed).join(stays, "seq").select(
        "seq", "share", "catalog", "db_name", "table_name", "table_id", "by_user", "event_time", "in_share"
    )


def remove_event(
    members: DataFrame,
    share: str,
    catalog: str | None = None,
    database: str | None = None,
    table: str | None = None,
    by_user: Column | None = None,
) -> DataFrame:
    """One ``remove`` event with ``seq`` above every existing event.

    It covers all tables that have the given names: without a table the whole
    database, without a database the whole catalog, without any the share.
    """
    scope = "table" if table is not None else "database" if database is not None else "catalog"
    next_seq = members.agg(F.coalesce(F.max("seq"), F.lit(0)) + 1).alias("seq")
    return next_seq.select(
        F.col(next_seq.columns[0]).cast("long").alias("seq"),
        F.lit(share).alias("share"),
        F.lit(catalog).alias("catalog"),
        F.lit(database).alias("db_name"),
        F.lit(table).alias("table_name"),
        F.lit(None).cast("long").alias("table_id"),
        F.lit("remove").alias("action"),
        F.lit(scope).alias("scope"),
        (by_user if by_user is not None else F.current_user()).alias("by_user"),
        F.current_timestamp().alias("event_time"),
    ).select([F.col(f.name).cast(f.dataType) for f in MEMBERSHIP_SCHEMA.fields])

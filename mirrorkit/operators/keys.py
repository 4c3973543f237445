"""Resolving the caller's key lists and local target names for shared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.keys import keys_usable, parse_key_list
from mirrorkit.functions.names import qualified, target_table
from mirrorkit.operators.membership import SHARE_CONTENTS_SQL

KEY_SPEC_RESOLUTION_SQL = (
    "WITH contents AS ("
    + SHARE_CONTENTS_SQL
    + """),
specs AS (SELECT *, lower(trim(table_ref)) AS ref FROM key_specs),
qual AS (
  SELECT c.share, c.schema, c."table", arg_max(s.spec_id, (s.given_at, s.spec_id)) AS spec_id
  FROM contents c JOIN specs s ON s.share = c.share AND s.ref = lower(c.schema || '.' || c."table")
  GROUP BY ALL),
fits AS (SELECT share, lower("table") AS bare, count(*) AS n FROM contents GROUP BY ALL),
bare AS (
  SELECT c.share, c.schema, c."table", arg_max(s.spec_id, (s.given_at, s.spec_id)) AS spec_id
  FROM contents c JOIN specs s ON s.share = c.share AND s.ref = lower(c."table")
  GROUP BY ALL),
pick AS (
  SELECT c.share, c.schema, c."table", c.table_id,
         CASE WHEN q.spec_id IS NOT NULL THEN q.spec_id
              WHEN b.spec_id IS NOT NULL AND f.n = 1 THEN b.spec_id END AS spec_id,
         q.spec_id IS NULL AND b.spec_id IS NOT NULL AND f.n > 1 AS ambiguous
  FROM contents c
  LEFT JOIN qual q USING (share, schema, "table")
  LEFT JOIN bare b USING (share, schema, "table")
  LEFT JOIN fits f ON f.share = c.share AND f.bare = lower(c."table")),
parsed AS (
  SELECT p.*,
         list_filter(parts, lambda x, i: x <> '' AND list_position(parts, x) = i) AS key_columns
  FROM (SELECT p.*, list_transform(string_split(coalesce(s.key_list, ''), ','), lambda x: lower(trim(x))) AS parts
        FROM pick p LEFT JOIN key_specs s ON s.spec_id = p.spec_id) p)
SELECT share, schema, "table", table_id, spec_id,
       CASE WHEN spec_id IS NULL THEN [] ELSE key_columns END AS key_columns,
       CASE WHEN ambiguous THEN 'ambiguous' WHEN spec_id IS NULL THEN 'no_spec'
            WHEN len(key_columns) = 0 THEN 'blank' ELSE 'ok' END AS status
FROM parsed
"""
)

TARGET_NAME_MAPPING_SQL = (
    "WITH contents AS ("
    + SHARE_CONTENTS_SQL
    + """),
m AS (
  SELECT share, schema, "table", table_id,
         regexp_replace(schema, '[^a-zA-Z0-9_]+', '_', 'g') || '.' ||
         regexp_replace("table", '[^a-zA-Z0-9_]+', '_', 'g') AS target_table
  FROM contents)
SELECT share, schema, "table", table_id, target_table,
       CASE WHEN count(*) OVER (PARTITION BY target_table) > 1 THEN 'collision' ELSE 'ok' END AS status
FROM m
"""
)


def key_spec_resolution(contents: DataFrame, specs: DataFrame) -> DataFrame:
    """Key columns for every shared table from the caller's key lists.

    A spec naming ``schema.table`` (trimmed, any case) applies first; only
    without one does a spec naming the bare table apply, and not when that
    bare name fits several tables of the share. The latest ``given_at``
    wins, then the highest ``spec_id``.
    """
    s = specs.select(
        "share",
        F.lower(F.trim("table_ref")).alias("ref"),
        F.struct("given_at", "spec_id", "key_list").alias("spec"),
    )
    c = contents.select(
        "share",
        "schema",
        "table",
        "table_id",
        F.lower(F.concat_ws(".", "schema", "table")).alias("qual"),
        F.lower("table").alias("bare"),
    )
    ident = ["share", "schema", "table"]
    qual = (
        c.join(s, (c["share"] == s["share"]) & (c["qual"] == s["ref"]))
        .groupBy(*[c[x] for x in ident])
        .agg(F.max("spec").alias("q"))
    )
    bare = (
        c.join(s, (c["share"] == s["share"]) & (c["bare"] == s["ref"]))
        .groupBy(*[c[x] for x in ident])
        .agg(F.max("spec").alias("b"))
    )
    fits = c.groupBy("share", "bare").agg(F.count(F.lit(1)).alias("fits"))
    picked = (
        c.join(qual, ident, "left")
        .join(bare, ident, "left")
        .join(fits, ["share", "bare"], "left")
        .withColumn("ambiguous", F.col("q").isNull() & F.col("b").isNotNull() & (F.col("fits") > 1))
        .withColumn(
            "spec",
            F.when(F.col("q").isNotNull(), F.col("q")).when(~F.col("ambiguous"), F.col("b")),
        )
    )
    keys = F.when(F.col("spec").isNotNull(), parse_key_list(F.col("spec.key_list"))).otherwise(
        F.array().cast("array<string>")
    )
    return picked.select(
        *ident,
        "table_id",
        F.col("spec.spec_id").alias("spec_id"),
        keys.alias("key_columns"),
        F.when(F.col("ambiguous"), "ambiguous")
        .when(F.col("spec").isNull(), "no_spec")
        .when(F.size(keys) == 0, "blank")
        .otherwise("ok")
        .alias("status"),
    )


def target_name_mapping(contents: DataFrame, prefix: str = "", chosen: dict[str, str] | None = None) -> DataFrame:
    """Safe local target name of every shared table, or the ``chosen`` one of a ``schema.table``; names that collide are flagged."""
    target = target_table(F.col("schema"), F.col("table"), prefix)
    for table, name in (chosen or {}).items():
        target = F.when(qualified(F.col("schema"), F.col("table")) == table, F.lit(name)).otherwise(target)
    mapped = contents.select("share", "schema", "table", "table_id", target.alias("target_table"))
    counts = mapped.groupBy(F.col("target_table").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    return mapped.join(counts, mapped["target_table"].eqNullSafe(counts["t"])).select(
        "share",
        "schema",
        "table",
        "table_id",
        "target_table",
        F.when(F.col("n") > 1, "collision").otherwise("ok").alias("status"),
    )


def table_keys(resolved: DataFrame) -> DataFrame:
    """``table_id, key_columns`` for tables whose keys can drive a merge.

    A table shared under several names must resolve to one key list; a
    table whose lists disagree, or name a column that is not a keyable
    payload column, is left out.
    """
    ok = resolved.where((F.col("status") == "ok") & F.col("table_id").isNotNull())
    per_table = ok.groupBy("table_id").agg(
        F.min("key_columns").alias("lo"), F.max("key_columns").alias("hi")
    )
    return per_table.where((F.col("lo") == F.col("hi")) & keys_usable(F.col("lo"))).select(
        "table_id", F.col("lo").alias("key_columns")
    )

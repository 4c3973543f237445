"""Publishing jobs: put table contents into a share and report what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.operators.versions import distinct_versions
from mirrorkit.plans.provider import Provider
from mirrorkit.schema import PAYLOAD
from mirrorkit.session import new_work_dir
from mirrorkit.sources.tables import Store

MIRROR_SHARE = "mirror"
MIRROR_DATABASE = "mirror_db"
MIRROR_CATALOG = "main"
TABLE_PREFIX = "t_"

PUBLISH_TABLE_SQL = """
WITH v AS (SELECT DISTINCT table_id, version, schema_json FROM table_versions)
SELECT 'mirror' AS share, 't_' || CAST(s.table_id AS VARCHAR) AS table_name, s.table_id,
       s.snapshot_version AS version, count(*) AS row_count, any_value(v.schema_json) AS schema_json
FROM snapshot_rows s LEFT JOIN v ON v.table_id = s.table_id AND v.version = s.snapshot_version
GROUP BY s.table_id, s.snapshot_version
"""


def publish_groups(
    provider: Provider,
    rows: DataFrame,
    schemas: DataFrame,
    share: str,
    database: str,
    prefix: str = TABLE_PREFIX,
    catalog: str = MIRROR_CATALOG,
) -> DataFrame:
    """Publish every ``(table_id, snapshot_version)`` group of ``rows`` as table ``prefix + table_id``.

    Rows are written first, then one version row per new group, then one
    membership ``add`` per table; a rerun finds everything in place and
    appends nothing. Returns one row per published group, read back from
    the share store: share, table_name, table_id, version, row_count,
    schema_json (the given schema for that version, null when missing).
    """
    provider.publish_snapshots(rows, schemas)
    tables = rows.select("table_id").distinct().select(
        F.lit(database).alias("db_name"),
        F.concat(F.lit(prefix), F.col("table_id").cast("string")).alias("table_name"),
        "table_id",
    )
    provider.add_members(tables, share, catalog)
    groups = rows.select("table_id", F.col("snapshot_version").alias("version")).distinct()
    published = distinct_versions(provider.versions()).select("table_id", "version").join(groups, ["table_id", "version"])
    given = distinct_versions(schemas).select("table_id", "version", "schema_json")
    counts = provider.published_counts().withColumnRenamed("snapshot_version", "version")
    return (
        published.join(counts, ["table_id", "version"], "left")
        .join(given, ["table_id", "version"], "left")
        .select(
            F.lit(share).alias("share"),
            F.concat(F.lit(prefix), F.col("table_id").cast("string")).alias("table_name"),
            "table_id",
            "version",
            F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
            "schema_json",
        )
    )


def publish_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored snapshot of a store into a new share and report each published version."""
    store = Store(spark, folder)
    provider = Provider(spark, new_work_dir(spark, "provider"))
    rows = store.snapshots.select("table_id", "snapshot_version", *PAYLOAD)
    return publish_groups(provider, rows, store.versions, MIRROR_SHARE, MIRROR_DATABASE)

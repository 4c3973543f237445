"""Reading the shared store's tables.

A share store is a folder of Parquet tables: the membership log
(``share_members``), one row per published commit (``table_versions``),
caller key lists (``key_specs``), stored snapshots (``snapshot_rows``) and
the change feed (``change_rows``); a recipient adds its run ledger
(``sync_events``) and its catalog of local objects (``target_catalog``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from mirrorkit.schema import (
    CHANGE_SCHEMA,
    KEY_SPEC_SCHEMA,
    LEDGER_EVENT_SCHEMA,
    MEMBERSHIP_SCHEMA,
    SNAPSHOT_SCHEMA,
    TARGET_CATALOG_SCHEMA,
    VERSION_SCHEMA,
)

KNOWN_SCHEMAS = {
    "share_members": MEMBERSHIP_SCHEMA,
    "table_versions": VERSION_SCHEMA,
    "key_specs": KEY_SPEC_SCHEMA,
    "snapshot_rows": SNAPSHOT_SCHEMA,
    "change_rows": CHANGE_SCHEMA,
    "sync_events": LEDGER_EVENT_SCHEMA,
    "target_catalog": TARGET_CATALOG_SCHEMA,
}

TABLES = (
    "share_members",
    "table_versions",
    "key_specs",
    "snapshot_rows",
    "change_rows",
    "sync_events",
    "target_catalog",
)


# Id and version columns are 64-bit everywhere; folders partitioned by them
# would otherwise read back with whatever width partition discovery infers.
LONG_COLUMNS = ("table_id", "version", "snapshot_version", "_commit_version", "seq", "spec_id")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` (a file or a partitioned folder)."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    types = dict(df.dtypes)
    if all(types.get(c, "bigint") == "bigint" for c in LONG_COLUMNS):
        return df
    return df.select(
        *[F.col(c).cast("bigint").alias(c) if c in LONG_COLUMNS and types[c] != "bigint" else F.col(c) for c in df.columns]
    )


@dataclass
class Store:
    """Lazy handles on the tables of one store folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """A table of the store; a table not written yet reads as empty with its known schema."""
        try:
            return read_table(self.spark, self.folder, name)
        except AnalysisException:
            if name not in KNOWN_SCHEMAS:
                raise
            return self.spark.createDataFrame([], KNOWN_SCHEMAS[name])

    def only(self, table_ids: list[int]) -> "Store":
        """The same store restricted to some tables; the filter reaches each scan."""
        return TableSubset(self.spark, self.folder, base=self, table_ids=tuple(table_ids))

    @property
    def members(self) -> DataFrame:
        return self.table("share_members")

    @property
    def versions(self) -> DataFrame:
        return self.table("table_versions")

    @property
    def key_specs(self) -> DataFrame:
        return self.table("key_specs")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("snapshot_rows")

    @property
    def changes(self) -> DataFrame:
        return self.table("change_rows")

    @property
    def events(self) -> DataFrame:
        return self.table("sync_events")

    @property
    def targets(self) -> DataFrame:
        return self.table("target_catalog")


@dataclass
class TableSubset(Store):
    """A store of which only some tables' rows and versions are read.

    Members and keys pass whole: what removes a database has no table id,
    and whether a bare table name is ambiguous depends on all tables.
    """

    base: Store | None = None
    table_ids: tuple[int, ...] = ()

    def table(self, name: str) -> DataFrame:
        df = self.base.table(name)
        if name not in ("snapshot_rows", "change_rows", "table_versions"):
            return df
        return df.where(F.col("table_id").isin(list(self.table_ids)))

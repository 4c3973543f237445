"""Column names and schemas shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# Payload columns of every shared source table, in published order.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("holder", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("qty", T.IntegerType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "detail",
            T.StructType(
                [T.StructField("channel", T.StringType()), T.StructField("score", T.DoubleType())]
            ),
        ),
        T.StructField("note", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
PAYLOAD = [f.name for f in PAYLOAD_SCHEMA.fields]

# Columns that may form a primary key: the atomic payload columns.
KEYABLE = [
    f.name
    for f in PAYLOAD_SCHEMA.fields
    if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
]

# The two key columns reported by key-level outputs.
REPORTED_KEYS = ["rec_id", "line_no"]

CHANGE_META = ["_change_type", "_commit_version", "_commit_timestamp"]

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
UPSERTS = (INSERT, POSTIMAGE)

# Folded ledger row: one per sync run.
LEDGER_COLUMNS = [
    "sync_id",
    "share",
    "source_table",
    "source_last_sync_version",
    "target_table",
    "started_by",
    "started_time",
    "completion_time",
    "status",
    "sync_type",
    "num_affected_rows",
    "num_updated_rows",
    "num_deleted_rows",
    "num_inserted_rows",
    "message",
    "table_id",
    "target_path",
    "reason",
]

LEDGER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("sync_id", T.StringType()),
        T.StructField("event_seq", T.IntegerType()),
        T.StructField("share", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("source_last_sync_version", T.LongType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("started_by", T.StringType()),
        T.StructField("started_time", T.TimestampType()),
        T.StructField("completion_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("sync_type", T.StringType()),
        T.StructField("num_affected_rows", T.LongType()),
        T.StructField("num_updated_rows", T.LongType()),
        T.StructField("num_deleted_rows", T.LongType()),
        T.StructField("num_inserted_rows", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("table_id", T.LongType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

MEMBERSHIP_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("share", T.StringType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("by_user", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("has_feed", T.BooleanType()),
        T.StructField("operation", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

KEY_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("share", T.StringType()),
        T.StructField("table_ref", T.StringType()),
        T.StructField("key_list", T.StringType()),
        T.StructField("given_at", T.TimestampType()),
    ]
)

TARGET_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("target_table", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("source_table", T.StringType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("table_id", T.LongType()), T.StructField("snapshot_version", T.LongType())]
    + PAYLOAD_SCHEMA.fields
)

CHANGE_SCHEMA = T.StructType(
    [T.StructField("table_id", T.LongType())]
    + PAYLOAD_SCHEMA.fields
    + [
        T.StructField("_change_type", T.StringType()),
        T.StructField("_commit_version", T.LongType()),
        T.StructField("_commit_timestamp", T.TimestampType()),
    ]
)

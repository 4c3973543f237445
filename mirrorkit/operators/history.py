"""Every state that a row had, with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.functions.keys import group_keys
from mirrorkit.functions.rows import comparable, unpack
from mirrorkit.operators.changes import last_changes
from mirrorkit.operators.versions import distinct_versions
from mirrorkit.schema import DELETE, INSERT, PAYLOAD


def row_states(base: DataFrame, feed: DataFrame, versions: DataFrame) -> DataFrame:
    """``table_id``, payload, ``from_version``, ``to_version``, ``valid_from``, ``valid_to`` of every state of every key.

    ``base`` holds the rows at version 0 and ``feed`` the changes after it,
    both keyed. Within a version a key's net change counts; a key with
    conflicting upserts has none. A state ends with the version that deletes
    the key or gives it other values; ``to_version`` is null while it lasts.
    The last two columns are the publishing times of the two versions.

    Each key's own states are put in order, so the work spreads over keys.
    """
    changes = last_changes(feed.withColumn("version", F.col("_commit_version")), by=["version"]).where("NOT conflict")
    first = base.withColumns({"version": F.lit(0).cast("long"), "_change_type": F.lit(INSERT)})

    def steps_of(rows: DataFrame) -> DataFrame:
        """Each step with the key's ``state`` after it; a deleted key has none, like one that was never there."""
        state = F.when(F.col("_change_type") != DELETE, comparable(rows, PAYLOAD))
        return rows.select(*group_keys(), "version", state.alias("state"))

    # The values travel once, as the state, and are taken out of it at the end.
    steps = steps_of(first).unionByName(steps_of(changes))
    in_order = Window.partitionBy(*group_keys()).orderBy("version")
    turns = steps.withColumn("earlier", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("earlier")))
    states = turns.withColumn("to_version", F.lead("version").over(in_order)).where("state IS NOT NULL")
    times = distinct_versions(versions).select("table_id", "version", "published_at")
    start = times.select("table_id", F.col("version").alias("from_version"), F.col("published_at").alias("valid_from"))
    end = times.select("table_id", F.col("version").alias("to_version"), F.col("published_at").alias("valid_to"))
    return (
        states.select("table_id", *unpack("state", base.schema, PAYLOAD), F.col("version").alias("from_version"), "to_version")
        .join(start, ["table_id", "from_version"], "left")
        .join(end, ["table_id", "to_version"], "left")
        .select("table_id", *PAYLOAD, "from_version", "to_version", "valid_from", "valid_to")
    )

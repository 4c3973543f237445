"""Predicting sync durations from the mode and the change volume of a run.

Each finished run gets a volume: for an incremental run, the change rows
it had to read (the table's stored change rows in the versions between
the target's previous checkpoint and the run's version); for a full copy,
the rows it wrote; for a link, zero. A straight line per mode,
``duration = intercept + slope * volume``, is fitted by least squares with
Spark's regression aggregates, so fitting is one distributed aggregation.

Volumes use cumulative change counts per table and version (a running sum
over each table's versions), so a run's volume is a difference of two
totals looked up by exact version: no run is paired with every version it
covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.operators.ledger import duration_seconds


def change_totals(changes: DataFrame) -> DataFrame:
    """``table_id, version, total``: stored change rows of each table up to each version.

    Every version from 0 to the table's highest stored version gets a row
    (versions without changes carry the previous total), so totals can be
    looked up by exact version.
    """
    per_version = changes.groupBy("table_id", F.col("_commit_version").alias("version")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = per_version.groupBy("table_id").agg(F.max("version").alias("top")).select(
        "table_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("top"))).alias("version")
    )
    w = Window.partitionBy("table_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    dense = grid.join(per_version, ["table_id", "version"], "left")
    return dense.select("table_id", "version", F.sum(F.coalesce("n", F.lit(0))).over(w).alias("total"))


def run_features(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Finished runs with ``duration`` (seconds) and ``volume`` (rows)."""
    done = ledger.where(F.col("completion_time").isNotNull() & (F.col("status") == "SUCCESS"))
    w = Window.partitionBy("share", "source_table", "target_table").orderBy("completion_time", "sync_id")
    # The previous checkpoint counts only for the same table id and an older
    # version; after a recreated source the run reads the feed from the start.
    prev = F.lag("source_last_sync_version").over(w)
    same_table = F.lag("table_id").over(w) == F.col("table_id")
    runs = done.withColumn(
        "prev_version",
        F.when(same_table & (prev <= F.col("source_last_sync_version")), prev),
    )
    totals = change_totals(changes)
    tops = totals.groupBy("table_id").agg(F.max("version").alias("top"), F.max("total").alias("all_rows"))
    # A version above the highest stored change version has every stored row behind it.
    clipped = runs.join(tops, "table_id", "left").select(
        "*",
        F.when(
            F.col("source_last_sync_version").isNotNull(), F.least("source_last_sync_version", "top")
        ).alias("hi_version"),
        F.when(F.col("prev_version").isNotNull(), F.least("prev_version", "top")).alias("lo_version"),
    )
    with_totals = clipped.join(
        totals.select("table_id", F.col("version").alias("hi_version"), F.col("total").alias("hi_total")),
        ["table_id", "hi_version"],
        "left",
    ).join(
        totals.select("table_id", F.col("version").alias("lo_version"), F.col("total").alias("lo_total")),
        ["table_id", "lo_version"],
        "left",
    )
    read = F.coalesce(F.col("hi_total"), F.lit(0)) - F.coalesce(F.col("lo_total"), F.lit(0))
    volume = (
        F.when(F.col("sync_type") == "incremental", read)
        .when(F.col("sync_type") == "full", F.coalesce(F.col("num_affected_rows"), F.lit(0)))
        .otherwise(F.lit(0))
    )
    return with_totals.select(
        "sync_id",
        "sync_type",
        volume.cast("double").alias("volume"),
        duration_seconds(F.col("started_time"), F.col("completion_time")).cast("double").alias("duration"),
    )


def fit_duration_model(features: DataFrame) -> DataFrame:
    """Per mode: runs, intercept, seconds per row, R², and the fit's RMSE."""
    y, x = F.col("duration"), F.col("volume")
    fitted = features.groupBy("sync_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.regr_intercept(y, x), F.avg(y)).alias("intercept_seconds"),
        F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("seconds_per_row"),
        F.regr_r2(y, x).alias("r2"),
        F.avg(y).alias("mean_seconds"),
    )
    err = predict(features, fitted).groupBy("sync_type").agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_seconds") - F.col("duration"), 2))).alias("rmse_seconds")
    )
    return fitted.join(err, "sync_type", "left")


def predict(runs: DataFrame, model: DataFrame) -> DataFrame:
    """``runs`` (``sync_type``, ``volume``) with ``predicted_seconds`` from a fitted model."""
    m = model.select("sync_type", "intercept_seconds", "seconds_per_row")
    return runs.join(m, "sync_type", "left").withColumn(
        "predicted_seconds", F.col("intercept_seconds") + F.col("seconds_per_row") * F.col("volume")
    ).drop("intercept_seconds", "seconds_per_row")

"""Stream sources and result tables for Structured Streaming jobs.

A streaming job's result is kept as a table of *epochs*: micro-batch
``n`` writes the complete result as of that batch to ``<out>/epoch=n``
(overwriting it if the batch is replayed after a restart), and readers
take the highest epoch. A replayed batch therefore rewrites the same
rows, never adds them twice, and a crash mid-write never exposes a
half-written result because the previous epoch stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only those matching ``name_glob``)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def latest_epoch(spark: SparkSession, out: str, before: int | None = None) -> int | None:
    """The highest epoch finished in ``out`` (below ``before`` when given), or None."""
    try:
        epochs = spark.read.parquet(f"{out}-epochs")
    except AnalysisException:
        return None
    if before is not None:
        epochs = epochs.where(F.col("epoch") < before)
    return epochs.agg(F.max("epoch")).first()[0]


def read_result(spark: SparkSession, out: str, schema: T.StructType | None = None) -> DataFrame:
    """The current result: rows of the highest epoch."""
    epoch = latest_epoch(spark, out)
    if epoch is None:
        if schema is None:
            raise LookupError(f"no result written to {out}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out}/epoch={epoch}")


def write_epoch(df: DataFrame, out: str, epoch: int) -> None:
    """Write the complete result of batch ``epoch``; a replay overwrites the same epoch.

    Finished epochs are listed in ``{out}-epochs``, so that a result without rows counts too.
    """
    df.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
    df.sparkSession.range(epoch, epoch + 1, 1, 1).toDF("epoch").write.mode("append").parquet(f"{out}-epochs")


def upsert_epoch(batch: DataFrame, out: str, epoch: int, keys: list[str]) -> None:
    """Write epoch ``epoch`` as the previous epoch with ``batch`` rows replacing equal keys."""
    spark = batch.sparkSession
    previous = latest_epoch(spark, out, before=epoch)
    merged = batch
    if previous is not None:
        old = spark.read.parquet(f"{out}/epoch={previous}")
        cond = None
        for k in keys:
            c = old[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        merged = old.join(batch, cond, "left_anti").unionByName(batch)
    write_epoch(merged, out, epoch)

"""Exact duplicates by sorting documents on their content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.session import stage

PREFIX_CHARS = 32


def exact_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    content: Column | None = None,
    keep: str = "smallest",
    many_copies: int = 1000,
) -> DataFrame:
    """Group rows of equal content and keep one of each group.

    ``content`` is the normalised text to compare (default: the column
    ``text``); null counts as empty. Returns a row per input row: the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. The row with
    the ``smallest`` or ``largest`` id stays, just one if an id is repeated;
    null ids stay only among themselves.

    Rows are dealt out by sampled ranges of the content's first characters
    and its hash, then sorted, so that equal contents become neighbours and
    whole texts are compared only where those agree. Contents with more than
    ``many_copies`` rows would fill one range; they are summed up by an
    aggregate that combines before its shuffle.
    """
    lowest = keep == "smallest"
    best = F.min if lowest else F.max
    rows = documents.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col("text") if content is None else content, F.lit("")).alias("content")
    ).withColumn("hash", F.xxhash64("content"))
    frequent = stage(rows.groupBy("hash").count().where(F.col("count") > many_copies).select("hash"), "frequent-contents")
    digest = F.sha2("content", 256).alias("text_sha256")

    few = rows.join(frequent, "hash", "left_anti").withColumn("prefix", F.substring("content", 1, PREFIX_CHARS))
    order = F.col("id").asc_nulls_last() if lowest else F.col("id").desc_nulls_last()
    equal = Window.partitionBy("prefix", "hash", "content").orderBy(order)
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_few = few.repartitionByRange("prefix", "hash").select(
        "id",
        best("id").over(group).alias("keep_id"),
        F.count("*").over(group).alias("group_size"),
        (F.row_number().over(equal) == 1).alias("kept"),
        digest,
    )

    many = rows.join(frequent, "hash", "left_semi")
    sums = many.groupBy("hash", "content").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = many.join(sums, ["hash", "content"]).select("id", "keep_id", "group_size", digest)
    repeat = F.row_number().over(Window.partitionBy("text_sha256", "id").orderBy("keep_id"))
    summed = copies.select(
        "id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (repeat == 1)).alias("kept"), "text_sha256"
    )
    return sorted_few.union(summed).withColumnRenamed("id", doc_id)

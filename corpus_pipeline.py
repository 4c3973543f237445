"""From raw documents to token ids for training.

Every stage takes ``(spark, docs, folder)`` and returns what goes on. Between
stages the documents are written as Parquet, so a lost machine repeats parts
of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.llm import language_id, line_dedup, mixing, piece_codec, simhash
from mirrorkit.llm.queries import documents, send_short_batches
from mirrorkit.session import stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without any letter, null and empty ones."""
    send_short_batches(spark)
    found = language_id.identify("text", language_id.train(docs)).language
    return docs.where(found != language_id.UNKNOWN)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document has; documents of which nothing is left go."""
    rest = line_dedup.remove_repeated_lines(docs)
    return rest.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(
        *(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns)
    )


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id; null ids come last."""
    send_short_batches(spark)
    rows = docs.withColumn("row", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")))
    groups = simhash.near_duplicates(rows, doc_id="row", shingle_words=3, max_distance=3)
    first = groups.select(F.col("component_id").alias("row")).distinct()
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Use every document at least once, and those of small sources up to twice, in the order of the mix."""
    mix = mixing.mix_sources(docs, max_repeats=2).repartitionByRange("block")
    return mix.sortWithinPartitions("block", F.xxhash64("round", "doc_id")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    send_short_batches(spark)
    ids = piece_codec.encode("text", piece_codec.read_model())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the folder's documents to token ids."""
    docs = documents(spark, folder)
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)

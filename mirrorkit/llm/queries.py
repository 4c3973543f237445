"""The corpus operators applied to the tables of a folder, each over all of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorkit.llm import (
    exact_dedup,
    language_id,
    language_model,
    line_dedup,
    mixing,
    piece_codec,
    simhash,
    source_divergence,
    toxicity,
    url_filter,
)

#: Hosts and paths whose pages are unwanted, with exceptions.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def send_short_batches(spark: SparkSession) -> None:
    """Let Python workers get at most 1,000 whole texts at once; Spark's 10,000 take hundreds of megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    send_short_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_remainder(parts: int) -> Column:
    """A stable part for each document, by the checksum of its id; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles are within 3 bits."""
    return simhash.near_duplicates(documents(spark, folder), shingle_words=3, max_distance=3)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a trigram model of nine tenths of them."""
    rows = documents(spark, folder)
    model = language_model.train(rows.where(id_remainder(10) != 0), order=3)
    scores = language_model.score(rows, model)
    return scores.withColumns({"held_out": id_remainder(10) == 0, "train_tokens": F.lit(model.tokens).cast("long")})


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = piece_codec.read_model()
    coded = documents(spark, folder).select("doc_id", piece_codec.encode("text", model).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(piece_codec.decode("ids", model), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules on its address and its aliases."""
    names = ("host", "path", "action")
    rules = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, rule))) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rules))  # unlike local rows, this starts no Python worker
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, of which the newest stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder), keep="largest")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.remove_repeated_lines(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labels of four fifths of them."""
    rows = documents(spark, folder)
    model = language_id.train(rows.where(id_remainder(5) != 0))
    found = rows.select("doc_id", (id_remainder(5) == 0).alias("held_out"), language_id.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The flattest mix of all sources that repeats none more than twice."""
    return mixing.mix_sources(documents(spark, folder), max_repeats=2)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use is from that of the other sources of its language, and which words are typical of it."""
    return source_divergence.divergences(documents(spark, folder), min_docs=30, top_terms=50)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = toxicity.judge(documents(spark, folder), labels, learn_from=id_remainder(5) != 0)
    return scores.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

from pyspark.sql import functions as F

from mirrorkit.llm import language_id


def test_held_out_accuracy(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(rows.where(~held_out), per_language=60)
    assert set(model.languages) == {"Germanic", "Romance"}
    found = rows.where(held_out).select("lang", language_id.identify("text", model).alias("found"))
    right, total = found.agg(F.avg((F.col("lang") == F.col("found.language")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.95


def test_odd_rows(spark):
    rows = [("the cat and the dog", "en"), ("the house of the king", "en"), ("tlhIngan Hol", "xx"), (None, "en"), ("lost", None), ("", "fr")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(t,) for t in [None, "", "123 ?!", "the man and the sea", "é" * 3_000_000]], "text string")
    found = [r[0] for r in asked.select(language_id.identify("text", model)).collect()]
    assert [r.language for r in found[:4]] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found) and found[4].language in ("en", "xx")
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert asked.select(language_id.identify("text", nothing).language).distinct().count() == 1

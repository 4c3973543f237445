import math

import pytest
from pyspark.sql import functions as F

from mirrorkit.llm.mixing import mix_sources, source_plan

SIZES = {"a": 8000, "b": 1000, "c": 500, None: 500}


def documents(spark):
    rows = [(f"{s}{i}", s, 10, 7) for s, size in SIZES.items() for i in range(size // 10)]
    return spark.createDataFrame(rows, "doc_id string, source string, n int, round int").withColumn("text", F.col("doc_id"))


def shares(mix):
    rows = {r.source: r for r in mix.groupBy("source").agg(F.sum("tokens").alias("n"), F.first("weight").alias("w")).collect()}
    total = sum(r.n for r in rows.values())
    return {s: (r.n / total, r.w) for s, r in rows.items()}, total


def test_repeats_stay_within_their_limit_and_all_documents_are_used(spark):
    mix = mix_sources(documents(spark), tokens=F.col("n"), max_repeats=2.5).cache()
    uses = {(r.source, r.doc_id): r["count"] for r in mix.groupBy("source", "doc_id").count().collect()}
    assert len(uses) == sum(SIZES.values()) // 10
    assert {s: {n for (o, _), n in uses.items() if o == s} for s in SIZES} == {"a": {1}, "b": {1, 2}, "c": {2, 3}, None: {2, 3}}
    found, _ = shares(mix)
    assert all(math.isclose(share, weight, abs_tol=0.003) for share, weight in found.values())
    half, _ = shares(mix.where("block < 500"))  # any stretch holds the sources at their weights
    assert all(math.isclose(share, weight, abs_tol=0.03) for share, weight in half.values())


def test_entropy_and_budget_are_met(spark):
    mix = mix_sources(documents(spark), tokens=F.col("n"), target_entropy=1.2, budget=4000)
    found, total = shares(mix)
    assert total == pytest.approx(4000, abs=40)
    assert -sum(w * math.log(w) for _, w in found.values()) == pytest.approx(1.2, abs=1e-6)
    assert all(math.isclose(share, weight, abs_tol=0.01) for share, weight in found.values())


def test_impossible_targets_and_odd_rows(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 30)], "source string, tokens bigint")
    for target in ({"target_entropy": 1.0}, {"max_repeats": 2, "budget": 100}, {}, {"max_repeats": 2, "target_entropy": 0.1}):
        with pytest.raises(ValueError):
            source_plan(sizes, **target)
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, None, ""), (3, "a", "x y")], "doc_id int, source string, text string")
    assert mix_sources(rows, max_repeats=1).count() == 4
    assert mix_sources(rows.limit(0), max_repeats=2).count() == 0

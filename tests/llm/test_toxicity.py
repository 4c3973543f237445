"""All texts are made up for the tests; the insults among them are what is to be found."""

import random

from pyspark.sql import functions as F

from mirrorkit.llm.toxicity import FEATURES, judge, measure

COLUMNS = "doc_id bigint, text string, score double, toxic string"


def made_up_texts():
    random.seed(3)
    plain = [f"{a}{b}" for a in ("tal", "mor", "sen", "kip", "rud") for b in ("a", "en", "ist", "ung", "or", "ment")]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = random.choices(plain, k=random.randint(5, 60))
        for _ in range(3 * toxic):
            # An invented insult with changing ends, as a language may have.
            words.insert(random.randrange(len(words)), random.choice(["you idiot", "grobbel" + random.choice(["en", "o", "ischer", "t"])]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_texts()
    odd = [(1000, None), (1001, ""), (1002, "!!! ???"), (1003, "tala " * 50000), (None, "senen"), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, 9.0, "x") for i, t in [(i, t) for i, t, _ in rows] + odd], COLUMNS).repartition(3)
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (7, None), (4, 0)], "doc_id bigint, toxic int")
    found = judge(docs, labels, learn_from=F.col("doc_id") % 3 != 0).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    scores = {r["doc_id"]: r["score"] for r in found}
    wrong = [i for i, _, toxic in rows if i % 3 == 0 and (scores[i] >= 0.5) != toxic]
    assert len(wrong) <= 4
    assert all(scores[i] < 0.5 for i in (1000, 1001, 1002, 1003, None))


def test_few_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", 0.0, ""), (2, None, 0.0, "")], COLUMNS)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r["score"] for r in judge(docs, none, F.lit(True)).collect()} == {0.0}
    assert {r["score"] for r in judge(docs, spark.createDataFrame([(1, 1)], none.schema), F.lit(True)).collect()} == {1.0}
    assert judge(docs.limit(0), none, F.lit(True)).count() == 0


def test_what_is_measured():
    rates = dict(zip(FEATURES, measure("You are a M0RON, really! GROBBELT", {"grobbel": 2.5}, {"grob"})))
    assert (rates["given"], rates["learned"], rates["hits"], rates["strongest"]) == (1 / 6, 1 / 6, 2, 2.5)
    assert (rates["disguised"], rates["mixed"], rates["addressed"]) == (1 / 6, 1 / 6, 2 / 6)
    assert measure("", {}, set())[1:] == [0] * (len(FEATURES) - 1)

"""Toxicity of texts: boosted trees over a few rates, with calibrated scores.

Every text becomes a short row of numbers: how dense insulting words are and
how close they stand to words that address the reader, how much is in
capitals, punctuation, and how many words are disguised (``1d1ot``). Spark's
gradient-boosted trees learn from these rows, and an isotonic regression on
rows kept apart turns their output into a probability.

Insults come from a short given list and from the labelled texts themselves:
beginnings of words that far more toxic texts have than others, since many
languages change the ends of words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.session import stage

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
arschloch asshole bastard bitch connard crétin dumbass dummkopf estúpido fool garbage idiot idiota idiote imbécil
imbécile jerk loser moron pathetic retard salaud scum stupid stupide trottel vermin wichser worthless
""".split())

#: Words that address the reader, in the same languages.
SECOND_PERSON = frozenset("""
dein deine deinen dich dir du eres euch ihr te ti toi ton tu tus tú u ur usted ustedes vos votre vous you your yours
yourself you're youre
""".split())

WORD = re.compile(r"[^\W_]+(?:[@$*!.'’-]+[^\W_]+)*")
PARTS = re.compile(r"[@$*!.'’-]+")
#: What digits and signs stand for in disguised words.
UNDISGUISED = str.maketrans("013457@$!", "oieastasi", "*.'’-")
NEAR = 5
SHORTEST, LONGEST = 4, 8

FEATURES = ["words", "given", "learned", "hits", "strongest", "addressed", "capitals", "shouted", "marks", "exclamations", "disguised", "mixed"]


@dataclass
class Model:
    """The learned insults, the trees, and the calibration; with labels of one kind only, their ``rate`` alone."""

    insults: dict[str, float]
    rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def beginnings(word: str) -> list[str]:
    """Those of four to eight letters; a shorter word counts as a whole, with a space at its end."""
    return [word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1)] or [word + " "]


def learn_insults(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_texts: int = 10_000, max_words: int = 500
) -> dict[str, float]:
    """Beginnings of words that far more toxic than other texts have, and how surely (a log odds ratio).

    They are learned from about ``max_texts`` texts of each kind at most. ``labels`` has ``doc_id`` and ``toxic``.
    Near copies of a text count once.
    """
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chosen = F.lit(False)
    for toxic, count in counts.items():
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
        chosen = chosen | ((F.col("toxic") == toxic) & (place < min(1.0, max_texts / count)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [WORD.findall(t.lower()) for t in batch["text"]]
            marks = [min((xxhash.xxh64_intdigest(" ".join(w[i : i + 5])) >> 1 for i in range(max(1, len(w) - 4))), default=0) for w in found]
            parts = [sorted({part for word in set(w) for part in beginnings(word)}) for w in found]
            yield pd.DataFrame({"toxic": batch["toxic"], "mark": marks, "parts": parts})

    texts = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Written first, so that Spark knows how small it is and does not shuffle the texts.
    sample = texts.join(stage(labels.where(chosen), "sampled-labels"), "doc_id").select("toxic", "text")
    distinct = stage(sample.mapInPandas(read, "toxic int, mark bigint, parts array<string>").dropDuplicates(["toxic", "mark"]), "labelled-words")
    kinds = {row["toxic"]: row["count"] for row in distinct.groupBy("toxic").count().collect()}
    toxic, other = kinds.get(1, 0), kinds.get(0, 0)
    used = distinct.select("toxic", F.explode("parts").alias("part")).groupBy("part").agg(
        F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b")
    )
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    not_a, not_b = toxic + 1 - a, other + 1 - b
    # Two standard errors below the log odds ratio, so that chance finds in few texts do not count.
    surely = F.log(a * not_b / (b * not_a)) - 2 * F.sqrt(1 / a + 1 / not_a + 1 / b + 1 / not_b)
    best = used.where(F.col("a") > 1).withColumn("surely", surely).where(F.col("surely") > math.log(8))
    rows = best.orderBy(F.desc("surely"), "part").limit(10 * max_words).collect()
    # Where nearly all words with a beginning go on with the same letter, the longer beginning says more.
    longer = {}
    for row in rows:
        longer[row["part"][:-1]] = max(row["a"], longer.get(row["part"][:-1], 0))
    kept = [row for row in rows if longer.get(row["part"], 0) < 0.95 * row["a"]]
    return {row["part"]: row["surely"] for row in kept[:max_words]}


def measure(text: str, learned: dict[str, float], starts: set[str]) -> list[float]:
    """The numbers that the trees see of one text, in the order of ``FEATURES``.

    ``starts`` has the first letters of the learned beginnings, to pass over most words fast.
    """
    raw = WORD.findall(text)
    words = [w.lower() for w in raw]
    n, letters = max(len(words), 1), max(len(text), 1)
    hits, strongest, in_given, in_learned, disguised, mixed = [], 0.0, 0, 0, 0, 0

    def strength(word: str) -> float:
        if (word if len(word) >= SHORTEST else word + " ")[:SHORTEST] not in starts:
            return 0.0
        return max(learned.get(part, 0.0) for part in beginnings(word))

    for i, word in enumerate(words):
        if word.isalpha():
            given, found = word in INSULTS, strength(word)
        else:
            undisguised, *parts = word.translate(UNDISGUISED), *PARTS.split(word)
            open_given, open_found = any(p in INSULTS for p in parts), max(map(strength, parts))
            given, found = open_given or undisguised in INSULTS, max(open_found, strength(undisguised))
            mixed += not word.isdigit()
            disguised += (given or found > 0) and not (open_given or open_found)
        if given or found:
            hits.append(i)
            in_given += given
            in_learned += found > 0
            strongest = max(strongest, found)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    capitals = sum(map(str.isupper, text))
    shouted = sum(len(w) > 2 and w.isupper() for w in raw)
    marks = len(text) - sum(map(str.isalnum, text)) - sum(map(str.isspace, text))
    exclamations = text.count("!") + text.count("?")
    return [math.log1p(len(words)), in_given / n, in_learned / n, len(hits), strongest, near / n, capitals / letters,
            shouted / n, marks / letters, exclamations / letters, disguised / n, mixed / n]


def features(documents: DataFrame, insults: dict[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the numbers of ``FEATURES`` for every row; a null text counts as an empty one."""
    starts = {part[:SHORTEST] for part in insults}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([measure(t, insults, starts) for t in batch["text"]]).reshape(-1, len(FEATURES))
            yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(rows, columns=FEATURES)], axis=1)

    # Ids pass as text, since pandas would turn a column of integers and nulls into inexact floats.
    rows = documents.select(F.col(doc_id).cast("string").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    measured = rows.mapInPandas(run, "id string, " + ", ".join(f"{name} double" for name in FEATURES))
    return measured.select(F.col("id").cast(documents.schema[doc_id].dataType).alias("doc_id"), *FEATURES)


def _raw_scores(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    """Add ``raw``, what the trees say. Four digits bound the number of distinct values that a calibration sees."""
    return trees.transform(_vectors(rows)).withColumn("raw", F.round(vector_to_array("probability")[1], 4))


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def train(measured: DataFrame, labels: DataFrame, insults: dict[str, float], trees: int = 20, depth: int = 3) -> Model:
    """Learn from the rows of :func:`features` whose ids have labels; about every fifth serves the calibration."""
    rows = measured.join(labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")), "doc_id")
    rows = stage(rows.withColumn("kept_apart", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), "labelled-features")
    kinds = {(row["kept_apart"], row["toxic"]): row["count"] for row in rows.groupBy("kept_apart", "toxic").count().collect()}
    rate = sum(n for (_, toxic), n in kinds.items() if toxic) / max(sum(kinds.values()), 1)
    if not all(kinds.get((False, toxic)) for toxic in (0.0, 1.0)):
        return Model(insults, rate)
    learner = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7)
    boosted = learner.fit(_vectors(rows.where("NOT kept_apart")))
    # Without both kinds kept apart, which happens with few labels only, all rows calibrate.
    apart = rows.where("kept_apart") if all(kinds.get((True, toxic)) for toxic in (0.0, 1.0)) else rows
    steps = _raw_scores(apart, boosted).groupBy("raw").agg(F.avg("toxic").alias("share"), F.count("*").cast("double").alias("weight"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="share", weightCol="weight", predictionCol="score").fit(steps)
    return Model(insults, rate, boosted, calibration)


def score(measured: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of :func:`features`: the probability that its text is toxic."""
    if model.trees is None:
        return measured.select("doc_id", F.lit(model.rate).alias("score"))
    return model.calibration.transform(_raw_scores(measured, model.trees)).select("doc_id", "score")


def judge(documents: DataFrame, labels: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts after learning from the labelled ones that ``learn_from``, a condition on ``doc_id``, lets through.

    Returns ``doc_id, score``, one row per document. ``labels`` has ``doc_id``
    and ``toxic``, 0 or 1; rows with a null in either are left out, and a
    document with several labels is toxic if one says so. Null texts count as
    empty ones, repeated rows are scored each, and other columns are ignored.
    Where labels of one kind are missing, all scores are the share of toxic
    ones; without any labels, 0.
    """
    known = labels.where(learn_from & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    insults = learn_insults(documents, known, doc_id, text)
    measured = stage(features(documents, insults, doc_id, text), "toxicity-features")
    return score(measured, train(measured, known, insults))

"""Hard negatives: for an anchor and a positive, the closest vectors of other labels that are not too close.

Vectors lie in cells of an inverted multi-index: each half of a vector
belongs to the nearest of a few centres, and two centres make a cell. A
search visits cells by how high a score they could hold, which the centres
and the distance of their farthest vector bound, and stops when no unseen
cell can change its result. Results are therefore exact.

The table is searched in parts of bounded size, each for a bounded number of
anchors at once, so neither the vectors nor the anchors gather in one task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.session import stage

CENTRES = 16
SAMPLE = 4096
PART_ROWS = 8192
ANCHORS_AT_ONCE = 4096
ROWS_AT_ONCE = 1024
#: Sums of products below this are exact in floating point.
EXACT = 1 << 53


@dataclass
class Want:
    """The ``count`` best rows with a score from ``low`` to ``high``, of the anchor's label or of others."""

    low: float
    high: float
    count: int
    same_label: bool
    scores: np.ndarray
    ids: np.ndarray

    def __init__(self, low: float, high: float, count: int, same_label: bool) -> None:
        self.low, self.high, self.count, self.same_label = low, high, count, same_label
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def settled_above(self) -> float:
        """Only a score of at least this can still change the result."""
        return max(self.low, self.scores[-1] if len(self.scores) == self.count else -math.inf)

    def take(self, scores: np.ndarray, ids: np.ndarray, same: np.ndarray) -> None:
        fits = (same == self.same_label) & (scores >= self.settled_above) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate((self.scores, scores[fits])), np.concatenate((self.ids, ids[fits]))
            best = np.lexsort((ids, -scores))[: self.count]
            self.scores, self.ids = scores[best], ids[best]


class Cells:
    """A part of the table, sorted by cell."""

    def __init__(self, rows: pd.DataFrame, centres: list[np.ndarray]) -> None:
        rows = rows.sort_values(["first", "second"])
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = stacked(rows["vector"], sum(c.shape[1] for c in centres))
        self.centres, self.halves = centres, np.cumsum([0, *(c.shape[1] for c in centres)])
        codes = [rows[name].to_numpy() for name in ("first", "second")]
        self.ends = np.searchsorted(codes[0] * CENTRES + codes[1], np.arange(CENTRES * CENTRES + 1))
        self.radii = []
        for half, code in enumerate(codes):
            far = np.full(len(centres[half]), -math.inf)
            np.maximum.at(far, code, np.linalg.norm(self.half(self.vectors, half) - centres[half][code], axis=1))
            self.radii.append(far)

    def half(self, vectors: np.ndarray, half: int) -> np.ndarray:
        return vectors[..., self.halves[half] : self.halves[half + 1]]

    def by_bound(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Each cell's highest possible score and its rows' places, from the highest on."""
        bounds, order = [], []
        for half, (centres, far) in enumerate(zip(self.centres, self.radii)):
            part = self.half(query, half)
            bound = np.where(far < 0, -math.inf, centres @ part + np.linalg.norm(part) * np.maximum(far, 0))
            order.append(np.argsort(-bound)[: int((far >= 0).sum())])
            bounds.append(bound[order[-1]].tolist())
        heap = [(-(bounds[0][0] + bounds[1][0]), 0, 0)] if bounds[0] else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = order[0][i] * CENTRES + order[1][j]
            yield -bound, self.ends[cell], self.ends[cell + 1]
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-(bounds[0][i] + bounds[1][j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-(bounds[0][i + 1] + bounds[1][0]), i + 1, 0))

    def search(self, anchor: int, label: object, query: np.ndarray, wants: list[Want]) -> None:
        held, size = [], 0

        def settle() -> None:
            places = np.concatenate([np.arange(start, end) for start, end in held])
            places = places[self.ids[places] != anchor]
            scores = products(self.vectors[places], query)
            for want in wants:
                want.take(scores, self.ids[places], self.labels[places] == label)

        slack = 1e-9 * (1 + np.linalg.norm(query) * max(1.0, *(np.abs(c).max(initial=0) for c in self.centres)) * len(query))
        for bound, start, end in self.by_bound(query):
            if size >= ROWS_AT_ONCE:
                settle()
                held, size = [], 0
            if bound + slack < min(want.settled_above for want in wants):
                break
            if end > start:
                held.append((start, end))
                size += end - start
        if held:
            settle()


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Whole-number inner products, exact also where floating point isn't."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < EXACT:
        return (vectors @ query).astype(np.int64)
    return np.array([sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors], np.int64)


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; short ones end in zeros."""
    table = np.zeros((len(vectors), width))
    for row, vector in zip(table, vectors):
        row[: len(vector)] = vector
    return table


def fit_centres(sample: np.ndarray, rounds: int = 10) -> np.ndarray:
    """At most ``CENTRES`` means of near rows, started from rows spread over the sample."""
    centres = np.unique(sample, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(CENTRES, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_centres(sample, centres)
        for i in np.unique(nearest):
            centres[i] = sample[nearest == i].mean(axis=0)
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    A vector's components are multiplied by ``scale`` and rounded down;
    scores are inner products of these whole numbers, and equal ones rank by
    id. A negative scores from ``low_percent`` to ``high_percent`` of the
    positive's score. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    ``is_anchor`` is a condition on the table's columns. Rows with a null id,
    label, vector or component, or one that is not finite, take no part, nor
    do vectors so long that scores could pass 64 bits. Of rows with one id, the greatest by label and vector counts. Short vectors
    end in zeros. Other columns are ignored. An anchor without positives, and
    an empty table, have no result.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    square = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & finite & (square < 2.0**63)).select(
        F.col(row_id).cast("long").alias("id"), F.struct(F.col(label).alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row")
    )
    rows = stage(rows.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"), "vectors")
    count, width, anchors = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if("anchor")).first()
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(max(count, 1))) < SAMPLE).limit(2 * SAMPLE).select("vector")
    width = max(width or 0, 2)
    known = stacked(sample.toPandas()["vector"], width)
    known = known if len(known) else np.zeros((1, width))
    centres = [fit_centres(known[:, : width // 2]), fit_centres(known[:, width // 2 :])]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = stacked(batch["vector"], width)
            yield batch.assign(first=nearest_centres(table[:, : width // 2], centres[0]), second=nearest_centres(table[:, width // 2 :], centres[1]))

    kind = vectors.schema[label].dataType.simpleString()
    placed = rows.select("id", "label", "vector").mapInPandas(place, f"id bigint, label {kind}, vector array<bigint>, first int, second int")
    parts, blocks = (max(1, math.ceil(n / at_once)) for n, at_once in ((count, PART_ROWS), (anchors, ANCHORS_AT_ONCE)))
    index = stage(placed.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")), "cells")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    asked = rows.where("anchor").select(block, F.col("id").alias("anchor_id"), "label", "vector")

    def search(asked: DataFrame, wants: Callable[[pd.Series], dict[int, Want]]) -> DataFrame:
        """What each part of the table has for each anchor: ``anchor_id, positive_id, id, score``."""

        def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(rows) and len(asked):
                cells = Cells(rows, centres)
                for anchor, query in zip(asked.itertuples(), stacked(asked["vector"], width)):
                    wanted = wants(anchor)
                    cells.search(anchor.anchor_id, anchor.label, query, list(wanted.values()))
                    found += [(anchor.anchor_id, key, i, s) for key, want in wanted.items() for i, s in zip(want.ids, want.scores)]
            return pd.DataFrame(found, columns=["anchor_id", "positive_id", "id", "score"])

        every_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        every_part = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        both = every_block.groupBy("part", "block").cogroup(every_part.groupBy("part", "block"))
        return both.applyInPandas(run, "anchor_id bigint, positive_id bigint, id bigint, score bigint")

    def best(found: DataFrame, count: int, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    same = search(asked, lambda anchor: {0: Want(-math.inf, math.inf, positives, True)})
    chosen = stage(best(same, positives, "anchor_id").select("anchor_id", F.col("id").alias("positive_id"), "score"), "positives")
    windows = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))

    def others(anchor) -> dict[int, Want]:
        return {
            p["positive_id"]: Want(-(-low_percent * p["score"] // 100), high_percent * p["score"] // 100, negatives, False)
            for p in anchor.positives
        }

    apart = best(search(asked.join(windows, "anchor_id"), others), negatives, "anchor_id", "positive_id")
    scores = chosen.withColumnRenamed("score", "positive_score")
    return apart.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Language identification in two steps: the family, then the language in it.

Texts are counts of byte trigrams. Linear support vector machines, one for
each pair, first choose among language families, then among the languages of
the chosen family, so each one only separates what is left to tell apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.session import stage

#: ISO 639-1 codes by family; a language in none of them is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "an ca co es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Uralic": "et fi hu se",
    "Turkic": "az kk ky tk tr tt uz",
    "Indo-Aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "Iranian": "fa ku ps tg",
    "Semitic": "am ar he mt ti",
    "Dravidian": "kn ml ta te",
    "Malayo-Polynesian": "id jv mg mi ms su tl",
}
UNKNOWN = "und"
FEATURES = 2048
BYTES_AT_ONCE = 1 << 20
#: Lower case for A-Z; every other ASCII character but a-z becomes a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def features(text: str) -> np.ndarray:
    """Hashed counts of a whole text's byte trigrams: square roots, of length 1."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data) - 2, BYTES_AT_ONCE):
        part = data[start : start + BYTES_AT_ONCE + 2].astype(np.uint32)
        grams = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    counts[(0x202020 * 2654435761 & 0xFFFFFFFF) >> 21] = 0  # white space only
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass
class Machines:
    """A linear support vector machine for each pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Machines:
        classes = sorted(set(labels))
        pairs = [separate(rows[labels == a], rows[labels == b]) for a, b in combinations(classes, 2)]
        return cls(classes, np.array(pairs, np.float32).reshape(-1, FEATURES + 1))

    def choose(self, row: np.ndarray) -> tuple[str, float]:
        """The class with most pairs won, then the widest margins, and how sure its pairs are."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        won, sure = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        margins = self.weights[:, :-1] @ row + self.weights[:, -1]
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins):
            chance = 1 / (1 + np.exp(-4 * margin))
            won[a if margin > 0 else b] += 1
            sure[a] += chance
            sure[b] += 1 - chance
        best = int(np.lexsort((sure, won))[-1])
        return self.classes[best], float(sure[best] / (len(self.classes) - 1))


def separate(first: np.ndarray, second: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights and offset of the squared-hinge machine that is positive on ``first``.

    Both classes count alike, however many rows each has.
    """
    rows = np.concatenate((first, second)).astype(np.float64)
    rows = np.hstack((rows, np.ones((len(rows), 1))))
    signs = np.repeat([1.0, -1.0], (len(first), len(second)))
    shares = np.repeat([0.5 / len(first), 0.5 / len(second)], (len(first), len(second)))
    weights, ahead, speed = np.zeros(rows.shape[1]), np.zeros(rows.shape[1]), 1.0
    for _ in range(steps):  # accelerated gradient steps; rows have a squared length of 2
        short = np.maximum(0, 1 - signs * (rows @ ahead))
        moved = ahead - (penalty * ahead - 2 * rows.T @ (shares * signs * short)) / (4 + penalty)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, weights, speed = moved + (speed - 1) / faster * (moved - weights), moved, faster
    return weights


@dataclass
class LanguageModel:
    families: Machines
    languages: dict[str, Machines]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families.classes or next(filter(str.isalpha, text), None) is None:
            return UNKNOWN, 0.0
        row = features(text)
        family, family_sure = self.families.choose(row)
        language, sure = self.languages[family].choose(row)
        return language, family_sure * sure


def train(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 400) -> LanguageModel:
    """Fit the machines on up to ``per_language`` different texts of each language.

    The sample is drawn by hash and is all that reaches the driver: at most
    8 KB for each text in it. Rows with a null text or language are not used.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    rows = rows.where(F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text"))
    order = Window.partitionBy("language").orderBy("hash")
    chosen = rows.select("language", "hash").distinct().withColumn("n", F.row_number().over(order))
    chosen = stage(chosen.where(F.col("n") <= per_language).drop("n"), "language-sample")
    sample = rows.join(chosen, ["language", "hash"], "left_semi").dropDuplicates(["language", "hash"])

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())

    found = sample.select("language", counted("text").alias("row")).orderBy("language", "hash").toPandas()
    table = np.array([np.frombuffer(r, np.float32) for r in found["row"]]).reshape(-1, FEATURES)
    known = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    languages = found["language"].to_numpy(str)
    families = np.array([known.get(code, code) for code in languages], str)
    return LanguageModel(
        Machines.fit(table, families),
        {f: Machines.fit(table[families == f], languages[families == f]) for f in sorted(set(families))},
    )


def identify(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter is ``und`` with score 0, as is
    every text if nothing was learned.
    """

    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["language", "score"])

    return F.pandas_udf(predicted, "language string, score double")(text)

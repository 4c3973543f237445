"""N-gram language model with interpolated modified Kneser-Ney smoothing.

Words and runs of up to ``order`` words are counted over all training texts
and kept as sorted arrays of hashes in files, split into shards whose number
follows the size of the training text. Workers map the files into memory and
look up what their documents hold, so a worker's own memory does not grow
with the model. A run's row also has what follows the run, so that contexts
need no files of their own.

The folder of the model has to be one that all machines mount, as
``spark.checkpoint.dir`` usually is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.packed_counts import RECORD, Table, load, read_records, records, row_keys, save, save_table
from mirrorkit.session import new_work_dir

#: Ends every text and precedes every first word; no word holds white space.
END = b"\n"
CHARS_AT_ONCE = 1 << 22
SHARD_BYTES = 1 << 23
#: A worker maps at most so many files at once; Linux allows 65,530 maps by default.
MAPPED_FILES = 3 << 14


@dataclass
class Model:
    """Where a trained model lies, and its totals."""

    folder: str
    shard_bits: int
    tokens: int = 0
    words: int = 0
    order: int = 2
    #: For runs of one word, of two, and so on.
    discounts: list[list[float]] = field(default_factory=list)
    pair_types: int = 0
    unseen_share: float = 1.0

    def shard(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.shard_bits)


def runs(codes: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """For each token a row of itself, last, and those before it in its text; ends stand before the first."""
    place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    return np.stack([np.where(place >= back, np.roll(codes, back), codes[-1]) for back in range(order - 1, -1, -1)], axis=1)


def token_chunks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' tokens, a bounded number of characters at once: the distinct tokens' hashes,
    each token's position among them, and where each text starts."""
    tokens: list[bytes] = []
    starts: list[int] = []
    chars = 0
    for text in texts:
        starts.append(len(tokens))
        tokens += (text or "").encode().lower().split()
        tokens.append(END)
        chars += len(text or "")
        if chars >= CHARS_AT_ONCE:
            yield *_distinct(tokens), np.array(starts)
            tokens, starts, chars = [], [], 0
    if tokens:
        yield *_distinct(tokens), np.array(starts)


def _distinct(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    column = np.empty(len(tokens), object)
    column[:] = tokens
    codes, words = pd.factorize(column)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), codes


def train(texts: DataFrame, text: str = "text", order: int = 2) -> Model:
    """Count runs of up to ``order`` words (2 at least) in all rows (null: an empty text) and store the model."""
    if order < 2:
        raise ValueError(f"an order of {order}: words need at least one word before them")
    spark = texts.sparkSession
    texts = texts.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = new_work_dir(spark, "language-model")
    if "://" in folder.removeprefix("file://"):
        raise ValueError(f"workers map the model's files into memory: {folder} is not a mounted folder")
    model = Model("/" + folder.removeprefix("file:").lstrip("/"), max(1, math.ceil(math.log2(size / SHARD_BYTES + 1))), order=order)
    _count_words(texts, model)
    if model.tokens:
        _count_runs(texts, model)
    return model


def _count_words(texts: DataFrame, model: Model) -> None:
    """Store each word's count and its number, small for frequent words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (chunk for batch in batches for chunk in token_chunks(batch["text"]))
        yield from records(((h, np.bincount(codes)[:, None]) for h, codes, _ in chunks), model.shard)

    def store(group: pd.DataFrame) -> pd.DataFrame:
        shard = int(group["shard"].iloc[0])
        hashes, counts = read_records(group)
        numbers = np.empty(len(hashes), np.int64)
        numbers[np.argsort(-counts[:, 0], kind="stable")] = (np.arange(len(hashes)) << model.shard_bits) + shard
        small = (values.astype(np.min_scalar_type(values.max())) for values in (numbers, counts[:, 0]))
        save(model.folder, f"words-{shard}", hashes, *small)
        return pd.DataFrame({"words": [len(hashes)], "tokens": [counts.sum()]})

    stored = texts.mapInPandas(count, RECORD).groupBy("shard").applyInPandas(store, "words bigint, tokens bigint")
    words, tokens = stored.agg(F.sum("words"), F.sum("tokens")).first()
    model.words, model.tokens = words or 0, tokens or 0


def _count_runs(texts: DataFrame, model: Model) -> None:
    """Store, from the longest runs to single words, how often each occurs or after how many words, and what follows it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = opened(model)

        def found():
            for hashes, codes, starts in (chunk for batch in batches for chunk in token_chunks(batch["text"])):
                words = lookup.words(hashes)[0][runs(codes, starts, model.order)]
                yield row_keys(words), np.insert(words, 0, 1, axis=1)

        yield from records(found(), model.shard, model.order)

    def store(length: int):
        def stored(group: pd.DataFrame) -> pd.DataFrame:
            keys, sums = read_records(group, length)
            save_table(model.folder, f"runs{length}-{group['shard'].iloc[0]}", keys, sums[:, :-length], model.shard_bits)
            return pd.concat([pd.DataFrame(columns=["shard", "columns"]), *(_shorter(sums, model, length) if length > 1 else ())])

        return stored

    counted = texts.mapInPandas(count, RECORD)
    for length in range(model.order, 0, -1):
        counted = counted.groupBy("shard").applyInPandas(store(length), RECORD)
    counted.agg(F.count("*")).first()

    repeats = _repeats(texts, model)
    model.discounts = [discounts(repeats[length][:4]) for length in range(1, model.order + 1)]
    once, twice, *_, kinds = repeats[1]
    model.pair_types = repeats[2][4]
    model.unseen_share = float(np.dot(model.discounts[0][1:], [once, twice, kinds - once - twice]) / model.pair_types)


def _shorter(sums: np.ndarray, model: Model, length: int) -> Iterator[pd.DataFrame]:
    """For runs with a count: one more word before the run without its first word; and after the
    run without its last word, the count, and whether it is 1, 2 or more."""
    seen = sums[sums[:, 0] > 0]
    counts, words = seen[:, 0], seen[:, -length:]
    before, none = np.ones_like(counts), np.zeros_like(counts)

    # Apart, since columns that are the same throughout take no room.
    for values, part in (
        ([before, none, none, none, none], words[:, 1:]),
        ([none, counts, counts == 1, counts == 2, counts > 2], words[:, :-1]),
    ):
        yield from records(iter([(row_keys(part), np.concatenate((np.stack(values, axis=1), part), axis=1))]), model.shard, length - 1)


def _repeats(texts: DataFrame, model: Model) -> dict[int, list[int]]:
    """For each length, how many runs occur once, twice, three and four times, and at all."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = opened(model)
        for shard in (shard for batch in batches for shard in batch["id"]):
            for length in range(1, model.order + 1):
                if table := lookup.table(length, shard):
                    times = np.bincount(table.codes, minlength=len(table.rows))
                    counts = table.rows[:, 0]
                    repeats = [*(times[counts == k].sum() for k in range(1, 5)), times[counts > 0].sum()]
                    yield pd.DataFrame([[length, *repeats]], columns=["length", *columns])

    columns = ["once", "twice", "thrice", "four_times", "kinds"]
    shards = texts.sparkSession.range(1 << model.shard_bits)
    found = shards.mapInPandas(count, ", ".join(f"{c} bigint" for c in ["length", *columns]))
    return {row[0]: list(row[1:]) for row in found.groupBy("length").agg(*map(F.sum, columns)).collect()}


def discounts(repeats: tuple[int, ...]) -> list[float]:
    """What is taken off counts of 0, 1, 2 and over 2, by how many keys occur one to four times."""
    one, two = repeats[:2]
    share = one / (one + 2 * two) if one else 0.5
    taken = (k - (k + 1) * share * repeats[k] / repeats[k - 1] if repeats[k - 1] else k * share for k in (1, 2, 3))
    return [0.0, *(min(max(d, 0.05 * k), 0.95 * k) for k, d in enumerate(taken, 1))]


class Lookup:
    """A model's arrays, mapped into memory when first needed."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.known_words = lru_cache(MAPPED_FILES // 4)(lambda shard: load(model.folder, f"words-{shard}"))
        self.table = lru_cache(MAPPED_FILES - MAPPED_FILES // 4)(self._table)

    def _table(self, length: int, shard: int) -> Table | None:
        try:
            return Table(self.model.folder, f"runs{length}-{shard}", self.model.shard_bits)
        except FileNotFoundError:  # nothing fell into this shard
            return None

    def _by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Places of the keys of each shard."""
        order = np.argsort(keys)
        found, starts = np.unique(self.model.shard(keys[order]), return_index=True)
        return zip(found.tolist(), np.split(order, starts[1:]))

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number (-1: unknown) and count."""
        numbers, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for shard, at in self._by_shard(hashes) if self.model.tokens else ():
            try:
                known, known_numbers, known_counts = self.known_words(shard)
            except FileNotFoundError:
                continue
            place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            same = known[place] == hashes[at]
            at, place = at[same], place[same]
            numbers[at], counts[at] = known_numbers[place], known_counts[place]
        return numbers, counts

    def runs(self, words: np.ndarray) -> np.ndarray:
        """The row of each run of word numbers; zeros for those unknown."""
        length = words.shape[1]
        keys, inverse = np.unique(row_keys(words), return_inverse=True)
        rows = np.zeros((len(keys), 1 if length == self.model.order else 5), np.int64)
        for shard, at in self._by_shard(keys):
            if table := self.table(length, shard):
                known, values = table.find(keys[at])
                rows[at[known]] = values
        return rows[inverse]

    def score(self, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        model = self.model
        numbers, counts = self.words(hashes)
        base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
        chance = np.full(len(codes), model.unseen_share / (model.words + 1))
        words = numbers[runs(codes, starts, model.order)]
        for length in range(1, model.order + 1 if model.tokens else 1):
            if length > 1:  # what precedes a token is the run that ends at the token before, or only ends
                after = np.roll(rows[:, 1:], 1, axis=0)
                after[starts] = self.runs(np.full((1, length - 1), numbers[codes[-1]]))[0, 1:]
            rows = self.runs(words[:, model.order - length :]) if length > 1 else self.runs(numbers[:, None])[codes]
            taken = np.array(model.discounts[length - 1])
            repeats = rows[:, 0]
            direct = repeats - taken[np.minimum(repeats, 3)]
            if length == 1:
                chance += direct / model.pair_types
                continue
            known = after[:, 0] > 0
            chance[known] = (direct[known] + after[known, 1:] @ taken[1:] * chance[known]) / after[known, 0]
        return {
            "n_tokens": np.diff(starts, append=len(codes)),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64)[codes], starts),
            "base_score": np.add.reduceat(base[codes], starts),
            "score": np.add.reduceat(np.log10(chance), starts),
        }


_OPEN: dict[str, Lookup] = {}


def opened(model: Model) -> Lookup:
    """This worker's lookup of the model; a stage before may have seen it half trained."""
    if (found := _OPEN.get(model.folder)) is None or found.model != model:
        _OPEN.clear()
        found = _OPEN[model.folder] = Lookup(model)
    return found


def score(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text: one row per input row, with its id.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in
    training. ``score`` is the text's log10 probability under the model,
    ``base_score`` under single-word frequencies with 0.1 added to each
    count, ``perplexity`` the model's per token. A null text is an empty
    one: only its end is scored.
    """
    kind = documents.schema[doc_id].dataType
    # As text, since pandas would turn a column of integers and nulls into inexact floats.
    rows = documents.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = opened(model)
        for batch in batches:
            at = 0
            for hashes, codes, starts in token_chunks(batch["text"]):
                out = pd.DataFrame(lookup.score(hashes, codes, starts))
                out.insert(0, "id", batch["id"].iloc[at : at + len(starts)].to_numpy())
                at += len(starts)
                yield out

    scored = rows.mapInPandas(run, "id string, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(
        F.col("id").cast(kind).alias(doc_id), *scored.columns[1:], F.expr("pow(10, -score / n_tokens)").alias("perplexity")
    )

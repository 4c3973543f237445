"""Removing passages that repeat an earlier document, line by line.

A passage is a run of lines with enough words; blank lines do not interrupt
it. Every document is cut into its shortest passages, and those that an
earlier document has are deleted: any longer one is made of them. Documents
that share a line are also aligned with patience diff, which finds passages
from which lines were left out. Each document is compared with the first
holder only, so that no group of documents is ever paired with itself.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.session import stage


#: An odd number, whose powers tell apart the places in a passage.
BASE = 0x9E3779B97F4A7C15


def remove_repeated_lines(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 5, rare_holders: int = 64
) -> DataFrame:
    """Delete passages that an earlier document (smaller id) already has.

    Returns the input's columns, ``text`` without the deleted lines, and
    ``removed_lines``, their positions from 0 (empty: nothing was deleted).
    Lines are compared without outer white space. A passage has at least
    ``min_words`` words, and one earlier document has all its lines in this
    order; shorter ones stay. Blank lines inside a
    deleted passage go with it, and so do those between it and the text's
    start or end. Repeats within one document stay.

    A document that more than ``rare_holders`` others repeat is copied, so
    that each copy is aligned with about so many; the result is the same.

    Rows with one id and one text are one document, and treated alike. A null
    id comes before all others; a null text has no lines and stays null.
    """
    given = [c for c in documents.columns if c != "removed_lines"]
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(line, r"[\t\r]", " ")))
    rows = documents.where(F.col(text).isNotNull()).select(
        key.alias("doc"),
        F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(lines, lambda line: F.when(line == "", 0).otherwise(F.size(F.split(line, " +")))).alias("words"),
    )
    unique = stage(rows.dropDuplicates(["doc"]), "distinct-documents")
    parts = F.array_distinct(F.concat("lines", _passage_keys(min_words)("lines", "words")))
    held = stage(unique.select("doc", F.explode(parts).alias("part")), "document-passages")
    shared = stage(
        held.groupBy("part").agg(F.count("*").alias("holders"), F.min("doc").alias("first")).where("holders > 1"), "shared-passages"
    )
    later = stage(held.join(shared, "part").where("doc != first"), "repeated-passages")

    copies = F.ceil(F.max("holders") / rare_holders)
    pairs = later.groupBy("doc", "first").agg(copies.alias("copies"))
    pairs = pairs.select("doc", "first", F.pmod(F.xxhash64("doc"), "copies").alias("copy"))
    earlier = shared.groupBy("first").agg(copies.alias("copies")).join(unique.withColumnRenamed("doc", "first"), "first")
    earlier = earlier.select("first", F.col("lines").alias("first_lines"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    # A line that is a passage by itself needs no alignment.
    short = unique.where(F.exists("words", lambda n: (n > 0) & (n < min_words)))
    aligned = pairs.join(short, "doc").join(earlier, ["first", "copy"])
    runs = aligned.select("doc", _align(min_words)("first_lines", "lines", "words").alias("places"), F.lit(None).cast("bigint").alias("part"))
    found = runs.union(later.select("doc", F.lit(None).cast("array<int>").alias("places"), "part")).groupBy("doc").agg(
        F.flatten(F.collect_list("places")).alias("places"), F.collect_list("part").alias("parts")
    )
    stays = found.join(unique, "doc").select("doc", _without_passages(min_words)("places", "parts", "lines", "words").alias("stays"))
    stays = stage(stays.where(F.array_contains("stays", False)), "kept-lines")

    whole = documents.select(*(F.col(c).alias(f"given_{i}") for i, c in enumerate(given)), key.alias("doc"))
    body = F.col(f"given_{given.index(text)}")
    kept = F.array_join(F.filter(F.split(body, "\n"), lambda _, i: F.get("stays", i)), "\n")
    removed = F.filter(F.sequence(F.lit(0), F.size("stays") - 1), lambda i: ~F.get("stays", i))
    return whole.join(stays, "doc", "left").select(
        *(
            (F.when(F.col("stays").isNotNull(), kept).otherwise(body) if c == text else F.col(f"given_{i}")).alias(c)
            for i, c in enumerate(given)
        ),
        F.when(F.col("stays").isNotNull(), removed).otherwise(F.array().cast("array<int>")).alias("removed_lines"),
    )


def passages(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest passages from each line on and up to each line: starts, ends and keys.

    ``words`` has the full lines' numbers of words. Together these passages
    cover every longer one. The key of a single line is its own hash.
    """
    total = np.concatenate(([0], np.cumsum(words, dtype=np.int64)))
    count, least = len(lines), max(min_words, 1)
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, "right") - 1
    from_here, to_here = np.flatnonzero(ends <= count), np.flatnonzero(starts >= 0)
    starts, ends = np.concatenate((from_here, starts[to_here])), np.concatenate((ends[from_here], to_here + 1))
    powers, inverse = (np.cumprod(np.array([1, *[b] * count], np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.asarray(lines, np.int64).view(np.uint64) * powers[:-1])))
    return starts, ends, ((sums[ends] - sums[starts]) * inverse[starts]).view(np.int64)


def _passage_keys(min_words: int):
    @F.pandas_udf("array<bigint>")
    def keys(lines: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([passages(own, n[n > 0], min_words)[2] for own, n in zip(lines, words)])

    return keys


def _align(min_words: int):
    """Places, among a document's full lines, of passages that the first one has in this order."""

    @F.pandas_udf("array<int>")
    def places(ones: pd.Series, others: pd.Series, words: pd.Series) -> pd.Series:
        out = []
        for first, second, lengths in zip(ones, others, words):
            common = np.zeros(len(second), bool)
            common[common_places(first.tolist(), second.tolist())] = True
            lengths = lengths[lengths > 0]
            for start, end in np.flatnonzero(np.diff(common, prepend=False, append=False)).reshape(-1, 2):
                common[start:end] = lengths[start:end].sum() >= min_words
            out.append(np.flatnonzero(common))
        return pd.Series(out)

    return places


def common_places(first: list, second: list) -> list[int]:
    """Places in ``second`` of what patience diff finds in both, in one order.

    Parts without a line that both have just once get a plain diff.
    """
    places: list[int] = []
    open_parts = [(0, len(first), 0, len(second))]
    while open_parts:
        a, a_end, b, b_end = open_parts.pop()
        while a < a_end and b < b_end and first[a] == second[b]:
            places.append(b)
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and first[a_end - 1] == second[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            places.append(b_end)
        anchors = _anchors(first, a, a_end, second, b, b_end)
        if not anchors:
            places += [b + place for place in longest_common(first[a:a_end], second[b:b_end])]
        for here, there in zip([(a, b), *anchors], [*anchors, (a_end, b_end)]):
            if anchors and here[0] < there[0] and here[1] < there[1]:
                open_parts.append((here[0], there[0], here[1], there[1]))
    return places


def _anchors(first: list, a: int, a_end: int, second: list, b: int, b_end: int) -> list[tuple[int, int]]:
    """The longest series, rising in both parts, of lines that each part has just once."""
    times, others = Counter(first[a:a_end]), Counter(second[b:b_end])
    at = {second[i]: i for i in range(b, b_end)}
    pairs = [(i, at[x]) for i, x in enumerate(first[a:a_end], a) if times[x] == 1 and others.get(x) == 1]
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for n, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [place], [n]
    series, n = [], piles[-1] if piles else -1
    while n >= 0:
        series.append(pairs[n])
        n = before[n]
    return series[::-1]


def longest_common(first: list, second: list) -> list[int]:
    """Places in ``second`` of a longest common subsequence.

    A row of its table is one number, with a zero bit for each place of
    ``second`` at which the length grows.
    """
    at: dict = {}
    for place, line in enumerate(second):
        at[line] = at.get(line, 0) | 1 << place
    every = (1 << len(second)) - 1
    table = [every]
    for line in first:
        if line in at:
            row = table[-1]
            both = row & at[line]
            table.append((row + both | row - both) & every)
    places, row, place = [], len(table) - 1, len(second) - 1
    while row and place >= 0:
        if table[row] >> place & 1:
            place -= 1
        elif table[row - 1] >> place & 1:
            places.append(place)
            row, place = row - 1, place - 1
        else:
            row -= 1
    return places


def _without_passages(min_words: int):
    """Which lines of a document stay."""

    @F.pandas_udf("array<boolean>")
    def stay(places: pd.Series, parts: pd.Series, lines: pd.Series, words: pd.Series) -> pd.Series:
        out = []
        for found, repeated, own, lengths in zip(places, parts, lines, words):
            full = lengths > 0
            starts, ends, keys = passages(own, lengths[full], min_words)
            known = np.isin(keys, repeated)
            size = len(own) + 1
            gone = np.cumsum(np.bincount(starts[known], minlength=size) - np.bincount(ends[known], minlength=size))[:-1] > 0
            gone[np.asarray(found, np.int64)] = True
            around = np.concatenate(([True], gone, [True]))
            before = np.cumsum(full)
            out.append(~(around[before] & (full | around[before + 1])))
        return pd.Series(out)

    return stay

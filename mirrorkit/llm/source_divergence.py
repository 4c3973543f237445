"""How far the word use of each source is from that of others in the same language.

Words are counted by 64-bit digests, so no text is shuffled for the many
rare ones. A first reading counts the documents that have a word, for each
language; a second one counts the frequent words for each source and takes
their texts. The least
and the greatest text of a digest tell whether several words share it;
such a digest is split, and its words are counted by their text.

All shares are whole billionths, so results do not depend on the order of
additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorkit.session import stage

CHARS_AT_ONCE = 1 << 22
#: So many different terms are counted in a task before their numbers are handed on.
TERMS_AT_ONCE = 400_000
#: A word is a run of ASCII letters and characters beyond ASCII; capitals A to Z count as small letters.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SHARES = 1_000_000_000
#: Added to each count, so that a word which a source lacks has a share too.
ADDED = 5
ROWS_AT_ONCE = 20_000
MARK_BITS = 24
SOURCES_AT_ONCE = 128
TERM = ["digest", "variant"]


def divergences(documents: DataFrame, min_docs: int = 30, top_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """Compare the sources (``lang``, ``source``, ``text``) of each language with each other and with the language.

    Only terms in at least ``min_docs`` documents of a language count.
    Returns ``lang, source, part, item, value, rank``. In part ``pair``,
    ``value`` is the summed difference of all terms' shares between the
    source and the source ``item``. In part ``term``, ``item`` is one of the
    ``top_terms`` terms whose share in the source most exceeds that in the
    language, by ``value``. Ranks start with the greatest value; ties go by
    ``item``.

    Nulls count as empty texts. A source without terms is compared like any
    other. Repeated rows count each. An empty table has no result. Other
    columns are ignored.
    """
    docs = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts, texts = _frequent_terms(docs, min_docs, digest_bits)
    in_lang = Window.partitionBy("lang")
    sizes = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("size"), F.count("*").alias("rows"))
    terms = counts.select("lang", *TERM).distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = stage(
        groups.fillna(0, ["size", "terms", "rows"]).select(
            *(c for c in groups.columns if c != "rows"),
            (F.floor(F.sum("rows").over(in_lang) / ROWS_AT_ONCE) + 1).cast("int").alias("parts"),
            (F.row_number().over(in_lang.orderBy("source")) - 1).alias("number"),
            F.count("*").over(in_lang).alias("sources"),
            _share(F.lit(0), F.col("size"), F.col("terms")).alias("absent"),
        ),
        "sources",
    )
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("occurrences", "size", "terms"))
    pairs = _source_distances(groups, shares)
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionAll(
        _typical_terms(groups, shares, texts, top_terms)
    )


def _share(count: Column | str, size: Column | str, terms: Column | str) -> Column:
    """A term's share in billionths, rounded down, and one; null where there are no terms."""
    whole = F.lit(SHARES).cast("decimal(10,0)") * (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")
    size, terms = (F.col(c) if isinstance(c, str) else c for c in (size, terms))
    above = whole + F.lit(SHARES * ADDED).cast("decimal(12,0)")
    below = (size + ADDED * terms).cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", above, below) + 1)


def _frequent_terms(docs: DataFrame, min_docs: int, digest_bits: int) -> tuple[DataFrame, DataFrame]:
    """``lang, source, digest, variant, occurrences`` of frequent terms, and the text of each digest and variant."""
    groups = ["lang", "source"]

    def frequent(term: list[str], **options) -> DataFrame:
        docs_with = _count(docs, ["lang"], digest_bits, once=True, **options).groupBy("lang", *term).agg(F.sum("number").alias("docs"))
        return docs_with.where(F.col("docs") >= min_docs).drop("docs")

    def occurrences(term: list[str], **options) -> DataFrame:
        return _count(docs, groups, digest_bits, **options).groupBy(*groups, *term).agg(F.sum("number").alias("occurrences"))

    known = stage(frequent(["digest"]), "frequent-digests")
    found = stage(occurrences(["digest", "term"], marks=_marks(known), texts="apart"), "digests")
    by_digest = stage(found.where("term IS NULL").drop("term").join(known, ["lang", "digest"], "left_semi"), "terms")
    seen = found.where("term IS NOT NULL").join(known, "digest", "left_semi")
    texts = stage(seen.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("other")), "texts")
    shared = texts.where("term <> other").select("digest")
    counts, texts = by_digest.withColumn("variant", F.lit(0)), texts.select("digest", F.lit(0).alias("variant"), "term")
    counts = counts.select(*groups, *TERM, "occurrences")
    if shared.isEmpty():
        return counts, texts
    options = {"marks": _marks(shared), "texts": "each"}
    common = frequent(["digest", "term"], **options).join(shared, "digest", "left_semi")
    by_text = stage(occurrences(["digest", "term"], **options).join(common, ["lang", "digest", "term"], "left_semi"), "split-terms")
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("term"))
    variants = stage(by_text.select("digest", "term").distinct().select("digest", variant.alias("variant"), "term"), "variants")
    split = by_text.join(variants, ["digest", "term"]).select(*counts.columns)
    return counts.join(shared, "digest", "left_anti").select(*counts.columns).unionAll(split), texts.join(
        shared, "digest", "left_anti"
    ).unionAll(variants)


def _digests(terms: list[bytes], bits: int) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _count(
    docs: DataFrame, groups: list[str], bits: int, once: bool = False, marks: np.ndarray | None = None, texts: str | None = None
) -> DataFrame:
    """``groups, digest, term, number``: how often each term occurs in parts of each group, or ``once`` in how many documents.

    ``marks`` leaves out nearly all terms whose digest is not among those marked.
    The text of a term is null, unless ``texts`` is ``each``, or ``apart``: then rows
    of number 0 give each text about once in a task, whatever the number of groups.
    """

    def rows(counts: dict[tuple, Counter], named: set[bytes]) -> Iterator[pd.DataFrame]:
        sizes = [len(terms) for terms in counts.values()]
        terms = list(chain.from_iterable(counts.values()))
        numbers = np.fromiter(chain.from_iterable(found.values() for found in counts.values()), np.int64, len(terms))
        digests = _digests(terms, bits)
        marked = np.arange(len(terms)) if marks is None else np.flatnonzero(_marked(digests, marks))
        group = np.repeat(np.arange(len(sizes)), sizes)[marked]
        names = {name: np.array([key[i] for key in counts], object)[group] for i, name in enumerate(groups)}
        term = [terms[i].decode() for i in marked] if texts == "each" else None
        yield pd.DataFrame(names | {"digest": digests[marked], "term": term, "number": numbers[marked]})
        if texts == "apart":
            new = list({terms[i] for i in marked} - named)
            named.update(new)
            yield pd.DataFrame(dict.fromkeys(groups, "") | {"digest": _digests(new, bits), "term": [term.decode() for term in new], "number": 0})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, named = defaultdict(Counter), set()
        for batch in batches:
            ends = batch["text"].str.len().cumsum() // CHARS_AT_ONCE
            for _, part in batch.groupby(ends.to_numpy()):
                for group, found in part.groupby(groups)["text"]:
                    terms = (text.encode().translate(WORD_BYTES).split() for text in found)
                    counts[group].update(chain.from_iterable(map(set, terms) if once else terms))
                if sum(map(len, counts.values())) > TERMS_AT_ONCE:
                    yield from rows(counts, named)
                    counts.clear()
                if len(named) > TERMS_AT_ONCE:
                    named.clear()
        if counts:
            yield from rows(counts, named)

    schema = "".join(f"{name} string, " for name in groups) + "digest bigint, term string, number bigint"
    return docs.select(*groups, "text").mapInPandas(count, schema)


def _marked(digests: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = (digests.view(np.uint64) >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _marks(digests: DataFrame) -> np.ndarray:
    """A bit for each beginning (24 bits) that a digest has: two megabytes, however many digests there are."""
    place = F.shiftrightunsigned("digest", 64 - MARK_BITS)
    parts = digests.groupBy(F.floor(place / 32768).alias("part")).agg(F.bitmap_construct_agg(place % 32768).alias("bits"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in parts.collect():
        marks[row["part"] * 4096 : (row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return marks


def _source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for all pairs of sources of a language.

    Terms that neither source has differ by the same amount each, so only the others
    are gone through: in parts by digest, and for a bounded number of sources at once.
    """
    tile = F.floor(F.col("number") / SOURCES_AT_ONCE).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / SOURCES_AT_ONCE).cast("int")))

    def dealt(rows: DataFrame, part: Column, *columns: str | Column) -> DataFrame:
        rows = rows.select("lang", part.alias("part"), tile.alias("tile"), other.alias("other"), "number", *columns)
        return rows.select("lang", "part", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "number", *columns[-3:])

    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    names = ["digest", "variant", "share"]
    heads = groups.where("terms > 0").withColumns({"digest": F.lit(None).cast("long"), "variant": F.lit(None).cast("int"), "share": F.col("absent")})
    rows = dealt(heads, every, *names).unionAll(dealt(shares, F.pmod(F.xxhash64(*TERM), "parts").cast("int"), *names))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        heads = rows[rows["digest"].isna()].sort_values("number")
        numbers, absent = heads["number"].to_numpy(), heads["share"].to_numpy(np.int64)
        first, second = (np.flatnonzero(numbers // SOURCES_AT_ONCE == rows[side].iloc[0]) for side in ("low", "high"))
        rows = rows[rows["digest"].notna()]
        term = rows.groupby(TERM).ngroup().to_numpy()
        order = np.argsort(term, kind="stable")
        term, source, share = term[order], np.searchsorted(numbers, rows["number"].to_numpy()[order]), rows["share"].to_numpy(np.int64)[order]
        apart = np.abs(absent[first, None] - absent[second])
        sums = np.zeros_like(apart)
        for start in range(0, term[-1] + 1 if len(term) else 0, 4096):
            low, high = np.searchsorted(term, [start, start + 4096])
            table = np.tile(absent, (min(4096, term[-1] + 1 - start), 1))
            table[term[low:high] - start, source[low:high]] = share[low:high]
            for i, column in enumerate(first):
                sums[i] += np.abs(table[:, column, None] - table[:, second]).sum(axis=0) - len(table) * apart[i]
        one, two = np.meshgrid(numbers[first], numbers[second], indexing="ij")
        keep = one < two
        return pd.DataFrame({"one": one[keep], "two": two[keep], "more": sums[keep]})

    def with_lang(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return compare(rows).assign(lang=key[0])[["lang", "one", "two", "more"]]

    more = rows.groupBy("lang", "part", "low", "high").applyInPandas(with_lang, "lang string, one int, two int, more bigint")
    more = more.groupBy("lang", "one", "two").agg(F.sum("more").alias("more"))
    one = groups.select("lang", "source", "number", "absent", "terms")
    two = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("item_number"), F.col("absent").alias("item_absent"))
    pairs = one.join(two, "lang").where("number <> item_number")
    pairs = pairs.withColumns({"one": F.least("number", "item_number"), "two": F.greatest("number", "item_number")})
    value = F.col("terms") * F.abs(F.col("absent") - F.col("item_absent")) + F.col("more")
    return pairs.join(more, ["lang", "one", "two"], "left").select("lang", "source", "item", F.coalesce(value, F.lit(0)).cast("long").alias("value"))


def _typical_terms(groups: DataFrame, shares: DataFrame, texts: DataFrame, top: int) -> DataFrame:
    """The terms whose share in a source most exceeds that in its language."""
    sizes = groups.groupBy("lang").agg(F.sum("size").alias("lang_size"))
    overall = shares.groupBy("lang", *TERM).agg(F.sum("occurrences").alias("all"), F.first("terms").alias("terms")).join(sizes, "lang")
    overall = overall.select("lang", *TERM, _share("all", "lang_size", "terms").alias("usual"))
    above = shares.join(overall, ["lang", *TERM]).withColumn("value", F.col("share") - F.col("usual")).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Ties stay until their texts are known, as these decide between them.
    best = above.select("lang", "source", *TERM, "value", F.rank().over(by_value).alias("rank")).where(F.col("rank") <= top)
    named = best.drop("rank").join(texts, TERM).withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "term")))
    return named.where(F.col("rank") <= top).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority of that bit over the
hashes of a text's word shingles, so texts that share most shingles differ in
few bits. Documents whose fingerprints differ in at most ``max_distance``
bits are linked, and linked documents form a group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.llm.components import connected_components
from mirrorkit.session import stage

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles, repeats included.

    A text with fewer words than a shingle is one shingle; one without words
    (or null) has fingerprint 0. Words are what ASCII white space separates.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        count = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(count)), "<u8", count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (bigint, the unsigned value's two's complement)."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents.withColumn("fingerprint", simhash(text))


def near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of its group. Rows with a null id
    belong to groups but never name them; a group of such rows only has a
    null ``component_id``. Repeated rows and equal texts are one fingerprint
    and so one group. An empty table gives an empty result.
    """
    prints = stage(
        with_fingerprint(documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text", shingle_words).select(
            "id", "fingerprint"
        ),
        "fingerprints",
    )
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = fingerprint_links(distinct.select("fingerprint"), max_distance, bucket_limit)
    groups = stage(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint-groups")
    lowest = (
        distinct.join(groups, "fingerprint").groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    linked = groups.join(lowest, "component").select("fingerprint", "component_id")
    alone = distinct.join(groups, "fingerprint", "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))
    labels = stage(linked.union(alone), "fingerprint-labels")
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints exactly as all close pairs would.

    The 64 bits are cut into ``2 * max_distance`` blocks. At most
    ``max_distance`` of them hold the differing bits of a close pair, so the
    pair agrees on some choice of the other half: fingerprints meet on every
    such choice, and each bucket of up to ``bucket_limit`` members is
    verified by Hamming distance. A fuller bucket is cut again in the same
    way over the bits its members do not share, which halves them each time
    and so ends with small buckets. A bucket yields fewer links than it has
    members: a tree for each of its connected parts, never all pairs.
    """
    spark = fingerprints.sparkSession
    choices = F.array(*(F.lit(_signed(part)) for part in _halves(ALL_BITS, max_distance)))
    members = fingerprints.select("fingerprint", F.explode(choices).alias("part"))
    found = None
    while True:
        members = members.select("fingerprint", "part", F.col("fingerprint").bitwiseAND(F.bitwise_not("part")).alias("block"))
        sizes = stage(members.groupBy("part", "block").count().where("count > 1"), "block-sizes")
        small = members.join(sizes.where(F.col("count") <= bucket_limit), ["part", "block"], "left_semi")
        buckets = small.groupBy("part", "block").agg(F.collect_list("fingerprint").alias("members"))
        links = stage(buckets.select(F.explode(_verify(max_distance)("members")).alias("a", "b")).distinct(), "links")
        found = links if found is None else found.union(links)
        full = sizes.where(F.col("count") > bucket_limit)
        if full.isEmpty():
            break
        wide = [row.part for row in full.select("part").distinct().collect()]
        cut = [(part, _signed(half)) for part in wide for half in _halves(part & ALL_BITS, max_distance)]
        again = members.join(full, ["part", "block"], "left_semi").withColumnRenamed("part", "wide")
        members = again.join(F.broadcast(spark.createDataFrame(cut, "wide bigint, part bigint")), "wide")
        members = stage(members.select("fingerprint", "part").distinct(), "full-blocks")
    return found.distinct()


def _halves(free: int, max_distance: int) -> list[int]:
    """Every choice of ``max_distance`` out of twice as many blocks of the set bits of ``free``."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    count = min(2 * max_distance, len(bits))
    blocks = [sum(bits[i * len(bits) // count : (i + 1) * len(bits) // count]) for i in range(count)]
    return [sum(chosen) for chosen in combinations(blocks, min(max_distance, count))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _verify(max_distance: int):
    @F.pandas_udf("map<bigint,bigint>")
    def forest(buckets: pd.Series) -> pd.Series:
        return pd.Series([near_forest(np.asarray(members, np.int64), max_distance) for members in buckets])

    return forest


def near_forest(members: np.ndarray, max_distance: int) -> dict[int, int]:
    """A spanning forest, child to parent, of the graph that joins members at most ``max_distance`` bits apart."""
    parents: dict[int, int] = {}
    rest = members
    while rest.size:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            parent = reached.pop()
            close = np.bitwise_count((rest ^ parent).view(np.uint64)) <= max_distance
            if close.any():
                children = rest[close].tolist()
                parents.update(dict.fromkeys(children, int(parent)))
                reached.extend(children)
                rest = rest[~close]
    return parents

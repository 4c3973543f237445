import random
import re
from collections import Counter, defaultdict

import pytest

from mirrorkit.llm.source_divergence import _count, divergences

COLUMNS = "doc_id bigint, text string, lang string, source string, digest string, rank int"


def plain(rows, min_docs, top):
    """The same results from dictionaries."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small)
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        sources = {s: c for (known, s), c in counts.items() if known == lang}

        def shares(count):
            below = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // below for t in kept}

        usual, of = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in of.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in of.items() if o != s]
            terms = [(usual[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    random.seed(11)
    words = ["Über", "über", "a", "B", "b", "x1y", "naïve", "日本", "Z", "[c]", "\u0085", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [
        (" ".join(random.choices(words, [random.random() ** (s + 1) for _ in words], k=random.randint(0, 40))), lang, f"s{s}")
        for lang in ("en", "de") for s in range(5) for _ in range(12)
    ]
    odd = [(None, None, None), ("", "en", "empty"), ("1 2 3", "xx", "a"), (None, "xx", "b"), ("w\u0000a " * 20000, "en", "s1"), ("a b", "en", None)]
    return rows + odd + rows[:3] * 4


@pytest.mark.parametrize("bits", [64, 3])
def test_equal_to_dictionaries_also_when_terms_share_digests(spark, bits):
    rows = made_up_rows()
    given = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], COLUMNS).repartition(4)
    found = sorted(tuple(r) for r in divergences(given, min_docs=4, top_terms=6, digest_bits=bits).collect())
    assert found == plain(rows, 4, 6)


def test_many_sources_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("mirrorkit.llm.source_divergence.SOURCES_AT_ONCE", 2)
    monkeypatch.setattr("mirrorkit.llm.source_divergence.ROWS_AT_ONCE", 40)
    rows = made_up_rows()
    given = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], COLUMNS)
    found = sorted(tuple(r) for r in divergences(given, min_docs=4, top_terms=6).collect())
    assert found == plain(rows, 4, 6)


def test_an_empty_table(spark):
    assert divergences(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_task_hands_on_each_word_once_however_long_its_texts(spark):
    texts = ["often " * 800_000 + rare for rare in ("one", "two", "two")]
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string").coalesce(1)
    found = _count(docs, ["lang"], 64, once=True).select("number").collect()
    assert sorted(row["number"] for row in found) == [1, 2, 3]

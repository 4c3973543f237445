import math
import random
from collections import Counter, defaultdict

from mirrorkit.llm import language_model
from mirrorkit.llm.language_model import discounts

END = "\n"


def tokens(text):
    return (text or "").lower().split() + [END]


def plain_model(texts):
    """Interpolated modified Kneser-Ney over pairs, from dictionaries."""
    words = Counter(w for t in texts for w in tokens(t))
    pairs = Counter(p for t in texts for p in zip([END, *tokens(t)], tokens(t)))
    kinds = Counter(w for _, w in pairs)
    after = defaultdict(list)
    for (v, _), n in pairs.items():
        after[v].append(n)
    repeats = lambda counts: [sum(n == k for n in counts.values()) for k in range(1, 5)]
    for_pairs, for_words = discounts(repeats(pairs)), discounts(repeats(kinds))

    def chance(before, word):
        spared = sum(for_words[min(n, 3)] for n in kinds.values()) / len(pairs)
        single = (kinds[word] - for_words[min(kinds[word], 3)]) / len(pairs) + spared / (len(words) + 1)
        if not after[before]:
            return single
        total, n = sum(after[before]), pairs[before, word]
        return (n - for_pairs[min(n, 3)]) / total + sum(for_pairs[min(m, 3)] for m in after[before]) / total * single

    return words, chance


def test_scores_equal_a_plain_model(spark):
    random.seed(4)
    texts = [" ".join(random.choices([f"w{i}" for i in range(40)], [1 / (i + 1) for i in range(40)], k=random.randint(0, 60))) for _ in range(120)]
    words, chance = plain_model(texts)
    assert math.isclose(sum(chance("w0", w) for w in [*words, "new"]), 1, rel_tol=1e-9)
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    asked = [*texts[:20], None, "", "W1 w2 unseen w3", "unseen " * 3]
    rows = spark.createDataFrame([((1 << 60) + i if i else None, t) for i, t in enumerate(asked)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in language_model.score(rows, model).collect()}
    total = sum(words.values())
    assert model.tokens == total and model.words == len(words)
    for i, text in enumerate(asked):
        row, said = found[(1 << 60) + i if i else None], tokens(text)
        assert (row.n_tokens, row.n_known) == (len(said), sum(w in words for w in said))
        assert math.isclose(row.base_score, sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in said), rel_tol=1e-9)
        assert math.isclose(row.score, sum(math.log10(chance(v, w)) for v, w in zip([END, *said], said)), rel_tol=1e-5)


def test_without_training_text(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    model = language_model.train(none)
    row = language_model.score(spark.createDataFrame([(1, "a b")], none.schema), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)
    assert language_model.score(none, model).count() == 0


def plain_chance(texts, order):
    """Interpolated modified Kneser-Ney of any order, from dictionaries."""
    padded = [[END] * (order - 1) + tokens(t) for t in texts]
    levels = [Counter(tuple(t[i : i + order]) for t in padded for i in range(len(t) - order + 1))]
    while len(levels) < order:
        levels.append(Counter(run[1:] for run in levels[-1]))
    words = {w for t in texts for w in tokens(t)}
    taken = [discounts([sum(n == k for n in level.values()) for k in range(1, 5)]) for level in levels]

    def chance(run):
        level, less = levels[order - len(run)], taken[order - len(run)]
        after = [n for known, n in level.items() if known[:-1] == run[:-1]]
        lower = chance(run[1:]) if len(run) > 1 else 1 / (len(words) + 1)
        if not after:
            return lower
        return (level[run] - less[min(level[run], 3)] + sum(less[min(n, 3)] for n in after) * lower) / sum(after)

    return words, chance


def test_longer_runs(spark):
    random.seed(5)
    texts = [" ".join(random.choices("abcdef", k=random.randint(0, 25))) for _ in range(60)]
    asked = [*texts[:8], "a b new c a b", "", "a"]
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
    for order in (3, 4):
        words, chance = plain_chance(texts, order)
        assert math.isclose(sum(chance((*"abc"[: order - 1], w)) for w in [*words, "new"]), 1, rel_tol=1e-9)
        model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), order=order)
        for row in language_model.score(rows, model).collect():
            said = [END] * (order - 1) + tokens(asked[row.doc_id])
            expected = sum(math.log10(chance(tuple(said[i : i + order]))) for i in range(len(said) - order + 1))
            assert math.isclose(row.score, expected, rel_tol=1e-5)

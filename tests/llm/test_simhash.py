import random
from collections import Counter
from itertools import combinations

import xxhash

from mirrorkit.llm.components import connected_components
from mirrorkit.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text, width=3):
    """The definition, bit by bit."""
    words, word = [], ""
    for char in (text or "") + " ":
        if char in " \t\n\v\f\r":
            words += [word] * bool(word)
            word = ""
        else:
            word += char.lower() if "A" <= char <= "Z" else char
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest member reachable from each node, by plain relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_fingerprint_follows_its_definition():
    random.seed(1)
    texts = [None, "", " \t\n", "one", "Two words", "  is\x1cno space", "É stays É", "a " * 500]
    texts += [" ".join(random.choices("alpha Beta gamma delta eps".split(), k=random.randint(1, 80))) for _ in range(50)]
    assert [fingerprint(t, 3) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_connect_what_all_close_pairs_connect(spark):
    random.seed(2)
    prints = {random.getrandbits(64) for _ in range(200)}
    for centre in random.sample(sorted(prints), 5):
        prints |= {centre ^ sum(1 << b for b in random.sample(range(40), random.randint(1, 5))) for _ in range(60)}
    signed = [p - (p >> 63 << 64) for p in prints]
    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    for limit in (4096, 40):  # with the small limit, full buckets are cut again
        links = [tuple(r) for r in fingerprint_links(table, 3, limit).collect()]
        assert set(map(frozenset, links)) <= set(map(frozenset, close))
        assert groups(signed, links) == groups(signed, close)


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base + " more"), (9, None), (7, ""), (7, ""), (None, base), (None, None), (11, "else entirely")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as fingerprint", "2 as component_id")
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates(table).collect())
    assert found == Counter([(5, 3), (3, 3), (None, 3), (9, 7), (7, 7), (7, 7), (None, 7), (11, 11)])
    assert near_duplicates(table.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    random.seed(3)
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7), (8, 7)]
    edges += [(random.randint(1000, 1200), random.randint(1000, 1200)) for _ in range(150)]
    random.shuffle(edges)
    table = spark.createDataFrame([*edges, (None, 5), (5, None), edges[0]], "a int, b int")
    found = {r.node: r.component for r in connected_components(table).collect()}
    assert found == groups({n for e in edges for n in e}, edges)
    assert connected_components(table.limit(0)).count() == 0

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from mirrorkit.llm.exact_dedup import exact_duplicates


def test_groups_equal_a_plain_grouping(spark):
    rows = [(i, f"text {i % 7}" if i % 3 else "the same") for i in range(90)]
    rows += [(200, "A"), (201, "a"), (202, "a "), (203, None), (204, ""), (205, "x" * 40 + "1"), (206, "x" * 40 + "2")]
    rows += [(300, "again"), (300, "again"), (None, "again"), (None, "no id"), (None, "no id"), (89, "the same")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0 as hash", "0 as prefix")
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        best = max((i for i in ids if i is not None), default=None)
        place = ids.index(best)
        digest = sha256(text.encode()).hexdigest()
        expected += [(i, best, len(ids), n == place, digest) for n, i in enumerate(ids)]
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    for many in (1000, 5):  # with the small limit, frequent texts are summed up
        assert order(exact_duplicates(table, keep="largest", many_copies=many).collect()) == order(expected)


def test_smallest_id_normalised_content_and_no_rows(spark):
    table = spark.createDataFrame([(2, "Big"), (1, "big"), (3, "small")], "doc_id int, text string")
    found = exact_duplicates(table, content=F.lower("text")).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in found} == {1, 3}
    assert exact_duplicates(table.limit(0)).count() == 0

import random

from mirrorkit.llm.line_dedup import common_places, longest_common, remove_repeated_lines


def line(n):
    return f"this is the unique line number {n}"


def run(spark, rows, **options):
    table = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as first", "2 as doc", "3 as removed_lines")
    return sorted(((r.doc_id, r.text, r.removed_lines) for r in remove_repeated_lines(table, **options).collect()), key=repr)


def test_passages_go_from_later_documents(spark):
    own = [line(n) for n in range(40)]
    rows = [
        (1, "\n".join(own[:6])),
        (2, "\n".join([own[10], *own[1:4], own[11]])),
        (3, "\n".join(["short", own[20], "", " " + own[2] + "\r", own[21]])),
        (4, "short\n" + own[22]),
        (5, "\n".join(own[:6])),
        (6, "\n".join([own[30], own[30]])),
    ]
    for holders in (64, 1):  # with the small limit, every shared line counts as frequent
        assert run(spark, rows, rare_holders=holders) == [
            (1, rows[0][1], []),
            (2, f"{own[10]}\n{own[11]}", [1, 2, 3]),
            (3, "\n".join(["short", own[20], "", own[21]]), [3]),
            (4, rows[3][1], []),
            (5, "", [0, 1, 2, 3, 4, 5]),
            (6, rows[5][1], []),
        ]


def test_odd_rows(spark):
    rows = [(7, line(1)), (7, line(1)), (None, line(2)), (8, line(2)), (9, None), (10, ""), (10, "\n\n")]
    expected = [(7, line(1), []), (7, line(1), []), (None, line(2), []), (8, "", [0]), (9, None, []), (10, "", []), (10, "\n\n", [])]
    assert run(spark, rows) == sorted(expected, key=repr)
    assert run(spark, []) == []


def test_alignment_keeps_one_order():
    assert sorted(common_places(list("abcdef"), list("xbcyef"))) == [1, 2, 4, 5]
    assert len(common_places(list("abc"), list("cab"))) == 2
    random.seed(7)
    for _ in range(300):
        first, second = (random.choices("abcdefgh", k=random.randint(0, 12)) for _ in range(2))
        places = common_places(first, second)
        rest = iter(first)
        assert len(set(places)) == len(places) and all(second[p] in rest for p in sorted(places))


def test_parts_without_unique_lines_get_a_plain_diff():
    assert sorted(common_places(list("xabab"), list("ababy"))) == [0, 1, 2, 3]
    random.seed(8)
    for _ in range(300):
        first, second = (random.choices("abcd", k=random.randint(0, 12)) for _ in range(2))
        longest = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
        for i, a in enumerate(first):
            for j, b in enumerate(second):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        places = longest_common(first, second)
        rest = iter(first)
        assert len(places) == longest[-1][-1] and all(second[p] in rest for p in sorted(places))


def test_every_passage_of_an_earlier_document_goes(spark):
    a, b, c, d = (line(n) for n in range(4))
    rows = [(1, f"{a}\n{b}\n{a}"), (2, f"{c}\n{b}\n{d}"), (3, f"{b}\n{a}\n{b}\nown words of the third one"), (4, f"{d}\n{c}\n{d}\n{a}")]
    for holders in (64, 1):
        found = run(spark, rows, rare_holders=holders)
        assert [r[1] for r in found] == [rows[0][1], f"{c}\n{d}", "own words of the third one", ""]


def test_short_lines_go_however_many_documents_have_them(spark):
    menu = "Home page\n\nAll news\n\nContact"
    swapped, gap, apart = "Contact\n\nAll news\n\nHome page", "Home page\nContact\nAll news", "All news\n\nown\n\nHome page\nContact"
    for copies in (2, 70):
        rows = [(n, f"{line(n)}\n{menu}\n\n{line(-n)}") for n in range(copies)]
        rows += [(100, swapped), (101, gap), (102, apart), (103, f"{menu}\n{menu}"), (104, "Home page\n" + line(104))]
        for holders in (64, 1):
            found = {r[0]: r[1] for r in run(spark, rows, rare_holders=holders)}
            assert found[0] == rows[0][1]
            assert all(found[n] == f"{line(n)}\n\n{line(-n)}" for n in range(1, copies))
            assert [found[n] for n in range(100, 105)] == [swapped, gap, apart, "", rows[-1][1]]


def test_a_passage_with_a_line_left_out(spark):
    rows = [(1, "one two\nthree four\nfive six seven"), (2, "one two\nfive six seven"), (3, "one two\nown\nfive six seven")]
    assert [r[1] for r in run(spark, rows)] == [rows[0][1], "", rows[2][1]]

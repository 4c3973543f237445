import random

from pyspark.sql import functions as F

from mirrorkit.llm import chat_format as chat

COLUMNS = "tree int, message int, parent int, role string, text string, score double"


def test_best_branch_of_random_trees(spark):
    random.seed(5)
    rows = []
    for tree in range(30):
        for message in range(random.randint(1, 25)):
            parent = random.choice([None, *range(max(0, message - 3), message)]) if message else None
            rows.append((tree, message, parent, "user", f"{tree}.{message}", random.choice([None, 0.0, 1.0, 2.5])))
    by_tree = {}
    for row in rows:
        by_tree.setdefault(row[0], {})[row[1]] = row
    expected = {}
    for tree, messages in by_tree.items():
        answered = {m[2] for m in messages.values()}
        paths = []
        for leaf in set(messages) - answered:
            path = [leaf]
            while (above := messages[path[-1]][2]) is not None:
                path.append(above)
            paths.append((-sum(messages[m][5] or 0 for m in path) / len(path), leaf, path[::-1]))
        for branch, (_, _, path) in enumerate(sorted(paths)[:2], 1):
            expected[tree, branch] = path
    found = {}
    for r in chat.best_branches(spark.createDataFrame(rows, COLUMNS), 2).orderBy("place").collect():
        found.setdefault((r.tree, r.branch), []).append(r.message)
    assert found == expected


def test_circles_have_no_conversation_and_lost_parents_start_one(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (2, 5, 4, "user", "c", 0.0), (3, 1, 1, "user", "d", 0.0)]
    assert [(r.tree, r.message, r.place) for r in chat.best_branches(spark.createDataFrame(rows, COLUMNS)).collect()] == [(2, 5, 1)]


def test_turns_and_spans_survive_control_strings(spark):
    random.seed(6)
    parts = [*chat.CONTROL, "\\", "|", "<", "turn|>", chat.TURN, chat.TEXT, chat.END, "\n", "é", "x"]

    def forged():
        """Made up: what might end a turn or start another."""
        return random.choice([None, "".join(random.choices(parts, k=random.randint(0, 9)))])

    turns = [[(random.choice(["assistant", forged()]), forged()) for _ in range(random.randint(1, 20))] for _ in range(80)]
    rows = [(c, i, *turn) for c, own in enumerate(turns) for i, turn in enumerate(own)]
    tree = chat.linear_tree(spark.createDataFrame(rows, "conv int, turn int, role string, text string"), "conv", "turn", "role", "text")
    found = chat.format_conversations(tree).collect()
    assert len(found) == len(turns)
    for row in found:
        said = [(role, chat.unescape(row.formatted[a:b])) for role, a, b in chat.parse(row.formatted)]
        assert said == [(role or "", text or "") for role, text in turns[row.tree]]
        own = [chat.unescape(row.formatted[a:b]) for a, b in row.loss_spans]
        assert own == [text or "" for role, text in turns[row.tree] if role == "assistant"]
        inside = row.formatted.replace(chat.TURN, "").replace(chat.TEXT, "").replace(chat.END, "")
        assert not any(word in inside for word in chat.CONTROL)


def test_repeated_null_and_empty_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (None, 0, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv int, turn int, role string, text string")
    shape = ("conv", "turn", "role", "text")
    read = chat.read_back(chat.format_conversations(chat.linear_tree(table, *shape)))
    assert {(r.tree, r.n_turns, r.loss_chars) for r in read.collect()} == {(1, 3, 0), (None, 1, 1)}
    assert chat.format_conversations(chat.linear_tree(table.where(F.lit(False)), *shape)).count() == 0

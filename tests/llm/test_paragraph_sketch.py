import random

import numpy as np

from mirrorkit.llm.paragraph_sketch import CELLS, Sketch, compare, differing, digests, paragraphs


def test_peeling_recovers_what_differs():
    random.seed(8)
    for common, one, other in ((0, 0, 0), (500, 1, 0), (50, 4, 5), (10, 300, 40), (0, 2000, 2000)):
        keys = [random.getrandbits(64) for _ in range(common + one + other)]
        first, second = np.array(keys[: common + one], np.uint64), np.array(keys[:common] + keys[common + one :], np.uint64)
        found = [side.tolist() for side in differing(first, second)]
        assert found == [sorted(keys[common : common + one]), sorted(keys[common + one :])]
    assert (Sketch.of(first, CELLS) - Sketch.of(second, CELLS)).peel() is None


def test_paragraphs_leave_nothing_out():
    for text in ("", "a", "One. Two!\n\nThree", "word " * 500, "x" * 999, ". . .\n\n", " a  b " * 60 + "end."):
        assert "".join(paragraphs(text)).replace(" ", "") == text.replace(" ", "")
    text = " ".join(f"w{i}" for i in range(2000))
    assert len(np.setxor1d(digests(text), digests(text.replace("w1000 ", "changed ")))) <= 4


def test_likeness(spark):
    text = " ".join(f"Sentence number {i} says {i * i}." for i in range(100))
    half = text[: len(text) // 2]
    rows = [(text, text), (text, half), (text, None), (None, ""), ("same. same. same.", "same. same."), ("a", "b")]
    table = spark.createDataFrame(rows, "one string, other string")
    found = [r.c for r in table.select(compare("one", "other", "one").alias("c")).collect()]
    likeness = [r.likeness[0] for r in found]
    assert likeness[0] == 1 and 0.6 < likeness[1] < 0.7 and likeness[2:4] == [0, 1] and 0 < likeness[4] < 1 and likeness[5] == 0
    assert [r.fingerprints[0] == r.fingerprints[1] for r in found] == [True, False, False, True, False, False]
    assert all(r.fingerprints[0] == r.fingerprints[2] and r.likeness[1] == 1 for r in found)
    assert len(found[2].removed[0]) == 100 and found[2].added[0] == []

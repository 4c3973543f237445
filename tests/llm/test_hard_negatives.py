import math

import numpy as np
from pyspark.sql import functions as F

from mirrorkit.llm import hard_negatives
from mirrorkit.llm.hard_negatives import mine

COLUMNS = "vec_id bigint, embedding array<float>, label int, rank int, anchor string"


def plain(rows, positives, negatives):
    """The same results by comparing all rows."""
    kept = [
        (i, [math.floor(float(np.float32(x)) * 256) for x in v], label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, v, label in kept:
        if i % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in kept if j != i)
        for positive, j, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:negatives]
            out += [(i, j, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(fit, 1)]
    return sorted(out)


def made_up_rows():
    random = np.random.default_rng(5)
    middle = random.normal(size=(4, 12))
    rows = [(i, (middle[i % 4] + random.normal(size=12) * 0.7).tolist(), int(random.integers(4))) for i in range(400)]
    ties = [(1000 + i, rows[i % 3][1], i % 2) for i in range(30)]
    odd = [(2000, None, 1), (2001, [0.0] * 12, None), (2010, [math.nan] * 12, 1), (2020, [None] * 12, 1), (None, [1.0] * 12, 1),
           (2030, [math.inf] * 12, 1), (2040, [0.0] * 12, 2), (2050, [1.0], 2), (2060, [], 2)]
    return rows + ties + odd


def found(spark, rows, **options):
    given = spark.createDataFrame([(*row, 1, "x") for row in rows], COLUMNS).repartition(3)
    return sorted(tuple(r) for r in mine(given, F.col("vec_id") % 10 == 0, **options).collect())


def test_equal_to_comparing_all_rows(spark):
    rows = made_up_rows()
    assert found(spark, rows + rows[:5]) == plain(rows, 5, 10)


def test_many_parts_that_stop_early(spark, monkeypatch):
    for name, value in (("PART_ROWS", 90), ("ANCHORS_AT_ONCE", 20), ("ROWS_AT_ONCE", 8)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_rows()
    assert found(spark, rows, positives=2, negatives=3) == plain(rows, 2, 3)


def test_large_components_stay_exact(spark):
    rows = [(i, [4e6 + i, -4e6, float(i)], i % 2) for i in range(24)]
    assert found(spark, [*rows, (100, [1e12, 0.0, 0.0], 1)]) == plain(rows, 5, 10)


def test_an_empty_table_and_one_row(spark):
    assert found(spark, []) == []
    assert found(spark, [(10, [1.0, 2.0], 1)]) == []

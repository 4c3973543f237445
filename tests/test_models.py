"""Duration quantiles against a brute-force ranking, and the duration model on a known line."""

import math

from pyspark.sql import functions as F

from mirrorkit.operators import ledger as L
from mirrorkit.operators import run_model as RM
from mirrorkit.sources.tables import Store


def test_quantiles_are_observed_durations_at_their_rank(spark, sf001):
    ledger = L.run_ledger(Store(spark, sf001).events)
    got = {r["sync_type"]: r for r in L.approx_run_duration_quantiles(ledger).collect()}
    durations = (
        ledger.where(F.col("completion_time").isNotNull())
        .select("sync_type", L.duration_seconds(F.col("started_time"), F.col("completion_time")).alias("d"))
        .collect()
    )
    by_mode = {}
    for r in durations:
        by_mode.setdefault(r["sync_type"], []).append(r["d"])
    assert set(got) == set(by_mode)
    for mode, values in by_mode.items():
        values.sort()
        n = len(values)
        assert got[mode]["runs"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[mode][col]
            assert value in values
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 1)


def test_duration_model_recovers_a_line(spark):
    # Made-up runs whose durations follow 30 s + 2 ms per row exactly.
    rows = [("incremental", float(v), 30.0 + 0.002 * v) for v in range(0, 50000, 2500)]
    rows += [("full", float(v), 5.0 + 0.0001 * v) for v in range(0, 900000, 100000)]
    features = spark.createDataFrame(rows, "sync_type string, volume double, duration double")
    model = {r["sync_type"]: r for r in RM.fit_duration_model(features).collect()}
    assert abs(model["incremental"]["intercept_seconds"] - 30.0) < 1e-6
    assert abs(model["incremental"]["seconds_per_row"] - 0.002) < 1e-9
    assert abs(model["full"]["seconds_per_row"] - 0.0001) < 1e-9
    assert model["incremental"]["rmse_seconds"] < 1e-6
    predicted = RM.predict(spark.createDataFrame([("incremental", 1000.0)], "sync_type string, volume double"), RM.fit_duration_model(features))
    assert abs(predicted.first()["predicted_seconds"] - 32.0) < 1e-6


def test_change_volumes_are_never_negative(spark, sf001):
    store = Store(spark, sf001)
    features = RM.run_features(L.run_ledger(store.events), store.changes)
    assert features.where(F.col("volume") < 0).count() == 0
    assert features.where(F.col("sync_type") == "linked").where(F.col("volume") != 0).count() == 0

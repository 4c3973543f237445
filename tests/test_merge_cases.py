"""Net changes and merges on small tables built here, including edge cases and laws."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirrorkit.operators import changes as C
from mirrorkit.operators.merge import merge, merge_counts
from mirrorkit.schema import CHANGE_SCHEMA, PAYLOAD, PAYLOAD_SCHEMA

BASE_SCHEMA = "table_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYLOAD_SCHEMA.fields)
TS = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def payload(rec_id, holder, **extra):
    row = {c: None for c in PAYLOAD}
    row.update(rec_id=rec_id, holder=holder, **extra)
    return row


def base_df(spark, rows):
    data = [(1, *[payload(k, h)[c] for c in PAYLOAD]) for k, h in rows]
    return spark.createDataFrame(data, BASE_SCHEMA)


def feed_df(spark, changes):
    data = []
    for kind, key, holder, version in changes:
        p = payload(key, holder)
        data.append((1, *[p[c] for c in PAYLOAD], kind, version, TS + dt.timedelta(hours=version)))
    return spark.createDataFrame(data, CHANGE_SCHEMA)


def keys_df(spark):
    return spark.createDataFrame([(1, ["rec_id"])], "table_id bigint, key_columns array<string>")


def run_merge(spark, base_rows, changes, tie=C.UPSERT_WINS):
    keys = keys_df(spark)
    base = C.keyed(base_df(spark, base_rows), keys)
    net = C.net_changes(C.keyed(feed_df(spark, changes), keys), tie)
    rows = sorted(
        ((r["rec_id"], r["holder"]) for r in merge(base, net).collect()), key=lambda x: (x[0] is not None, x)
    )
    counts = merge_counts(base, net).collect()
    c = counts[0] if counts else {"num_updated_rows": 0, "num_deleted_rows": 0, "num_inserted_rows": 0}
    return rows, (c["num_updated_rows"], c["num_deleted_rows"], c["num_inserted_rows"])


def test_example_table(spark):
    base = [(1, "a"), (2, "b"), (3, "c")]
    feed = [
        ("update_preimage", 3, "c", 1),
        ("update_postimage", 3, "d", 1),
        ("delete", 1, "a", 2),
        ("insert", 4, "d", 3),
        ("insert", 5, "e", 3),
        ("insert", 6, "f", 3),
    ]
    rows, counts = run_merge(spark, base, feed)
    assert rows == [(2, "b"), (3, "d"), (4, "d"), (5, "e"), (6, "f")]
    assert counts == (1, 1, 3)


EDGE_CASES = [
    ("update pair", [(1, "a")], [("update_preimage", 1, "a", 1), ("update_postimage", 1, "b", 1)], [(1, "b")], (1, 0, 0)),
    ("versions after 0", [(1, "a")], [("insert", 2, "b", 1), ("insert", 3, "c", 2)], [(1, "a"), (2, "b"), (3, "c")], (0, 0, 2)),
    ("insert then delete", [], [("insert", 1, "a", 1), ("delete", 1, "a", 2)], [], (0, 0, 0)),
    ("delete then insert", [(1, "a")], [("delete", 1, "a", 1), ("insert", 1, "b", 2)], [(1, "b")], (1, 0, 0)),
    ("overwrite in one version", [(1, "a")], [("delete", 1, "a", 1), ("insert", 1, "b", 1)], [(1, "b")], (1, 0, 0)),
    ("repeated change row", [], [("insert", 1, "a", 1), ("insert", 1, "a", 1)], [(1, "a")], (0, 0, 1)),
    ("update of a missing key", [], [("update_preimage", 1, "a", 1), ("update_postimage", 1, "b", 1)], [(1, "b")], (0, 0, 1)),
    (
        "update then delete",
        [(1, "a")],
        [("update_preimage", 1, "a", 1), ("update_postimage", 1, "b", 1), ("delete", 1, "b", 2)],
        [],
        (0, 1, 0),
    ),
    ("null key", [(None, "a")], [("update_preimage", None, "a", 1), ("update_postimage", None, "b", 1)], [(None, "b")], (1, 0, 0)),
    ("update to null", [(1, "a")], [("update_preimage", 1, "a", 1), ("update_postimage", 1, None, 1)], [(1, None)], (1, 0, 0)),
    ("empty feed", [(1, "a")], [], [(1, "a")], (0, 0, 0)),
]


@pytest.mark.parametrize("name,base,feed,expected,counts", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_cases(spark, name, base, feed, expected, counts):
    rows, got = run_merge(spark, base, feed)
    assert rows == expected
    assert got == counts


def test_delete_wins_tie_rule(spark):
    rows, counts = run_merge(spark, [(1, "a")], [("delete", 1, "a", 1), ("insert", 1, "b", 1)], C.DELETE_WINS)
    assert rows == []
    assert counts == (0, 1, 0)


def test_conflicting_upserts_are_flagged(spark):
    keys = keys_df(spark)
    feed = feed_df(spark, [("update_postimage", 1, "b", 1), ("update_postimage", 1, "c", 1), ("insert", 2, "x", 1)])
    last = C.last_changes(C.keyed(feed, keys)).collect()
    flags = {r["rec_id"]: r["conflict"] for r in last}
    assert flags == {1: True, 2: False}
    conflicts = C.change_conflicts(C.keyed(feed, keys)).collect()
    assert [(r["rec_id"], r["changes"], r["change_types"]) for r in conflicts] == [(1, 2, ["update_postimage"])]


def test_maps_compare_as_entry_sets(spark):
    # The same map written with its entries in another order is not a change.
    keys = keys_df(spark)
    old = spark.createDataFrame(
        [(1, 1, {"a": "1", "b": "2"})], "table_id bigint, rec_id bigint, attrs map<string,string>"
    )
    new = spark.createDataFrame(
        [(1, 1, {"b": "2", "a": "1"})], "table_id bigint, rec_id bigint, attrs map<string,string>"
    )
    full = [F.lit(None).cast(f.dataType).alias(f.name) for f in PAYLOAD_SCHEMA.fields if f.name not in ("rec_id", "attrs")]
    old = C.keyed(old.select("*", *full), keys)
    new = C.keyed(new.select("*", *full), keys)
    assert C.capture_changes(old, new).count() == 0


table_states = st.dictionaries(st.integers(0, 12), st.sampled_from(["a", "b", "c", None]), max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=table_states, new=table_states)
def test_capture_then_merge_gives_new(spark, old, new):
    keys = keys_df(spark)
    old_k = C.keyed(base_df(spark, sorted(old.items())), keys)
    new_k = C.keyed(base_df(spark, sorted(new.items())), keys)
    captured = C.capture_changes(old_k, new_k).select(
        "table_id",
        *PAYLOAD,
        "_change_type",
        F.lit(1).cast("long").alias("_commit_version"),
        F.lit(TS).cast("timestamp").alias("_commit_timestamp"),
    )
    net = C.net_changes(C.keyed(captured, keys))
    merged = sorted((r["rec_id"], r["holder"]) for r in merge(old_k, net).collect())
    assert merged == sorted(new.items())
    assert C.capture_changes(new_k, new_k).count() == 0


change_lists = st.lists(
    st.tuples(st.sampled_from(["insert", "delete", "update_postimage"]), st.integers(0, 5), st.sampled_from(["a", "b"]), st.integers(1, 4)),
    max_size=10,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=change_lists)
def test_splitting_the_version_range_gives_the_same_replica(spark, changes):
    keys = keys_df(spark)
    base = C.keyed(base_df(spark, [(0, "a"), (1, "b")]), keys)
    feed = C.keyed(feed_df(spark, changes), keys)
    whole = C.last_changes(feed)
    if whole.where("conflict").count() > 0:
        return
    at_once = merge(base, whole.drop("conflict"))
    first = C.net_changes(feed.where("_commit_version <= 2"))
    second = C.net_changes(feed.where("_commit_version > 2"))
    if C.last_changes(feed.where("_commit_version <= 2")).where("conflict").count() > 0:
        return
    stepwise = merge(merge(base, first), second)
    key = lambda r: (r["rec_id"], r["holder"])
    assert sorted(map(key, at_once.collect())) == sorted(map(key, stepwise.collect()))


def test_upserts_conflict_if_a_value_stands_in_another_column(spark):
    columns = {"region": "null", "status": None}, {"region": None, "status": "null"}
    tags = {"tags": ["a", None]}, {"tags": [None, "a"]}
    rows = [(1, *payload(key, None, **extra).values(), "insert", 1, TS) for key, pair in enumerate((columns, tags, (tags[0], tags[0]))) for extra in pair]
    feed = C.keyed(spark.createDataFrame(rows, CHANGE_SCHEMA), keys_df(spark))
    found = {row["k_rec_id"] for row in C.last_changes(feed).where("conflict").collect()}
    assert found == {0, 1} == {row["k_rec_id"] for row in C.conflicting_keys(feed).collect()}

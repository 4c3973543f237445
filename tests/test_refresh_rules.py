"""Each refresh rule on a table built for it; the first matching rule wins."""

import datetime as dt

from mirrorkit.operators.refresh import refresh_report

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
OLD_SCHEMA = '{"type":"struct","fields":[{"name":"id","type":"long"}]}'
NEW_SCHEMA = '{"type":"struct","fields":[{"name":"id","type":"long"},{"name":"name","type":"string"}]}'

# name: (target exists, checkpoint, checkpoint of another table id, keys, versions as (version, has_feed, schema), collision)
CASES = {
    "no_target": (False, 2, False, ["id"], [(v, True, OLD_SCHEMA) for v in range(5)], False),
    "no_checkpoint": (True, None, False, ["id"], [(v, True, OLD_SCHEMA) for v in range(5)], False),
    "no_feed": (True, 2, False, ["id"], [], False),
    "source_recreated": (True, 7, False, ["id"], [(v, True, OLD_SCHEMA) for v in range(5)], False),
    "new_table_id": (True, 2, True, ["id"], [(v, True, OLD_SCHEMA) for v in range(5)], False),
    "no_keys": (True, 4, False, [], [(v, True, OLD_SCHEMA) for v in range(5)], False),
    "up_to_date": (True, 4, False, ["id"], [(v, True, OLD_SCHEMA) for v in range(5)], False),
    "schema_changed": (True, 2, False, ["id"], [(v, True, OLD_SCHEMA if v < 3 else NEW_SCHEMA) for v in range(5)], False),
    "feed_gap": (True, 2, False, ["id"], [(v, v != 3, OLD_SCHEMA) for v in range(5)], False),
    "behind_from_zero": (True, 0, False, ["id"], [(v, True, OLD_SCHEMA) for v in range(5)], False),
    "name_collision": (True, 2, False, ["id"], [(v, True, OLD_SCHEMA) for v in range(5)], True),
}

EXPECTED = {
    "no_target": ("full", "no_target"),
    "no_checkpoint": ("full", "no_checkpoint"),
    "no_feed": ("full", "no_feed"),
    "source_recreated": ("full", "source_recreated"),
    "new_table_id": ("full", "source_recreated"),
    "no_keys": ("full", "no_keys"),
    "up_to_date": ("skip", "up_to_date"),
    "schema_changed": ("full", "schema_changed"),
    "feed_gap": ("full", "feed_gap"),
    "behind_from_zero": ("merge", "behind"),
    "name_collision": ("reject", "name_collision"),
}


def test_every_rule(spark):
    mapping, resolved, checkpoints, versions, targets = [], [], [], [], []
    for table_id, (name, (exists, ckpt, other_id, keys, vers, collides)) in enumerate(CASES.items(), start=1):
        target = f"db.{name}"
        mapping.append(("s", "db", name, table_id, target, "collision" if collides else "ok"))
        resolved.append(("s", "db", name, keys))
        if ckpt is not None:
            checkpoints.append(("s", f"db.{name}", target, ckpt, 999 if other_id else table_id))
        for v, fed, schema in vers:
            versions.append((table_id, v, fed, "WRITE", schema, T0 + dt.timedelta(days=v)))
        if exists:
            targets.append((target,))
    report = refresh_report(
        spark.createDataFrame(mapping, "share string, schema string, table string, table_id bigint, target_table string, status string"),
        spark.createDataFrame(resolved, "share string, schema string, table string, key_columns array<string>"),
        spark.createDataFrame(
            checkpoints, "share string, source_table string, target_table string, checkpoint_version bigint, table_id bigint"
        ),
        spark.createDataFrame(
            versions, "table_id bigint, version bigint, has_feed boolean, operation string, schema_json string, published_at timestamp"
        ),
        spark.createDataFrame(targets, "target_table string"),
    )
    got = {r["source_table"].split(".", 1)[1]: (r["action"], r["reason"]) for r in report.collect()}
    assert got == EXPECTED

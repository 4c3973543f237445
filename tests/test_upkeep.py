"""Audits of replicas and totals kept from changes. All rows are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from helpers import spark_rows
from mirrorkit.operators import changes as C
from mirrorkit.operators.summaries import refresh_totals, totals
from mirrorkit.schema import PAYLOAD, PAYLOAD_SCHEMA


def keyed(spark, *rows, changed=False):
    """Rows of table 1 with the key ``rec_id``: ``rec_id, holder, amount`` and perhaps a change type."""
    kind = "rec_id bigint, holder string, amount decimal(18,2)" + ", _change_type string" * changed
    given = spark.createDataFrame([(r[0], r[1], None if r[2] is None else Decimal(r[2]), *r[3:]) for r in rows], kind)
    others = {f.name: F.lit(None).cast(f.dataType) for f in PAYLOAD_SCHEMA.fields if f.name not in given.columns}
    full = given.withColumns({"table_id": F.lit(1).cast("long"), **others}).select("table_id", *PAYLOAD, *["_change_type"] * changed)
    return C.keyed(full, spark.createDataFrame([(1, ["rec_id"])], "table_id bigint, key_columns array<string>"))


def test_refreshed_totals_equal_totals_taken_afresh(spark):
    base = keyed(spark, (1, "a", 5), (2, "a", None), (3, None, 2), (4, "gone", 1), (5, "A", 7))
    net = keyed(
        spark, (1, "b", 6, "update_postimage"), (3, None, None, "update_postimage"), (4, "gone", 1, "delete"),
        (6, "a ", 9, "insert"), (99, "a", 1, "delete"), changed=True,
    )
    after = keyed(spark, (1, "b", 6), (2, "a", None), (3, None, None), (5, "A", 7), (6, "a ", 9))
    found = refresh_totals(totals(base, "holder"), base, net, "holder")
    left = found.where("rows_after > 0").select("holder", "rows_after", "amounts_after", "amount_after")
    assert sorted(spark_rows(left), key=repr) == sorted(spark_rows(totals(after, "holder")), key=repr)
    gone = found.where("holder = 'gone'").first()
    assert (gone["rows_before"], gone["rows_after"], gone["amount_after"]) == (1, 0, None)

"""Primary-key expressions.

Keys differ per table and are data (an array of column names per
``table_id``), so rows of many tables are processed in one job by masking:
key column ``k_c`` holds ``c`` when ``c`` is one of the table's key columns
and null otherwise. ``(table_id, k_*)`` is then one uniform, null-safe key
for grouping, windows and joins across all tables at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.schema import KEYABLE

KEY_PREFIX = "k_"
KEY_COLUMNS = [KEY_PREFIX + c for c in KEYABLE]


def parse_key_list(col: Column) -> Column:
    """Split a comma-separated key list: trim, lower-case, drop blanks and repeats, keep order."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda p: F.lower(F.trim(p)))
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))


def keys_usable(keys: Column) -> Column:
    """True when the key list is non-empty and names only keyable payload columns."""
    allowed = F.array(*[F.lit(c) for c in KEYABLE])
    return (F.size(keys) > 0) & (F.size(F.array_except(keys, allowed)) == 0)


def with_masked_keys(df: DataFrame, keys_col: str = "key_columns") -> DataFrame:
    """Add ``k_<c>`` for every keyable column: its value when ``c`` is a key, else null."""
    return df.withColumns(
        {
            KEY_PREFIX + c: F.when(F.array_contains(F.col(keys_col), c), F.col(c))
            for c in KEYABLE
        }
    )


def group_keys() -> list[str]:
    return ["table_id", *KEY_COLUMNS]


def _right_keys(right: DataFrame, prefix: str) -> DataFrame:
    keys = set(group_keys())
    return right.select(*[F.col(c).alias(prefix + c) if c in keys else F.col(c) for c in right.columns])


def join_on_keys(left: DataFrame, right: DataFrame, how: str = "inner", prefix: str = "r__") -> DataFrame:
    """Join two keyed DataFrames on ``table_id`` and the masked keys, null-safely.

    The right side's key columns are renamed first, so both sides may come
    from the same lineage (no ambiguous self-join). Semi and anti joins
    return the left columns; other joins drop the right keys, except a
    full outer join, which keeps them under ``prefix`` for coalescing.
    """
    r = _right_keys(right, prefix)
    cond = F.col("table_id") == F.col(prefix + "table_id")
    for k in KEY_COLUMNS:
        cond = cond & F.col(k).eqNullSafe(F.col(prefix + k))
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "full_outer", "full", "outer"):
        return out
    return out.drop(*[prefix + k for k in group_keys()])

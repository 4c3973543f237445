"""Name handling for local replica targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each maximal run of characters outside ASCII letters, digits and '_'
# becomes a single '_'; case is kept.
UNSAFE_RUN = r"[^a-zA-Z0-9_]+"


def clean_name(col: Column) -> Column:
    return F.regexp_replace(col, UNSAFE_RUN, "_")


def target_table(schema: Column, table: Column, prefix: str = "") -> Column:
    """``clean(schema).prefix + clean(table)``, the local name of a shared table."""
    return F.concat(clean_name(schema), F.lit("." + prefix), clean_name(table))


def qualified(schema: Column, table: Column) -> Column:
    """``schema.table`` exactly as published."""
    return F.concat(schema, F.lit("."), table)

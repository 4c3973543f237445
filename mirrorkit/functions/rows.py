"""Row comparison helpers.

Spark refuses ``DISTINCT``, grouping, ordering and ``<=>`` on map columns.
Two maps are equal when they hold the same entries, so a map is compared
through its entries sorted by key. Doubles already compare with
NaN = NaN in Spark SQL, and grouping normalises NaN and -0.0.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False


def orderable(col: Column, dt: T.DataType) -> Column:
    """An orderable, groupable stand-in for ``col``: maps become sorted entry arrays."""
    if not _has_map(dt):
        return col
    if isinstance(dt, T.MapType):
        entries = F.map_entries(col)
        if _has_map(dt.keyType) or _has_map(dt.valueType):
            entries = F.transform(
                entries,
                lambda e: F.struct(
                    orderable(e["key"], dt.keyType).alias("key"),
                    orderable(e["value"], dt.valueType).alias("value"),
                ),
            )
        return F.sort_array(entries)
    if isinstance(dt, T.ArrayType):
        return F.transform(col, lambda e: orderable(e, dt.elementType))
    fields = [orderable(col[f.name], f.dataType).alias(f.name) for f in dt.fields]
    return F.when(col.isNotNull(), F.struct(*fields))


def comparable(df: DataFrame, columns: Iterable[str]) -> Column:
    """One orderable struct of ``columns``; equal structs mean equal rows."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[orderable(F.col(c), types[c]).alias(c) for c in columns])


def row_digest(df: DataFrame, columns: Iterable[str], salt: int | None = None) -> Column:
    """A 64-bit digest of ``columns``, the same for rows whose :func:`comparable` structs are equal.

    Digests with another ``salt`` are independent.
    """
    row = comparable(df, columns)

    def visible(col: Column, dt: T.DataType) -> Column:
        # Spark's hash passes over nulls, so that a value could move to the next column unseen.
        if isinstance(dt, T.ArrayType):
            return F.struct(F.size(col), F.transform(col, lambda e: F.struct(e.isNull(), visible(e, dt.elementType))))
        if isinstance(dt, T.StructType):
            return F.struct(*[c for f in dt.fields for c in (col[f.name].isNull(), visible(col[f.name], f.dataType))])
        return col

    salted = [] if salt is None else [F.lit(salt)]
    return F.xxhash64(*salted, visible(row, df.select(row.alias("row")).schema["row"].dataType))


def values_equal(a: Column, b: Column) -> Column:
    """Null-safe equality of two orderable values (null equals null)."""
    return a.eqNullSafe(b)


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` that also works when ``df`` has map columns.

    Exact copies collapse map-side (partial aggregation), so a hot group of
    copies costs one row per task before the shuffle.
    """
    mapped = [f for f in df.schema.fields if _has_map(f.dataType)]
    if not mapped:
        return df.dropDuplicates()
    norm = {f.name: f"__norm_{f.name}" for f in mapped}
    with_norm = df.withColumns(
        {norm[f.name]: orderable(F.col(f.name), f.dataType) for f in mapped}
    )
    subset = [f.name for f in df.schema.fields if f.name not in norm] + list(norm.values())
    return with_norm.dropDuplicates(subset).drop(*norm.values())


def restore(col: Column, dt: T.DataType) -> Column:
    """Inverse of :func:`orderable`: sorted entry arrays become maps again."""
    if not _has_map(dt):
        return col
    if isinstance(dt, T.MapType):
        entries = col
        if _has_map(dt.keyType) or _has_map(dt.valueType):
            entries = F.transform(
                col,
                lambda e: F.struct(
                    restore(e["key"], dt.keyType).alias("key"),
                    restore(e["value"], dt.valueType).alias("value"),
                ),
            )
        return F.map_from_entries(entries)
    if isinstance(dt, T.ArrayType):
        return F.transform(col, lambda e: restore(e, dt.elementType))
    fields = [restore(col[f.name], f.dataType).alias(f.name) for f in dt.fields]
    return F.when(col.isNotNull(), F.struct(*fields))


def unpack(struct_col: str, schema: T.StructType, names: Iterable[str]) -> list[Column]:
    """Columns ``names`` taken out of an orderable struct, restored to their types."""
    types = {f.name: f.dataType for f in schema.fields}
    return [restore(F.col(f"{struct_col}.{c}"), types[c]).alias(c) for c in names]

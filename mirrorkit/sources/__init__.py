"""Readers for shared tables, snapshots and change feeds."""

from mirrorkit.sources.tables import Store, read_table

__all__ = ["Store", "read_table"]

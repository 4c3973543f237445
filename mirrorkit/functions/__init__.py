"""Column expressions used by the operators."""

from mirrorkit.functions.keys import parse_key_list, with_masked_keys
from mirrorkit.functions.names import clean_name, target_table
from mirrorkit.functions.rows import comparable, distinct_rows, orderable

__all__ = [
    "clean_name",
    "comparable",
    "distinct_rows",
    "orderable",
    "parse_key_list",
    "target_table",
    "with_masked_keys",
]

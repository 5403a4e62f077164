"""Column expressions shared by the operators."""

from tabkit.functions.columns import col, is_numeric, numeric_columns, sql_type
from tabkit.functions.hashing import hash_bucket
from tabkit.functions.text import line_words, strip_line_end

__all__ = [
    "col",
    "hash_bucket",
    "is_numeric",
    "line_words",
    "numeric_columns",
    "sql_type",
    "strip_line_end",
]

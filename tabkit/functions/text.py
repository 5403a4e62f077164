"""Word splitting of text lines.

A line is cut at every single space, the way Java's ``String.split(" ")``
does it: empty words between two spaces and before a leading space are kept,
empty words at the end of the line are discarded. So an empty line gives one
empty word and a line made only of spaces gives none. Tabs and other white
space do not separate, and case, punctuation and Unicode are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return, which belongs to the line end."""
    return F.regexp_replace(line, r"\r\z", "")


def line_words(line: Column) -> Column:
    """The words of a line (without its line end) as ``array<string>``."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )

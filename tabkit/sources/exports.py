"""Raw CSV exports stored as a table of physical lines ``(path, line_no, line)``.

Each path is one CSV file. Parsing is per line and needs no state, so the
same expressions serve the batch ingest and the streaming ingest:

- a byte-order mark at the start of a file and a trailing carriage return are
  ignored;
- lines starting with ``#``, empty lines and lines equal to the header are
  skipped;
- other lines are split at commas outside double quotes (a doubled quote in
  quotes is one quote); a line is malformed when it has another number of
  fields than the schema, an unbalanced quote, or a non-empty field that does
  not parse as its declared type. Empty fields are NULL and ``NaN`` is NaN.

No type is inferred: every field is converted with ``try_cast`` to the
declared type, and a failed conversion marks the line malformed instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.functions import col, strip_line_end

# A quoted CSV section: a quote, then runs of non-quotes or doubled quotes, then a
# quote. Possessive quantifiers keep Java's matcher from recursing once per character.
_QUOTED = r'"(?:[^"]++|"")*+"'


# Numbers as they are written in data. A cast alone also takes suffixes such as 2f or 1.5d.
_NUMBER = r"(?i)\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)\s*"

# What every whole number and every date looks like. A failed conversion costs Spark as much as reading
# several lines, so text of another form is not converted.
_WHOLE = r"\s*[+-]?\d+\s*"
_DATE = r"\d-.*\d-.*\d"

# The types that cells are tried for, the narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "date")


def _convert(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    if dtype == "date":
        return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    form = _WHOLE if dtype in ("int", "bigint") else _NUMBER
    return F.when(text.rlike(f"^{form}$"), text.try_cast(dtype))


def _fits(text: Column, dtype: str) -> Column:
    if dtype == "int":  # by its range, since most whole numbers beyond it fit a bigint
        return _convert(text, "bigint").between(-(1 << 31), (1 << 31) - 1)
    return _convert(text, dtype).isNotNull()


def _split_lines(df: DataFrame, names: Sequence[str], path: str, line_no: str, line: str) -> DataFrame:
    """``path, line_no, line``, the line without its end as ``_text``, whether it is skipped, and its fields ``_f``."""
    text = strip_line_end(col(line))
    text = F.when(col(line_no) == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    parsed = F.from_csv(
        text,
        ", ".join(f"f{i} string" for i in range(len(names))),
        {
            "sep": ",",
            "quote": '"',
            "escape": '"',
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )
    return df.select(
        col(path).alias("path"),
        col(line_no).alias("line_no"),
        col(line).alias("line"),
        text.alias("_text"),
        (text.startswith("#") | (text == "") | (text == ",".join(names))).alias("_skip"),
        parsed.alias("_f"),
    )


def infer_types(df: DataFrame, names: Sequence[str], path: str = "path", line_no: str = "line_no", line: str = "line") -> DataFrame:
    """The narrowest type that all values of each column of each file fit.

    A cell gives the set of types it fits as bits, and the sets of a column's cells
    are intersected. That needs one pass, merges in any order, and keeps a few
    bytes per file and column. Malformed lines count too: missing fields are NULL and
    fields beyond ``names`` are ignored. Columns without values are strings.
    Returns ``path, position, column_name, data_type``.
    """
    cells = {f"v{i}": F.col(f"_f.f{i}") for i in range(len(names))}
    # Values come from a step of their own: repeated in each test, they make code too long for Java to compile.
    values = _split_lines(df, names, path, line_no, line).select(
        "path", *(F.when(~F.col("_skip") & (cell != ""), cell).alias(v) for v, cell in cells.items())
    )

    def fitted(value: Column) -> Column:
        bits = [F.when(_fits(value, t), 1 << i).otherwise(0) for i, t in enumerate(INFERRED_TYPES)]
        return F.when(value.isNotNull(), sum(bits[1:], bits[0]))

    files = values.groupBy("path").agg(*(F.bit_and(fitted(F.col(v))).alias(f"c{i}") for i, v in enumerate(cells)))

    def narrowest(bits: Column) -> Column:
        chosen = F.lit("string")
        for i, t in reversed(list(enumerate(INFERRED_TYPES))):
            chosen = F.when(bits.bitwiseAND(F.lit(1 << i)) != 0, t).otherwise(chosen)
        return chosen

    return files.select(
        "path",
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), narrowest(F.col(f"c{i}")).alias("data_type"))
                    for i, n in enumerate(names)
                )
            )
        ),
    )


def classify_lines(
    df: DataFrame,
    columns: Sequence[tuple[str, str]],
    path: str = "path",
    line_no: str = "line_no",
    line: str = "line",
) -> DataFrame:
    """Add ``kind`` (skipped, row or malformed) and the typed fields to each line.

    Output: ``path, line_no, line, kind`` and one column per declared field,
    meaningful only where ``kind`` is ``row``.
    """
    split = _split_lines(df, [n for n, _ in columns], path, line_no, line)
    unquoted = F.regexp_replace("_text", _QUOTED, "")
    n_fields = F.size(F.split(unquoted, ",", -1))
    balanced = F.instr(unquoted, '"') == 0
    staged = split.withColumn("_shape", balanced & (n_fields == len(columns)))
    fields, bad = [], []
    for i, (n, t) in enumerate(columns):
        cell = F.col(f"_f.f{i}")
        given = F.when(cell != "", cell)
        value = _convert(given, t)
        fields.append(value.alias(n))
        bad.append(given.isNotNull() & value.isNull())
    any_bad = F.greatest(*[b.cast("int") for b in bad]) == 1 if len(bad) > 1 else bad[0]
    kind = (
        F.when(F.col("_skip"), F.lit("skipped"))
        .when(~F.col("_shape") | any_bad, F.lit("malformed"))
        .otherwise(F.lit("row"))
    )
    return staged.select("path", "line_no", "line", kind.alias("kind"), *fields)


def export_rows(classified: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Well-formed data lines: ``path, line_no`` and the declared fields."""
    return classified.where(F.col("kind") == "row").select("path", "line_no", *[n for n, _ in columns])


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Malformed lines with their text: ``path, line_no, line``."""
    return classified.where(F.col("kind") == "malformed").select("path", "line_no", "line")


def ingest_report(classified: DataFrame) -> DataFrame:
    """Per path: ``n_lines, n_skipped, n_rows, n_malformed``."""
    k = F.col("kind")
    return classified.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(k == "skipped").alias("n_skipped"),
        F.count_if(k == "row").alias("n_rows"),
        F.count_if(k == "malformed").alias("n_malformed"),
    )

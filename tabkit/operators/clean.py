"""Cleaning: constant-column removal, missing-value fill and error bounds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabkit.functions import col

# So many rows of a stored table are looked at to find columns that vary.
FIRST_ROWS = 1000


def _is_constant(c: Column, n_rows: Column) -> Column:
    # One distinct value, NULL counting as a value: all NULL, or no NULL and min = max.
    # min/max order NaN above every number and compare 0.0 equal to -0.0.
    n = F.count(c)
    return (n_rows > 0) & ((n == 0) | ((n == n_rows) & (F.min(c) == F.max(c))))


def constant_columns(df: DataFrame, cols: Sequence[str] | None = None, stored: bool = False) -> list[str]:
    """Names of the columns holding exactly one distinct value, NULL counting.

    All columns are tested in a single aggregation (one scan, partial
    aggregates per task), instead of one distinct count per column. The
    answer is a list of column names, the size of the schema. Of a ``stored``
    table, which is cheap to open twice, fewer columns and rows are read.
    """
    names = list(df.columns if cols is None else cols)
    plain = [f.name for f in df.schema.fields if f.name in names and _is_plain(f.dataType)] if stored else []
    constant = _stored_constant_columns(df, plain) if plain else []
    rest = [c for c in names if c not in plain]
    if rest:
        n_rows = F.count(F.lit(1))
        row = df.agg(*[_is_constant(col(c), n_rows).alias(f"c{i}") for i, c in enumerate(rest)]).first()
        constant += [c for i, c in enumerate(rest) if row[f"c{i}"]]
    return [c for c in names if c in constant]


def _is_plain(dtype: T.DataType) -> bool:
    """Whether values of this type are equal in Python when they are in Spark, NaN aside."""
    return isinstance(dtype, T.NumericType) or dtype in (T.BooleanType(), T.DateType(), T.StringType())


def _stored_constant_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The constant ones of these columns of a stored table.

    The first rows show that most columns vary. Each other column is constant if no
    row differs from the first one in it. Parquet skips the blocks without such a row.
    """
    rows = df.select(*[col(c) for c in names]).head(FIRST_ROWS)
    differs = {}
    for c, values in zip(names, zip(*rows)):
        first = values[0]
        if all(v == first or (v != v and first != first) for v in values):  # NaN is one value
            differs[c] = ~col(c).eqNullSafe(F.lit(first))
    if not differs:
        return []
    found = df.where(reduce(or_, differs.values())).agg(*[F.max(d) for d in differs.values()]).first()
    return [c for c, varies in zip(differs, found) if not varies]


def drop_constant_columns(df: DataFrame, protect: Sequence[str] = (), stored: bool = False) -> DataFrame:
    """Remove every column with one distinct value except the protected ones."""
    keep = set(protect)
    const = constant_columns(df, [c for c in df.columns if c not in keep], stored)
    return df.drop(*const)


def _fill_expr(field: T.StructField, number, text: str) -> Column:
    c = col(field.name)
    t = field.dataType
    if isinstance(t, (T.FloatType, T.DoubleType)):
        filled = F.coalesce(F.nanvl(c, F.lit(float(number)).cast(t)), F.lit(float(number)).cast(t))
    elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        filled = F.coalesce(c, F.lit(int(number)).cast(t))
    elif isinstance(t, T.StringType) and text is not None:
        filled = F.coalesce(c, F.lit(text))
    elif isinstance(t, T.BooleanType) and text is not None:
        filled = F.coalesce(c, F.lit(False))
    else:
        return c
    return filled.alias(field.name)


def fill_missing(df: DataFrame, value=0, cols: Sequence[str] | None = None, strings: bool = True) -> DataFrame:
    """Replace NULL (and NaN) by ``value`` according to each column's type.

    Integer and floating columns get ``value`` (NaN included), string columns
    its text and booleans false when ``strings`` is set; dates, timestamps and
    other types are left unchanged. Column order and types stay as they are,
    and filling twice gives the same result.
    """
    chosen = set(df.columns if cols is None else cols)
    text = str(value) if strings else None
    return df.select(
        *[_fill_expr(f, value, text) if f.name in chosen else col(f.name) for f in df.schema.fields]
    )


def add_error_bounds(df: DataFrame, value: str, err_low: str, err_high: str) -> DataFrame:
    """Add ``<value>_min = value + err_low`` and ``<value>_max = value + err_high``.

    The lower error is stored negative, so both bounds are additions; a NULL
    term gives a NULL bound and NaN gives NaN.
    """
    return df.withColumns(
        {
            f"{value}_min": col(value) + col(err_low),
            f"{value}_max": col(value) + col(err_high),
        }
    )


def constant_column_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name)`` for each constant column, as a DataFrame computed by one aggregation."""
    names = list(df.columns if cols is None else cols)
    n_rows = F.count(F.lit(1))
    agg = df.agg(*[_is_constant(col(c), n_rows).alias(f"c{i}") for i, c in enumerate(names)])
    pairs = agg.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("constant")) for i, c in enumerate(names)])
        )
    )
    return pairs.where(F.col("constant")).select("column_name")

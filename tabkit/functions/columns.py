"""Column addressing and type names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def col(name: str) -> Column:
    """A column by its exact name, safe for names holding dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    """Integer and floating types; decimals are not used by the catalogue."""
    return isinstance(dtype, _NUMERIC)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the integer and floating columns of ``df`` in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def sql_type(dtype: T.DataType) -> str:
    """The lower-case SQL name of a type: bigint, int, double, string, date, ..."""
    return dtype.simpleString()

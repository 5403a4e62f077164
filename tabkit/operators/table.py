"""Projections, row filters, joins, ordering and removal of copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.functions import col


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns in the order given."""
    return df.select(*[col(c) for c in cols])


def slice_columns(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Keep columns by zero-based, half-open position; a stop past the end is clamped."""
    return df.select(*[col(c) for c in df.columns[start:stop]])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns; names not in the table are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in cols if c in present])


def filter_classes(df: DataFrame, class_col: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose class is exactly one of ``keep``; case and spaces count, NULL is dropped."""
    return df.where(col(class_col).isin(list(keep)))


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on ``key``; the key appears once, first.

    Every matching pair is a row (a key stored k times on both sides gives k*k
    rows) and NULL keys match nothing. Spark chooses broadcast or sort-merge
    from the measured sizes (AQE); nothing is broadcast blindly.
    """
    return left.join(right, on=key, how="inner")


def top_k(df: DataFrame, by: str, k: int = 20, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``by``; ``ties`` fix the order among equal values.

    Planned as a take-ordered (per-partition top k, then a merge of k rows per
    partition), never as a full sort.
    """
    return df.orderBy(F.desc(by), *[F.asc(t) for t in ties]).limit(k)


def rank_top_k(df: DataFrame, by: str, k: int, ties: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """``top_k`` with an explicit 1-based rank column in front."""
    from pyspark.sql import Window

    top = top_k(df, by, k, ties)
    order = Window.orderBy(F.desc(by), *[F.asc(t) for t in ties])
    return top.select(F.row_number().over(order).cast("int").alias(rank_col), *top.columns)


def rank_top_k_per_group(
    df: DataFrame, group: str, by: str, k: int, ties: Sequence[str], rank_col: str = "rank"
) -> DataFrame:
    """The k rows with the largest ``by`` within each group, ranked 1..k.

    The ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so a group with very many rows only ships its
    local top k from each task.
    """
    from pyspark.sql import Window

    order = Window.partitionBy(col(group)).orderBy(F.desc(by), *[F.asc(t) for t in ties])
    ranked = df.withColumn(rank_col, F.row_number().over(order).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def dedup_on_key(df: DataFrame, key: str, wide: bool = False) -> DataFrame:
    """One row per distinct ``key``, for tables where equal keys mean identical rows.

    Shuffles on the key only; columns keep their stored order. Rows of ``wide``
    tables are numbered within each key and not aggregated, since Spark
    aggregates them column by column. Either way each task sends one row per
    key, so a very common key stays small.
    """
    from pyspark.sql import Window

    if not wide:
        return df.dropDuplicates([key])
    copy = F.row_number().over(Window.partitionBy(col(key)).orderBy(col(key)))
    return df.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")

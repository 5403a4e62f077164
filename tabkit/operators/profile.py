"""Profiling: shape, schema, value counts, distinct counts and summary statistics.

Every profile is one aggregation over the table, whatever its width, and the
per-column results are turned into rows on the executors with ``inline``; no
per-column job and no collect of data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabkit.functions import col, sql_type


def _rows_from_columns(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every stored row) and ``n_cols``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_cols"))


def profile_columns(df: DataFrame) -> DataFrame:
    """The schema as a table: ``(position, column_name, data_type, n_null)``. NaN is not NULL."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    return _rows_from_columns(
        agg,
        [
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(sql_type(f.dataType)).alias("data_type"),
                F.col(f"c{i}").cast("bigint").alias("n_null"),
            )
            for i, f in enumerate(fields)
        ],
    )


def value_counts(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Rows per value (or per combination of values); NULL forms a group of its own."""
    keys = [cols] if isinstance(cols, str) else list(cols)
    return df.groupBy(*[col(c) for c in keys]).count()


def _for_every_column(df: DataFrame, names: Sequence[str], counts: DataFrame) -> DataFrame:
    """``counts`` with a 0 for each of the columns ``names`` that it lacks, as it does without rows."""
    listed = df.sparkSession.range(1).select(F.explode(F.array(*(F.lit(c) for c in names)).cast("array<string>")).alias("column_name"))
    return listed.join(counts, "column_name", "left").select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct values per column, NULL counting as one value when present.

    NaN is one value and 0.0 equals -0.0. Every cell becomes a narrow
    ``(column, value as text)`` pair; pairs are made distinct before and after
    one shuffle and then counted.
    """
    names = list(df.columns if cols is None else cols)

    def text(name: str) -> Column:
        value = col(name)
        if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
            value = F.when(value == 0, F.lit(0).cast(df.schema[name].dataType)).otherwise(value)
        return value.cast("string")

    cells = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in names))))
    return _for_every_column(df, names, cells.distinct().groupBy("column_name").agg(F.count("*").alias("n_distinct")))


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column (HyperLogLog++), cheap on wide tables.

    Every non-NULL cell becomes a ``(column, 64-bit hash of its value)`` pair
    and one grouped aggregation keeps a sketch per column, so each task ships
    one small sketch per column whatever the data size. Counts of 0 and 1 are
    exact: they come from the count and the least and greatest hash.
    """
    names = list(df.columns if cols is None else cols)
    cells = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("c"), F.when(col(c).isNotNull(), F.xxhash64(col(c))).alias("h"))
                    for i, c in enumerate(names)
                ]
            )
        )
    )
    per_column = cells.groupBy("c").agg(
        F.count("h").alias("n"),
        F.min("h").alias("lo"),
        F.max("h").alias("hi"),
        F.approx_count_distinct("h", rsd).alias("est"),
    )
    estimate = (
        F.when(F.col("n") == 0, F.lit(0))
        .when(F.col("lo") == F.col("hi"), F.lit(1))
        .otherwise(F.greatest(F.col("est"), F.lit(2)))
    )
    name_of = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("c") + 1)
    return _for_every_column(df, names, per_column.select(name_of.alias("column_name"), estimate.alias("n_distinct")))


def _valid(df: DataFrame, name: str) -> Column:
    """A numeric column as double with NaN turned into NULL."""
    c = col(name).cast("double")
    t = df.schema[name].dataType
    if isinstance(t, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def profile_by_class(df: DataFrame, class_col: str, ranged: Sequence[str], described: str) -> DataFrame:
    """Everything that a table's reports need, per class and from one scan.

    ``rows``; per column its cells that are not NULL, as ``n<position>``; for the columns
    ``ranged`` the least and greatest value, as ``lo<position>`` and ``hi<position>``; and
    ``mean`` and ``variance`` of the column ``described``, which must be among them.
    """
    place = {c: i for i, c in enumerate(df.columns)}
    figures = [F.count(col(c)).alias(f"n{i}") for c, i in place.items()]
    for c in ranged:
        figures += [F.min(col(c)).alias(f"lo{place[c]}"), F.max(col(c)).alias(f"hi{place[c]}")]
    spread = (F.avg(col(described)).cast("double").alias("mean"), F.var_pop(col(described)).cast("double").alias("variance"))
    return df.groupBy(col(class_col)).agg(F.count("*").alias("rows"), *figures, *spread)


def describe_column(df: DataFrame, name: str) -> DataFrame:
    """One row over the non-NULL cells of ``name``: n, mean, stddev (n - 1), min, max.

    Unlike Spark's ``describe``, values stay typed. NULL cells are ignored, not
    counted as zero.
    """
    c = col(name)
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One typed row per column: n (cells neither NULL nor NaN), mean, stddev, min, max."""
    exprs = []
    for i, c in enumerate(cols):
        v = _valid(df, c)
        exprs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"a{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    agg = df.agg(*exprs)
    return _rows_from_columns(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"a{i}").cast("double").alias("mean"),
                F.col(f"s{i}").cast("double").alias("stddev"),
                F.col(f"lo{i}").cast("double").alias("min"),
                F.col(f"hi{i}").cast("double").alias("max"),
            )
            for i, c in enumerate(cols)
        ],
    )


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per column with n, from one pass of mergeable sketches.

    The rank error of each quantile is at most n / accuracy. Output columns
    are ``column_name``, ``n`` and ``q<percent>`` per probability.
    """
    names = [f"q{int(round(p * 100))}" for p in probs]
    exprs = []
    for i, c in enumerate(cols):
        v = _valid(df, c)
        exprs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, list(probs), accuracy).alias(f"p{i}")]
    agg = df.agg(*exprs)
    return _rows_from_columns(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                *[F.col(f"p{i}")[j].cast("double").alias(q) for j, q in enumerate(names)],
            )
            for i, c in enumerate(cols)
        ],
    )


def means_by_group(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Per group and column: n (cells neither NULL nor NaN) and their mean.

    One grouped aggregation with map-side partial aggregates, so a group
    holding most rows costs no more than any other.
    """
    exprs = []
    for i, c in enumerate(cols):
        v = _valid(df, c)
        exprs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}")]
    agg = df.groupBy(col(group)).agg(*exprs)
    return agg.select(
        col(group),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").cast("bigint").alias("n"),
                        F.col(f"a{i}").cast("double").alias("mean"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ),
    )


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows ``(column_name, position, data_type)``; as small as the schema."""
    rows = [(f.name, i, sql_type(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string")


def schema_against_dictionary(spark: SparkSession, df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compare a table's columns with a column dictionary ``(column_name, position, data_type)``.

    One row per name found in either, with where it occurs, both positions and
    types, and ``matches`` when both exist with equal position and type.
    """
    actual = schema_table(spark, df).select(
        "column_name",
        F.col("position").alias("table_position"),
        F.col("data_type").alias("table_type"),
        F.lit(True).alias("_in_table"),
    )
    listed = dictionary.select(
        "column_name",
        F.col("position").cast("int").alias("dictionary_position"),
        F.col("data_type").alias("dictionary_type"),
        F.lit(True).alias("_in_dictionary"),
    )
    both = actual.join(listed, "column_name", "full_outer")
    in_table = F.coalesce(F.col("_in_table"), F.lit(False))
    in_dict = F.coalesce(F.col("_in_dictionary"), F.lit(False))
    return both.select(
        "column_name",
        in_table.alias("in_table"),
        in_dict.alias("in_dictionary"),
        "table_position",
        "dictionary_position",
        "table_type",
        "dictionary_type",
        (
            in_table
            & in_dict
            & F.coalesce(F.col("table_position") == F.col("dictionary_position"), F.lit(False))
            & F.coalesce(F.col("table_type") == F.col("dictionary_type"), F.lit(False))
        ).alias("matches"),
    )

"""How each measurement is distributed in each delivery, kept as summaries that later deliveries extend.

A summary holds counts and a quantile sketch. Sketches merge, so a new delivery is
compared with the whole catalogue without reading earlier rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabkit.functions import col, numeric_columns
from tabkit.plans.catalogue import DELIVERY, KEY, NOT_FEATURES, catalogue
from tabkit.session import run_dir

# Size of a sketch: its ranks are within about 0.1% of the true ones.
SKETCH_SIZE = 3000
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Distributions are compared by so many quantiles of each, so shares are right to half a step.
COMPARED = 200


def delivery_summaries(rows: DataFrame) -> DataFrame:
    """Per delivery and measurement: ``n`` (cells neither NULL nor NaN), ``n_missing`` and the ``sketch`` of the n cells."""
    names = [c for c in numeric_columns(rows, exclude=[KEY]) if c not in NOT_FEATURES]
    whole = {f.name for f in rows.schema.fields if not isinstance(f.dataType, (T.FloatType, T.DoubleType))}

    def value(name: str) -> Column:
        cell = col(name).cast("double")
        return cell if name in whole else F.when(~F.isnan(cell), cell)

    figures = []
    for i, name in enumerate(names):
        figures += [F.count(value(name)).alias(f"n{i}"), F.call_function("kll_sketch_agg_double", value(name), F.lit(SKETCH_SIZE)).alias(f"s{i}")]
    found = rows.groupBy(col(DELIVERY)).agg(F.count("*").alias("rows"), *figures)
    columns = (
        F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("n"), (F.col("rows") - F.col(f"n{i}")).alias("n_missing"), F.col(f"s{i}").alias("sketch"))
        for i, name in enumerate(names)
    )
    return found.select(col(DELIVERY), F.inline(F.array(*columns)))


def add_delivery(rows: DataFrame, stored: str) -> None:
    """Summarise newly delivered ``rows`` and add them to the summaries in the folder ``stored``.

    A run that stops midway adds nothing.
    """
    delivery_summaries(rows).coalesce(1).write.mode("append").parquet(stored)


def feature_drift(summaries: DataFrame) -> DataFrame:
    """Quartiles of each measurement in each delivery, and how far its distribution is from that of all deliveries.

    ``drift`` is the greatest difference between the two shares of cells up to any value.
    """

    def merged(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum("n_missing").alias("n_missing"), F.call_function("kll_merge_agg_double", F.col("sketch")).alias("sketch")
        )

    each = merged(summaries, DELIVERY, "column_name")
    total = merged(summaries, "column_name").select("column_name", F.col("sketch").alias("all"))
    middles = F.array(*(F.lit((i + 0.5) / COMPARED) for i in range(COMPARED)))

    def quantiles(sketch: str, at: Column) -> Column:
        return F.call_function("kll_sketch_get_quantile_double", F.col(sketch), at)

    def up_to(values: str, x: Column) -> Column:
        return F.size(F.filter(F.col(values), lambda v: v <= x)) / COMPARED

    known = each.join(total, "column_name").where("n > 0")
    known = known.withColumns({"own": quantiles("sketch", middles), "other": quantiles("all", middles)})
    points = F.array_distinct(F.concat("own", "other"))
    drift = F.array_max(F.transform(points, lambda x: F.abs(up_to("own", x) - up_to("other", x))))
    quartiles = (quantiles("sketch", F.lit(p)).alias(q) for q, p in QUARTILES.items())
    figures = known.select(DELIVERY, "column_name", "n", "n_missing", *quartiles, drift.alias("drift"))
    empty = each.where("n = 0").select(DELIVERY, "column_name", "n", "n_missing", *(F.lit(None).cast("double").alias(c) for c in (*QUARTILES, "drift")))
    return figures.union(empty)


def feature_drift_by_delivery(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarise the stored catalogue by delivery, keep the summaries and report the drift from them."""
    stored = run_dir(spark, "delivery_summaries")
    add_delivery(catalogue(spark, table_dir), stored)
    return feature_drift(spark.read.parquet(stored))

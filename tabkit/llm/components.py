"""Connected components of a large graph, by alternating large-star and small-star steps.

Each step points nodes at the smallest neighbour they know, so long chains
fold up in a number of rounds that grows with the logarithm of their length.
A node with very many links is only joined with its one minimum, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.storage import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    joined = both.join(least.select("node", F.least("node", "least").alias("least")), "node")
    return joined.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).union(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``edges`` has two columns of one comparable type, in any order and with any
    repeats. Returns ``node`` and ``component``, the smallest node reachable.
    Links with a null end and links of a node to itself are ignored; no links
    give no rows.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = store(pairs.distinct(), "links")
    seen = None
    while True:
        pairs = store(_small_star(_large_star(pairs).distinct()).distinct(), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)

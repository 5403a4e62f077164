"""Pairs of points that are near each other, found over grid cells.

Each point lies in one cell and looks into the few cells that can hold its
neighbours. A cell with very many points is dealt out over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points of one cell that are looked through by one task.
CELL_POINTS = 2000


def neighbours_in_cells(points: DataFrame, cell: Column, looked_into: Column, key: str) -> DataFrame:
    """Every two points ``a`` and ``b`` of which ``a`` looks into the cell of ``b``, as structs of all columns.

    ``looked_into`` is an array of distinct cells. A point also meets itself. The list
    of crowded cells, at most one for ``CELL_POINTS`` points, goes to every task, so
    that the points are shuffled once only.
    """
    placed = points.select(F.struct("*").alias("b"), cell.alias("cell"))
    looking = points.select(F.struct("*").alias("a"), F.explode(looked_into).alias("cell"))
    parts = F.ceil(F.count("*") / CELL_POINTS).cast("int")
    crowded = placed.groupBy("cell").agg(parts.alias("parts")).where("parts > 1")

    def dealt(rows: DataFrame, part: Column) -> DataFrame:
        return rows.join(F.broadcast(crowded), "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part).drop("parts")

    own = F.pmod(F.xxhash64(f"b.{key}"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return dealt(placed, own).join(dealt(looking, every), ["cell", "part"]).select("a", "b")

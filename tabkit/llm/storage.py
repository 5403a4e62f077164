"""Intermediate tables in the shared folder of ``spark.checkpoint.dir``.

A stored table cuts the lineage: if an executor is lost later, its tasks read
the table again instead of repeating the work behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabkit.session import run_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back."""
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

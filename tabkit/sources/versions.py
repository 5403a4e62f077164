"""Tables that are replaced as a whole without ever being half written.

A new version is written to a folder of its own and then entered in the table's
log. Readers take the last entry, so they see the old version or the new one,
and a job that stops midway leaves the old one current. Folders of earlier
versions stay until whoever runs the jobs removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version long, folder string"


def _last_entry(spark: SparkSession, table: str) -> tuple[int, str | None]:
    try:
        log = spark.read.schema(_LOG).parquet(f"{table}/log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return log.agg(F.max(F.struct("version", "folder"))).first()[0] or (0, None)


def current_folder(spark: SparkSession, table: str) -> str | None:
    """The folder of the table's current version, or None before the first."""
    return _last_entry(spark, table)[1]


def publish(spark: SparkSession, table: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, make it the current version of ``table`` and return it."""
    folder = f"{table}/versions/{uuid.uuid4().hex}"
    write(folder)
    version = _last_entry(spark, table)[0] + 1
    spark.createDataFrame([(version, folder)], _LOG).coalesce(1).write.mode("append").parquet(f"{table}/log")
    return folder


def publish_table(df: DataFrame, table: str) -> DataFrame:
    """Make the rows of ``df``, which may come from the current version, the new one, and read them back."""
    spark = df.sparkSession
    return spark.read.parquet(publish(spark, table, df.write.parquet))

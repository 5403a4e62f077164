"""Session helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session's ``spark.checkpoint.dir``.

    On a cluster this must be set by whoever runs the job, so that lost
    executors and restarted drivers find checkpoints and outputs again.
    Only a local session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and output tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabkit-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tabkit/{job}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str) -> str:
    """The folder that every run of ``job`` publishes its output in, under the configured shared folder."""
    return f"{spark.conf.get('spark.checkpoint.dir', None) or shared_root(spark)}/tabkit-output/{job}"


def table(spark: SparkSession, table_dir: str, name: str):
    """Read the Parquet table ``name`` stored in ``table_dir``."""
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def quarantine_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for the rows a run of ``job`` sets aside."""
    return run_dir(spark, f"{job}-quarantine")

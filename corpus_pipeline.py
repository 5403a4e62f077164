"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept, and its result
is stored before the next one reads it, so a stopped or failed stage never
repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm import decontaminate, exact_dedup, packing, simhash, toxicity
from tabkit.llm.storage import store
from tabkit.session import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model fitted on the labelled ones scores as toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), model).where("toxicity < 0.5").select("doc.*")


def _keep_first(docs: DataFrame, copies: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``copies``.

    For that, each row gets an id of its own, which sorts by ``doc_id``: ids may
    repeat or be null without a row being taken for another.
    """
    rows = store(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered_documents")
    gone = copies(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text")).select("doc_id.row")
    return rows.join(gone, "row", "left_anti").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep, of equal texts, the document with the smallest id."""
    return _keep_first(docs, lambda rows: exact_dedup.exact_duplicates(rows).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep, of each group of near copies, the document with the smallest id."""
    return _keep_first(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id != component_id"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; all that stands around them stays."""
    cleaned = decontaminate.remove_passages(docs, table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences."""
    return packing.pack(docs, packing.rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs

"""Exact duplicate removal that keeps very frequent texts out of the shuffle.

Texts are compared by the SHA-256 of their normalised form. Misra-Gries
summaries name the digests that may be frequent; those are counted exactly and
broadcast, so their copies are settled where they are read. All other digests
have few rows each and are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.llm.storage import store
from tabkit.session import table

#: Counters of a summary. A digest holding more than one in so many rows is always found.
COUNTERS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after turning each run of ASCII white space into one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _trim(counts: Counter, counters: int) -> Counter:
    """Take the count of the first digest beyond the limit from all, and drop those left without any."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({k: n - cut for k, n in counts.items() if n > cut})


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of ``digest``, among them each that holds over 1/counters of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = _trim(counts, counters)
        yield pa.RecordBatch.from_pydict({"digest": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    found = digests.select("digest").mapInArrow(summarise, "digest string, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Which row of each group of equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns
    one row per input row: ``doc_id``, ``keep_id`` (the smallest doc_id with
    that text), ``group_size``, ``kept`` and ``text_sha256``. Null texts equal
    empty ones. Rows repeating a doc_id with the same text share its fate. A
    null doc_id stays only if its group has no other. No rows give no rows.
    """
    digests = store(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    few = digests.count() // counters
    group = (F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    candidates = frequent_digests(digests, counters)
    winners = digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*group)
    winners = F.broadcast(store(winners.where(F.col("group_size") > max(few, 1)), "frequent_digests"))

    same = Window.partitionBy("digest")
    rest = digests.join(winners, "digest", "left_anti")
    rest = rest.select("doc_id", "digest", *(F.min("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size")))
    settled = digests.join(winners, "digest").select(*rest.columns)
    return settled.union(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def document_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mark, for every document, which copy of its text stays."""
    return exact_duplicates(table(spark, table_dir, "documents"))

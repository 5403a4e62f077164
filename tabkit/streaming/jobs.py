"""Incremental versions of the counting, cleaning, ingest and revision jobs.

Every job reads a landing folder as a file stream, so each file is taken
once: progress lives in the query's checkpoint folder, and a restart resumes
after the last committed batch. A batch only ever writes its own folder, so one
that stops midway loses nothing of the others, and its repetition replaces just
what it had written itself. Batches store partial results: counts that add up,
or the latest revision so far of each row. They are merged when the result is
read, which needs no state between batches and rewrites no table.

``run`` starts the query, processes everything available and stops
(``availableNow``); call it again when more files arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabkit.functions import col
from tabkit.operators import text
from tabkit.plans.catalogue import CLASS, feature_candidates, learnable_rows
from tabkit.plans.cleaning import clean_catalogue
from tabkit.plans.exports import EXPORT_COLUMNS, stored_rows
from tabkit.plans.revisions import LATE_AFTER, REVISION, dedup_revision_rows, latest_per_row
from tabkit.sources import exports, files
from tabkit.sources.versions import publish_table

# Bytes of files taken per batch; a batch holds at least one file.
BATCH_BYTES = 8 << 30


def run(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], out: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``partial`` of every batch available now under ``out/batches`` and return what all batches so far stored."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{out}/batches/batch={batch_id}")

    with files.few_listing_tasks(stream.sparkSession):
        query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
    return stream.sparkSession.read.parquet(f"{out}/batches").drop("batch")


def _rows(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing)


def _text_lines(spark: SparkSession, landing: str, path: str) -> DataFrame:
    """Lines of text files under ``<path>=<name>`` folders, as ``tabkit.sources.files.write_text_files`` writes them."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField(path, T.StringType())])
    with files.few_listing_tasks(spark):
        return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).option("lineSep", "\n").text(landing)


def class_counts(spark: SparkSession, landing: str, schema: T.StructType, out: str) -> DataFrame:
    """Rows per class value (NULL a group) over all catalogue files that arrived in ``landing``."""
    counts = run(_rows(spark, landing, schema), lambda b: b.groupBy(col(CLASS)).count(), out)
    return counts.groupBy(col(CLASS)).agg(F.sum("count").alias("count"))


def latest_disposition(spark: SparkSession, landing: str, schema: T.StructType, out: str) -> DataFrame:
    """Each revised row's latest revision over all revision files that arrived in ``landing``.

    A revision however late still replaces an older one, and a late older one
    changes nothing. The result is published as the new version of the table
    ``out/latest``, which has one row per rowid.
    """
    return publish_table(latest_per_row(run(_rows(spark, landing, schema), latest_per_row, out)), f"{out}/latest")


def word_counts(spark: SparkSession, landing: str, out: str, path: str = "path") -> DataFrame:
    """Occurrences of every word over all text files that arrived in ``landing``, published as the new version of the table ``out/counts``."""

    def count(batch: DataFrame) -> DataFrame:
        return text.words(batch.select(F.col("value").alias("line"))).groupBy("word").count()

    counts = run(_text_lines(spark, landing, path), count, out)
    return publish_table(counts.groupBy("word").agg(F.sum("count").alias("count")), f"{out}/counts")


def revision_windows(spark: SparkSession, landing: str, schema: T.StructType, out: str) -> DataFrame:
    """Revisions per UTC day and class over all revision files that arrived in ``landing``, late ones counted apart.

    A revision counts once, however often and in however distant batches it is
    delivered, so batches store narrow rows by revision, not counts. The counts are
    published as the new version of the table ``out/counts``, and the revisions that
    came late, whole, as that of ``out/late``.
    """
    late = col("received_at") > col("revised_at") + F.expr(LATE_AFTER)
    # Days since 1970 by the clock of UTC, whatever the session's time zone is.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(col("revised_at")) / 86_400).cast("int"))

    def narrow(batch: DataFrame) -> DataFrame:
        whole = F.when(late, F.struct("*")).alias("late_revision")
        return dedup_revision_rows(batch).select(col(REVISION), day.alias("day"), col(CLASS), late.alias("late"), whole)

    known = run(_rows(spark, landing, schema), narrow, out).dropDuplicates([REVISION])
    publish_table(known.where("late").select("late_revision.*"), f"{out}/late")
    counts = known.groupBy("day", col(CLASS)).agg(F.count_if(~F.col("late")).alias("n_on_time"), F.count_if("late").alias("n_late"))
    return publish_table(counts, f"{out}/counts")


def export_ingest(spark: SparkSession, landing: str, out: str, path: str = "path") -> DataFrame:
    """Ingest the raw CSV export files that arrived in ``landing`` with the catalogue schema.

    Each batch numbers the lines of its files, classifies them like the
    batch ingest and stores them by kind: ``kind=row`` is the table of
    well-formed rows, ``kind=malformed`` the quarantine. Returns the rows of
    every batch so far.
    """

    def classify(batch: DataFrame) -> DataFrame:
        return exports.classify_lines(files.number_lines(batch, path), EXPORT_COLUMNS)

    run(_text_lines(spark, landing, path), classify, out, ("kind",))
    return stored_rows(spark, f"{out}/batches")


def clean_catalogue_stream(spark: SparkSession, landing: str, schema: T.StructType, out: str) -> DataFrame:
    """Clean catalogue rows as their files arrive in ``landing``; the result equals the batch cleaning.

    Each batch stores the learnable rows without the listed columns. Which
    columns are constant depends on all rows, so the remaining steps (constants,
    fill, bounds) run over the stored rows when the result is read: one
    aggregation and a projection.
    """
    return clean_catalogue(run(_rows(spark, landing, schema), lambda b: feature_candidates(learnable_rows(b)), out))

"""Class revisions of catalogue rows: dedup, latest class, merge, checks and history.

Revisions arrive late and sometimes twice. The latest revision of a row is the
one with the greatest ``revised_at`` and, on a tie, the greater
``revision_id``; arrival order never matters. It is found with a max over a
struct ``(revised_at, revision_id, ...)`` per row, an aggregate that Spark
combines on the map side, so a row revised very often costs one partial row
per task, and a redelivered revision (an identical row) changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators import table
from tabkit.plans.catalogue import CLASS, KEY, SCORE, VALID_CLASSES, catalogue
from tabkit.session import output_dir, quarantine_dir, shared_root
from tabkit.session import table as read_table
from tabkit.sources.versions import publish_table

REVISIONS = "koi_revisions"
REVISION = "revision_id"

# A revision received more than this long after it was made counts as late.
LATE_AFTER = "INTERVAL 24 HOURS"


def revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored revisions in arrival order."""
    return read_table(spark, table_dir, REVISIONS)


def dedup_revision_rows(revs: DataFrame) -> DataFrame:
    """One row per revision_id (redeliveries are identical rows)."""
    return table.dedup_on_key(revs, REVISION)


def dedup_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored revisions without repeated deliveries."""
    return dedup_revision_rows(revisions(spark, table_dir))


DEDUP_REVISIONS_SQL = "SELECT DISTINCT * FROM koi_revisions"


def latest_per_row(revs: DataFrame) -> DataFrame:
    """``(rowid, revision_id, koi_disposition, koi_score, revised_at)`` of each row's latest revision."""
    latest = F.max(
        F.struct(
            col("revised_at").alias("revised_at"),
            col(REVISION).alias(REVISION),
            col(CLASS).alias(CLASS),
            col(SCORE).alias(SCORE),
        )
    ).alias("latest")
    return revs.groupBy(col(KEY)).agg(latest).select(
        col(KEY),
        F.col(f"latest.{REVISION}").alias(REVISION),
        F.col(f"latest.{CLASS}").alias(CLASS),
        F.col(f"latest.{SCORE}").alias(SCORE),
        F.col("latest.revised_at").alias("revised_at"),
    )


def latest_disposition(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current class and score of every revised row, from its latest revision."""
    return latest_per_row(revisions(spark, table_dir))


LATEST_DISPOSITION_SQL = (
    "SELECT rowid, revision_id, koi_disposition, koi_score, revised_at FROM koi_revisions "
    "QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY revised_at DESC, revision_id DESC) = 1"
)


def merge_latest(cat: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per catalogue rowid with class and score replaced by its latest revision, if any.

    Revisions of rowids absent from the catalogue add no row (left join).
    Both sides are keyed by rowid after their own dedup or aggregation, so
    the join reuses their hash partitioning; AQE may broadcast the revision
    side when it measures it small.
    """
    rows = table.dedup_on_key(cat, KEY, wide=True)
    updates = latest.select(
        col(KEY), F.lit(True).alias("_revised"), col(CLASS).alias("_class"), col(SCORE).alias("_score")
    )
    joined = rows.join(updates, KEY, "left")
    revised = F.coalesce(F.col("_revised"), F.lit(False))
    out = []
    for c in rows.columns:
        if c == CLASS:
            out.append(F.when(revised, F.col("_class")).otherwise(col(CLASS)).alias(CLASS))
        elif c == SCORE:
            out.append(F.when(revised, F.col("_score")).otherwise(col(SCORE)).alias(SCORE))
        else:
            out.append(col(c))
    return joined.select(*out)


def merge_latest_revisions(cat: DataFrame, revs: DataFrame) -> DataFrame:
    """``merge_latest`` of the catalogue with the latest revision per row."""
    return merge_latest(cat, latest_per_row(revs))


def apply_latest_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the latest revisions into the stored catalogue, one row per rowid, and return the stored table."""
    return store_merged(catalogue(spark, table_dir), revisions(spark, table_dir), output_dir(spark, "current_catalogue"))


def store_merged(cat: DataFrame, revs: DataFrame, stored: str) -> DataFrame:
    """Publish the merged catalogue as the new version of the table ``stored``.

    A run that stops midway leaves the earlier version in place, and running
    it again gives the same table.
    """
    return publish_table(merge_latest_revisions(cat, revs), stored)


APPLY_LATEST_REVISIONS_SQL = (
    f"WITH latest AS ({LATEST_DISPOSITION_SQL}), "
    "cat AS (SELECT * FROM koi_cumulative QUALIFY row_number() OVER (PARTITION BY rowid) = 1) "
    "SELECT cat.* REPLACE ("
    "CASE WHEN latest.rowid IS NOT NULL THEN latest.koi_disposition ELSE cat.koi_disposition END AS koi_disposition, "
    "CASE WHEN latest.rowid IS NOT NULL THEN latest.koi_score ELSE cat.koi_score END AS koi_score) "
    "FROM cat LEFT JOIN latest ON cat.rowid = latest.rowid"
)


def class_periods(cat: DataFrame, revs: DataFrame) -> DataFrame:
    """The periods in which each catalogue row held each class and score.

    A row holds its stored class from the beginning (``valid_from`` is NULL) up to
    its first revision, and each revision's class up to the next one; the last
    period has no end. Of revisions of one moment only the greatest id counts, and
    revisions of unknown rows are left out. Both inputs meet in one shuffle by row,
    in which the stored class, if there is one, stands first.
    """
    stored = table.dedup_on_key(cat.select(col(KEY), col(CLASS), col(SCORE)), KEY)
    last = F.max(F.struct(col(REVISION), col(CLASS), col(SCORE))).alias("last")
    revised = revs.groupBy(col(KEY), col("revised_at")).agg(last)
    periods = stored.select(col(KEY), col(CLASS), col(SCORE), F.lit(None).cast("timestamp").alias("valid_from")).union(
        revised.select(col(KEY), F.col(f"last.{CLASS}"), F.col(f"last.{SCORE}"), col("revised_at"))
    )
    by_time = Window.partitionBy(col(KEY)).orderBy(F.asc_nulls_first("valid_from"))
    known = F.first(F.col("valid_from").isNull()).over(by_time)
    dated = periods.withColumns({"valid_to": F.lead("valid_from").over(by_time), "_known": known})
    return dated.where("_known").drop("_known")


def _holds_at(moment: datetime) -> Column:
    at = F.lit(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))


def classes_as_of(periods: DataFrame, moment: datetime) -> DataFrame:
    """The class and score that each row had at ``moment``, a time with its zone or in the session's."""
    return periods.where(_holds_at(moment)).drop("valid_from", "valid_to")


def classes_at_dates(periods: DataFrame, moments: Sequence[datetime]) -> DataFrame:
    """One row per key: ``at_0``, ``at_1`` and so on, the class and score that it had at each moment."""
    held = [F.max(F.when(_holds_at(m), F.struct(col(CLASS), col(SCORE)))).alias(f"at_{i}") for i, m in enumerate(moments)]
    return periods.groupBy(col(KEY)).agg(*held)


def class_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The class and score of every stored catalogue row over time."""
    return class_periods(catalogue(spark, table_dir), revisions(spark, table_dir))


CLASS_HISTORY_SQL = (
    "WITH cat AS (SELECT DISTINCT rowid, koi_disposition, koi_score FROM koi_cumulative), "
    "revs AS (SELECT rowid, koi_disposition, koi_score, revised_at FROM koi_revisions "
    "WHERE rowid IN (SELECT rowid FROM cat) "
    "QUALIFY row_number() OVER (PARTITION BY rowid, revised_at ORDER BY revision_id DESC) = 1), "
    "periods AS (SELECT *, NULL::TIMESTAMPTZ AS valid_from FROM cat UNION ALL SELECT * FROM revs) "
    "SELECT *, lead(valid_from) OVER (PARTITION BY rowid ORDER BY valid_from NULLS FIRST) AS valid_to FROM periods"
)


def revision_rule_violations(revs: DataFrame, cat: DataFrame) -> DataFrame:
    """``(revision_id, rule)`` for every distinct revision and rule it breaks.

    ``unknown_row`` is a left anti join against the catalogue's distinct
    rowids; ``repeated_delivery`` a count per revision_id with map-side
    partial counts; the other rules are evaluated in the scan.
    """
    cls = col(CLASS)
    local_rules = F.array_compact(
        F.array(
            F.when(~F.coalesce(cls.isin(list(VALID_CLASSES)), F.lit(False)), F.lit("bad_class")),
            F.when(col("received_at") < col("revised_at"), F.lit("received_before_revised")),
        )
    )
    local = revs.select(col(REVISION), F.explode(local_rules).alias("rule"))
    known = cat.select(col(KEY)).distinct()
    unknown = revs.join(known, KEY, "left_anti").select(col(REVISION), F.lit("unknown_row").alias("rule"))
    repeated = (
        revs.groupBy(col(REVISION))
        .count()
        .where(F.col("count") > 1)
        .select(col(REVISION), F.lit("repeated_delivery").alias("rule"))
    )
    return local.unionByName(unknown).unionByName(repeated).distinct()


def revision_checks(spark: SparkSession, table_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every (revision_id, rule) broken by a delivered revision; breaking revisions go to a quarantine table.

    The quarantine holds each breaking revision once with its rules, as
    Parquet replacing earlier output.
    """
    revs = revisions(spark, table_dir)
    shared_root(spark)
    broken = revision_rule_violations(revs, catalogue(spark, table_dir)).checkpoint(eager=True)
    per_revision = broken.groupBy(col(REVISION)).agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    target = quarantine or quarantine_dir(spark, "revision_checks")
    dedup_revision_rows(revs.join(per_revision, REVISION)).write.mode("overwrite").parquet(target)
    return broken


REVISION_CHECKS_SQL = (
    "SELECT DISTINCT revision_id, rule FROM ("
    "SELECT revision_id, 'unknown_row' AS rule FROM koi_revisions "
    "WHERE rowid NOT IN (SELECT rowid FROM koi_cumulative) "
    "UNION ALL SELECT revision_id, 'bad_class' FROM koi_revisions "
    "WHERE koi_disposition IS NULL OR koi_disposition NOT IN ('CONFIRMED', 'FALSE POSITIVE', 'CANDIDATE') "
    "UNION ALL SELECT revision_id, 'received_before_revised' FROM koi_revisions WHERE received_at < revised_at "
    "UNION ALL SELECT revision_id, 'repeated_delivery' FROM koi_revisions GROUP BY revision_id HAVING count(*) > 1)"
)


def revision_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per revised row: revisions, first and last revision time, and late arrivals."""
    revs = dedup_revision_rows(revisions(spark, table_dir))
    late = col("received_at") > col("revised_at") + F.expr(LATE_AFTER)
    return revs.groupBy(col(KEY)).agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.min("revised_at").alias("first_revised_at"),
        F.max("revised_at").alias("last_revised_at"),
        F.count_if(late).alias("n_late"),
    )


REVISION_HISTORY_SQL = (
    "SELECT rowid, count(*) AS n_revisions, min(revised_at) AS first_revised_at, "
    "max(revised_at) AS last_revised_at, "
    "count(*) FILTER (WHERE received_at > revised_at + INTERVAL 24 HOURS) AS n_late "
    "FROM (SELECT DISTINCT * FROM koi_revisions) GROUP BY rowid"
)


def class_counts_after_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per class before and after the latest revisions are applied (NULL is a class)."""
    cat = catalogue(spark, table_dir)
    before = table.dedup_on_key(cat.select(col(KEY), col(CLASS)), KEY).select(
        col(CLASS), F.lit(1).alias("b"), F.lit(0).alias("a")
    )
    after = merge_latest_revisions(cat.select(col(KEY), col(CLASS), col(SCORE)), revisions(spark, table_dir))
    after = after.select(col(CLASS), F.lit(0).alias("b"), F.lit(1).alias("a"))
    both = before.unionByName(after)
    return both.groupBy(col(CLASS)).agg(
        F.sum("b").cast("bigint").alias("n_before"), F.sum("a").cast("bigint").alias("n_after")
    )


CLASS_COUNTS_AFTER_REVISIONS_SQL = (
    f"WITH applied AS ({APPLY_LATEST_REVISIONS_SQL}), "
    "before AS (SELECT DISTINCT rowid, koi_disposition FROM koi_cumulative) "
    "SELECT koi_disposition, sum(b)::BIGINT AS n_before, sum(a)::BIGINT AS n_after FROM ("
    "SELECT koi_disposition, 1 AS b, 0 AS a FROM before "
    "UNION ALL SELECT koi_disposition, 0, 1 FROM applied) GROUP BY koi_disposition"
)


def class_transitions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rowids per (stored class, latest revised class) pair, unchanged pairs included."""
    cat = table.dedup_on_key(catalogue(spark, table_dir).select(col(KEY), col(CLASS)), KEY)
    latest = latest_per_row(revisions(spark, table_dir)).select(col(KEY), col(CLASS).alias("to_disposition"))
    pairs = cat.select(col(KEY), col(CLASS).alias("from_disposition")).join(latest, KEY, "inner")
    return pairs.groupBy("from_disposition", "to_disposition").count()


CLASS_TRANSITIONS_SQL = (
    f"WITH latest AS ({LATEST_DISPOSITION_SQL}), cat AS (SELECT DISTINCT rowid, koi_disposition FROM koi_cumulative) "
    "SELECT cat.koi_disposition AS from_disposition, latest.koi_disposition AS to_disposition, count(*) AS count "
    "FROM cat JOIN latest USING (rowid) GROUP BY 1, 2"
)

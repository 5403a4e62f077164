"""Reports on what tells the classes apart: the classifier's inputs and the notes of those who vetted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators import features, table
from tabkit.operators.comoments import comoments
from tabkit.plans.catalogue import CLASS, KEY, catalogue
from tabkit.plans.cleaning import clean_catalogue


def feature_correlations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Correlation of every two features over all cleaned rows, to find measurements that repeat each other.

    NULL if one of the two is constant, and without rows.
    """
    cleaned = clean_catalogue(catalogue(spark, table_dir))
    names = features.feature_columns(cleaned, [KEY, CLASS])
    found = comoments(cleaned.select(features.feature_array(names).alias("features")))
    matrix = found.correlations().tolist() if found else [[math.nan] * len(names)] * len(names)
    pairs = [(a, b, None if math.isnan(matrix[i][j]) else matrix[i][j]) for i, a in enumerate(names) for j, b in enumerate(names) if i < j]
    return spark.createDataFrame(pairs, "feature_a string, feature_b string, correlation double")


def _feature_correlations_sql() -> str:
    from tabkit.plans.model import TRAINING_FRAME_SQL
    from tabkit.plans.cleaning import CLEAN_CATALOGUE_SURVIVORS

    names = [*CLEAN_CATALOGUE_SURVIVORS, "koi_ror_min", "koi_ror_max"]
    pairs = [(i + 1, j + 1, a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i < j]
    columns = ", ".join(f"CASE WHEN stddev_pop(features[{i}]) > 0 AND stddev_pop(features[{j}]) > 0 "
                        f"THEN corr(features[{i}], features[{j}]) END" for i, j, _, _ in pairs)
    return (
        f"SELECT unnest({[a for _, _, a, _ in pairs]}) AS feature_a, unnest({[b for _, _, _, b in pairs]}) AS feature_b, "
        f"unnest([{columns}]) AS correlation FROM ({TRAINING_FRAME_SQL})"
    )


FEATURE_CORRELATIONS_SQL = _feature_correlations_sql()


def comment_notes_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """In how many comments each vetting note stands, overall and per learnable class.

    Comments are cut at every three hyphens and the notes trimmed of spaces. A note
    counts once per comment.
    """
    rows = table.dedup_on_key(catalogue(spark, table_dir).select(col(KEY), col(CLASS), "koi_comment"), KEY)
    notes = F.array_distinct(F.transform(F.split("koi_comment", "---", -1), lambda n: F.trim(n)))
    found = rows.select(col(CLASS), F.explode(notes).alias("note")).where("note != ''")
    return found.groupBy("note").agg(
        F.count("*").alias("n_rows"),
        F.count_if(col(CLASS) == "CONFIRMED").alias("n_confirmed"),
        F.count_if(col(CLASS) == "FALSE POSITIVE").alias("n_false_positive"),
    )


COMMENT_NOTES_BY_CLASS_SQL = (
    "WITH r AS (SELECT rowid, koi_disposition, koi_comment FROM koi_cumulative QUALIFY row_number() OVER (PARTITION BY rowid) = 1), "
    "n AS (SELECT DISTINCT rowid, koi_disposition, trim(unnest(string_split(koi_comment, '---')), ' ') AS note FROM r) "
    "SELECT note, count(*) AS n_rows, count(*) FILTER (WHERE koi_disposition = 'CONFIRMED') AS n_confirmed, "
    "count(*) FILTER (WHERE koi_disposition = 'FALSE POSITIVE') AS n_false_positive FROM n WHERE note != '' GROUP BY note"
)

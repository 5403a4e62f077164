"""Evaluation of the catalogue's vetting score as a classifier of the learnable class.

The scored rows are those of the cleaned catalogue: the learnable rows, copies
included, with ``koi_score`` (NULL and NaN set to 0 by the cleaning) as score
and label 1.0 for CONFIRMED, 0.0 for FALSE POSITIVE. Only the score and the
class are needed, so the plans read just those two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators import bootstrap, evaluate
from tabkit.plans.catalogue import CLASS, DELIVERY, KEY, SCORE, catalogue, learnable_rows

# The cut-off that turns a score into a predicted class (class 1 strictly above it).
CUT = 0.5
# The nine cut-offs of the operating-point table: the doubles nearest 0.1, 0.2, ..., 0.9.
THRESHOLDS = tuple(k / 10 for k in range(1, 10))


def filled_score(name: str = SCORE):
    """The score with NULL and NaN taken as 0, as the cleaning leaves it."""
    s = col(name)
    return F.coalesce(F.nanvl(s, F.lit(0.0)), F.lit(0.0))


def learnable_label():
    """1.0 for CONFIRMED, 0.0 for FALSE POSITIVE."""
    return F.when(col(CLASS) == "CONFIRMED", F.lit(1.0)).otherwise(F.lit(0.0))


def vetting_scores(df: DataFrame, keep=()) -> DataFrame:
    """``(score, label, *keep)`` of the learnable rows of a raw catalogue."""
    rows = learnable_rows(df)
    return rows.select(filled_score().alias("score"), learnable_label().alias("label"), *[col(k) for k in keep])


def scored_rows(spark: SparkSession, table_dir: str, keep=()) -> DataFrame:
    """Vetting scores and labels of the stored catalogue."""
    return vetting_scores(catalogue(spark, table_dir), keep)


_SCORED_SQL = (
    "SELECT coalesce(CASE WHEN isnan(koi_score) THEN 0.0 ELSE koi_score END, 0.0) AS score, "
    "CASE WHEN koi_disposition = 'CONFIRMED' THEN 1.0 ELSE 0.0 END AS label "
    "FROM koi_cumulative WHERE koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE')"
)


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per (label, prediction) with the score cut at 0.5."""
    scored = scored_rows(spark, table_dir).withColumn("prediction", evaluate.predict_at(F.col("score"), CUT))
    return evaluate.confusion_matrix(scored, "label", "prediction")


CONFUSION_MATRIX_SQL = (
    f"SELECT label, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction, count(*) AS count "
    f"FROM ({_SCORED_SQL}) GROUP BY 1, 2"
)


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact ROC area of the vetting score."""
    return evaluate.roc_auc(scored_rows(spark, table_dir), "score", "label")


def _auc_sql(scored: str, groups: str = "") -> str:
    g = f"{groups}, " if groups else ""
    part = f"PARTITION BY {groups} " if groups else ""
    return (
        f"WITH s AS ({scored}), c AS (SELECT {g}score, count(*) FILTER (WHERE label = 1.0) AS p, "
        f"count(*) FILTER (WHERE label = 0.0) AS n FROM s GROUP BY {g}score), "
        f"r AS (SELECT *, coalesce(sum(n) OVER ({part}ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING "
        "AND 1 PRECEDING), 0) AS below FROM c) "
        f"SELECT {g}sum(p)::BIGINT AS n_pos, sum(n)::BIGINT AS n_neg, "
        "CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc "
        f"FROM r {'GROUP BY ' + groups if groups else ''}"
    )


ROC_AUC_SQL = f"SELECT auc FROM ({_auc_sql(_SCORED_SQL)})"


def roc_auc_interval(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ROC area of the vetting score with its 95% interval, by resampling the catalogue's row keys."""
    return bootstrap.roc_auc_interval(scored_rows(spark, table_dir, [KEY]), "score", "label", KEY)


def hard_label_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC area of the 0/1 predictions at the 0.5 cut: balanced accuracy."""
    scored = scored_rows(spark, table_dir).withColumn("prediction", evaluate.predict_at(F.col("score"), CUT))
    return evaluate.hard_label_auc(scored, "label", "prediction")


HARD_LABEL_AUC_SQL = (
    "WITH s AS (SELECT label, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction "
    f"FROM ({_SCORED_SQL})), c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, "
    "count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, "
    "count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, "
    "count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp FROM s) "
    "SELECT CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END "
    "AS hard_label_auc FROM c"
)


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """The exact ROC curve of the vetting score, one point per distinct score plus both ends."""
    return evaluate.roc_curve(scored_rows(spark, table_dir), "score", "label")


ROC_CURVE_SQL = (
    f"WITH s AS ({_SCORED_SQL}), c AS (SELECT score, count(*) FILTER (WHERE label = 1.0) AS p, "
    "count(*) FILTER (WHERE label = 0.0) AS n FROM s GROUP BY score), "
    "t AS (SELECT sum(p) AS tp_all, sum(n) AS fp_all, count(*) AS d FROM c), "
    "r AS (SELECT row_number() OVER (ORDER BY score DESC) AS point, score, "
    "sum(p) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS fp FROM c) "
    "SELECT 0::BIGINT AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr "
    "UNION ALL SELECT point::BIGINT, score, CASE WHEN fp_all > 0 THEN fp / fp_all END, "
    "CASE WHEN tp_all > 0 THEN tp / tp_all END FROM r, t "
    "UNION ALL SELECT (d + 1)::BIGINT, NULL, 1.0, 1.0 FROM t"
)


def roc_chart_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ROC chart's data in percent: the score's curve and the random diagonal."""
    return evaluate.roc_series(roc_curve(spark, table_dir))


ROC_CHART_SERIES_SQL = (
    f"SELECT 'Prediction' AS series, point, 100 * fpr AS x, 100 * tpr AS y FROM ({ROC_CURVE_SQL}) "
    "UNION ALL SELECT 'Random', i::BIGINT, 10.0 * i, 10.0 * i FROM range(0, 11) t(i)"
)


def auc_by_delivery(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact ROC area of the vetting score within each delivery."""
    scored = scored_rows(spark, table_dir, keep=[DELIVERY])
    return evaluate.auc_by_group(scored, "score", "label", DELIVERY)


AUC_BY_DELIVERY_SQL = _auc_sql(
    "SELECT koi_tce_delivname, coalesce(CASE WHEN isnan(koi_score) THEN 0.0 ELSE koi_score END, 0.0) AS score, "
    "CASE WHEN koi_disposition = 'CONFIRMED' THEN 1.0 ELSE 0.0 END AS label "
    "FROM koi_cumulative WHERE koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE')",
    "koi_tce_delivname",
)


def binned_roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC area of the vetting score from a curve of about a thousand points."""
    return evaluate.binned_roc_auc(scored_rows(spark, table_dir), "score", "label", n_bins=1000)


def threshold_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the vetting score at the cut-offs 0.1 to 0.9."""
    return evaluate.threshold_metrics(scored_rows(spark, table_dir), "score", "label", THRESHOLDS)


THRESHOLD_METRICS_SQL = (
    f"WITH s AS ({_SCORED_SQL}), t AS (SELECT k / 10 AS threshold FROM range(1, 10) r(k)), "
    "c AS (SELECT threshold, count(*) FILTER (WHERE label = 1 AND score > threshold) AS tp, "
    "count(*) FILTER (WHERE label = 0 AND score > threshold) AS fp, "
    "count(*) FILTER (WHERE label = 0 AND NOT score > threshold) AS tn, "
    "count(*) FILTER (WHERE label = 1 AND NOT score > threshold) AS fn FROM t, s GROUP BY threshold) "
    "SELECT threshold, tp, fp, tn, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c"
)

"""Binary-classifier evaluation: confusion counts, exact ROC curve and areas.

The exact ROC curve needs, for every distinct score, the number of positives
and negatives scoring at or above it. A global ordered window would run in
one task, so the running sums are computed in three distributed steps:

1. cut the scores into ordered buckets at approximate quantiles of the rows,
   one bucket for each shuffle partition, and count positives ``p`` and
   negatives ``n`` per distinct score (map-side partial aggregation, so a score
   shared by a third of all rows is one row);
2. prefix-sum the small table of bucket totals;
3. add a running sum inside each bucket, partitioned by bucket.

The area is ``sum(n * (tp - p / 2)) / (P * N)``: the share of (positive,
negative) pairs ordered correctly, ties counting one half.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions import col


def predict_at(score: Column, threshold: float = 0.5) -> Column:
    """1.0 when the score is strictly above the threshold, else 0.0."""
    return F.when(score > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs; empty cells are absent."""
    return df.groupBy(col(label), col(prediction)).count()


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: tn, fp, fn, tp with 1.0 as the positive class."""
    y, p = col(label), col(prediction)
    return df.agg(
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
    )


def hard_label_auc_expr(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    """ROC area of 0/1 predictions: (TPR + TNR) / 2, NULL when a class is missing."""
    return F.when((tp + fn > 0) & (tn + fp > 0), (_safe_ratio(tp, tp + fn) + _safe_ratio(tn, tn + fp)) / 2)


def hard_label_auc(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``hard_label_auc``: the ROC area with the prediction as score (balanced accuracy)."""
    c = confusion_counts(df, label, prediction)
    return c.select(
        hard_label_auc_expr(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")).alias("hard_label_auc")
    )


def threshold_metrics(df: DataFrame, score: str, label: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts, precision and recall at each threshold, from a single scan."""
    s, y = col(score), col(label)
    exprs = []
    for i, t in enumerate(thresholds):
        hit = s > F.lit(float(t))
        exprs += [
            F.count_if((y == 1.0) & hit).alias(f"tp{i}"),
            F.count_if((y == 0.0) & hit).alias(f"fp{i}"),
            F.count_if((y == 0.0) & ~hit).alias(f"tn{i}"),
            F.count_if((y == 1.0) & ~hit).alias(f"fn{i}"),
        ]
    agg = df.agg(*exprs)
    rows = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(float(t)).alias("threshold"),
                        F.col(f"tp{i}").alias("tp"),
                        F.col(f"fp{i}").alias("fp"),
                        F.col(f"tn{i}").alias("tn"),
                        F.col(f"fn{i}").alias("fn"),
                    )
                    for i, t in enumerate(thresholds)
                ]
            )
        )
    )
    return rows.select(
        "threshold",
        "tp",
        "fp",
        "tn",
        "fn",
        _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def _with_buckets(scored: DataFrame, n_buckets: int, error: float) -> DataFrame:
    """Add ``bucket``, ordered like ``score``: about equally many rows each, equal scores together, NaN on top, NULL below."""
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    edges = {e for e in scored.approxQuantile("score", probabilities, error) if math.isfinite(e)} or {0.0}
    splits = [-math.inf, *sorted(edges), math.inf]
    cut = Bucketizer(splits=splits, inputCol="score", outputCol="bucket", handleInvalid="keep").transform(scored)
    return cut.withColumn("bucket", F.when(F.col("score").isNull(), -1.0).otherwise(F.col("bucket")))


def running_counts(df: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score, in descending score order:

    ``score, p, n`` (rows at this score), ``tp, fp`` (rows at or above it),
    ``point`` (1-based rank of the score) and the group totals ``pos_total``,
    ``neg_total`` and ``n_scores``.
    """
    g = [col(x) for x in groups]
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = df.select(*g, col(score).cast("double").alias("score"), col(label).alias("_label"))
    bucketed = _with_buckets(scored, n_buckets, 1.0 / (4 * n_buckets)).groupBy(*g, "bucket", "score").agg(
        F.count_if(F.col("_label") == 1.0).alias("p"), F.count_if(F.col("_label") == 0.0).alias("n")
    )
    totals = bucketed.groupBy(*g, "bucket").agg(
        F.sum("p").alias("bp"), F.sum("n").alias("bn"), F.count(F.lit(1)).alias("bk")
    )
    before = Window.partitionBy(*g).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = totals.select(
        *g,
        "bucket",
        F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("op"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"),
        F.coalesce(F.sum("bk").over(before), F.lit(0)).alias("ok"),
        F.sum("bp").over(whole).alias("pos_total"),
        F.sum("bn").over(whole).alias("neg_total"),
        F.sum("bk").over(whole).alias("n_scores"),
    )
    # Null-safe on the group keys: a NULL group is a group of its own.
    keyed = offsets.select(
        *[col(x).alias(f"_g{i}") for i, x in enumerate(groups)],
        F.col("bucket").alias("_bucket"),
        "op", "on", "ok", "pos_total", "neg_total", "n_scores",
    )
    cond = [F.col("bucket") == F.col("_bucket")] + [col(x).eqNullSafe(F.col(f"_g{i}")) for i, x in enumerate(groups)]
    joined = bucketed.join(keyed, cond, "inner")
    inside = (
        Window.partitionBy(*g, "bucket")
        .orderBy(F.desc("score"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *g,
        "score",
        "p",
        "n",
        (F.col("op") + F.sum("p").over(inside)).alias("tp"),
        (F.col("on") + F.sum("n").over(inside)).alias("fp"),
        (F.col("ok") + F.row_number().over(inside)).cast("bigint").alias("point"),
        "pos_total",
        "neg_total",
        "n_scores",
    )


def _auc_from_running(running: DataFrame, groups: Sequence[str]) -> DataFrame:
    g = [col(x) for x in groups]
    pairs = F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)
    agg = running.groupBy(*g).agg(
        F.sum(pairs).alias("num"), F.first("pos_total").alias("n_pos"), F.first("neg_total").alias("n_neg")
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*g, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"))


def roc_auc(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """One row ``auc``: exact area under the ROC curve, NULL when a class is absent."""
    spark = df.sparkSession
    result = _auc_from_running(running_counts(df, score, label), [])
    # A table without rows still answers one row with a NULL area.
    empty = spark.range(1).select(F.lit(None).cast("double").alias("auc"))
    return result.select("auc").unionByName(empty).agg(F.max("auc").alias("auc"))


def auc_by_group(df: DataFrame, score: str, label: str, *groups: str) -> DataFrame:
    """Exact ROC area within each group: the group columns, ``n_pos, n_neg, auc`` (NULL is a group)."""
    return _auc_from_running(running_counts(df, score, label, groups), groups)


def roc_curve(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """The exact, unbinned ROC curve: ``(point, threshold, fpr, tpr)``.

    Point 0 is (0, 0); point k is the k-th distinct score in descending order
    with the shares of positives and negatives scoring at or above it; a last
    point (1, 1) is appended, so d distinct scores give d + 2 points. The two
    added points have a NULL threshold.
    """
    run = running_counts(df, score, label)
    inner = run.select(
        F.col("point"),
        F.col("score").alias("threshold"),
        _safe_ratio(F.col("fp"), F.col("neg_total")).alias("fpr"),
        _safe_ratio(F.col("tp"), F.col("pos_total")).alias("tpr"),
    )
    spark = df.sparkSession
    n_points = run.agg(F.count(F.lit(1)).alias("d"))
    first = spark.range(1).select(
        F.lit(0).cast("bigint").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    last = n_points.select(
        (F.col("d") + 1).cast("bigint").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("fpr"),
        F.lit(1.0).alias("tpr"),
    )
    return first.unionByName(inner).unionByName(last)


def roc_series(roc: DataFrame) -> DataFrame:
    """The ROC chart's data in percent: ``Prediction`` (the curve) and ``Random`` (the diagonal)."""
    spark = roc.sparkSession
    pred = roc.select(
        F.lit("Prediction").alias("series"),
        F.col("point").cast("bigint").alias("point"),
        (F.col("fpr") * 100.0).alias("x"),
        (F.col("tpr") * 100.0).alias("y"),
    )
    diag = spark.range(0, 11).select(
        F.lit("Random").alias("series"),
        F.col("id").cast("bigint").alias("point"),
        (F.col("id") * 10.0).alias("x"),
        (F.col("id") * 10.0).alias("y"),
    )
    return pred.unionByName(diag)


def binned_roc_auc(df: DataFrame, score: str, label: str = "label", n_bins: int = 1000) -> DataFrame:
    """ROC area from a curve reduced to about ``n_bins`` points, for speed at scale.

    Scores are cut at approximate quantiles of the rows, so each bin holds
    about 1/n_bins of the rows (or one tied score); the area counts pairs
    inside a bin as one half, which bounds the error by about 1/(2 n_bins).
    Only the bin table, at most n_bins rows, is ordered.
    """
    scored = df.select(col(score).cast("double").alias("score"), col(label).alias("label"))
    binned = _with_buckets(scored, n_bins, 0.1 / n_bins)
    per_bin = binned.groupBy("bucket").agg(
        F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")
    )
    order = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = per_bin.select("p", "n", F.sum("p").over(order).alias("tp"))
    agg = run.agg(
        F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)).alias("num"),
        F.sum("p").alias("pos_total"),
        F.sum("n").alias("neg_total"),
    )
    pos, neg = F.col("pos_total").cast("double"), F.col("neg_total").cast("double")
    return agg.select(F.when((pos > 0) & (neg > 0), F.col("num") / (pos * neg)).alias("auc"))


def binary_report(df: DataFrame, score: str, label: str = "label", cut: float = 0.5) -> DataFrame:
    """One row: tn, fp, fn, tp at ``score > cut``, the exact ROC area and the hard-label area."""
    run = running_counts(df, score, label)
    above = F.col("score") > F.lit(float(cut))
    agg = run.agg(
        F.sum(F.when(above, F.col("p")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, 0).otherwise(F.col("p"))).alias("fn"),
        F.sum(F.when(above, 0).otherwise(F.col("n"))).alias("tn"),
        F.sum(F.when(above, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)).alias("num"),
    )
    tn, fp, fn, tp = [F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("tn", "fp", "fn", "tp")]
    n_pos, n_neg = tp + fn, tn + fp
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("num") / (n_pos.cast("double") * n_neg.cast("double")))
    return agg.select(
        tn.alias("tn"),
        fp.alias("fp"),
        fn.alias("fn"),
        tp.alias("tp"),
        auc.alias("auc"),
        hard_label_auc_expr(tn, fp, fn, tp).alias("hard_label_auc"),
    )

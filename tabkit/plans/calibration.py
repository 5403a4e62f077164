"""Whether the tuned classifier's scores can be read as probabilities, and scores that can."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators.calibration import MonotoneCurve, calibration_bands, fit_monotone_curve
from tabkit.operators.l1_logistic import Problem
from tabkit.plans import model
from tabkit.plans.catalogue import KEY
from tabkit.session import run_dir


def probability_calibration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Test rows by tenths of their predicted probability, with the share that is CONFIRMED."""
    return calibration_bands(model.score_test_rows(spark, table_dir))


def curve_from_folds(prep: model.Prepared, reg_param: float, start: model.L1LogisticModel | None = None) -> MonotoneCurve:
    """A calibration curve from the training rows, each scored by a model that has not seen its fold."""
    fits = model.fit_grid(prep.train, [Problem(reg_param, fold) for fold in range(model.FOLDS)], prep.feature_names, start)
    unseen = F.coalesce(*(F.when(F.col("fold") == fold, fit.probability()) for fold, fit in enumerate(fits)))
    return fit_monotone_curve(prep.train.select(unseen.alias("probability"), "label"))


def calibrated_probabilities(spark: SparkSession, table_dir: str) -> DataFrame:
    """The test rows with their predicted and their calibrated probability of label 1.0."""
    prep = model.prepared(spark, table_dir)
    out = run_dir(spark, "calibrated_probabilities")
    try:
        best = model.tune(prep).best
        curve = curve_from_folds(prep, best.reg_param, best)
        probability = best.probability()
        prep.test.select(
            col(KEY), "label", probability.alias("probability"), curve.calibrated(probability).alias("calibrated_probability")
        ).write.parquet(out)
    finally:
        prep.release()
    return spark.read.parquet(out)

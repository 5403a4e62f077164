"""How well a classifier trained on what was known at a past date predicts later decisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators import evaluate, table
from tabkit.plans import model
from tabkit.plans.catalogue import CLASS, KEY, LEARNABLE, SCORE, catalogue, feature_candidates
from tabkit.plans.cleaning import clean_catalogue
from tabkit.plans.retraining import POSITIVE, positive_probability
from tabkit.plans.revisions import class_periods, classes_at_dates, revisions
from tabkit.session import run_dir

DATES = tuple(datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2016, 2017, 2018))


def later_decisions(known: DataFrame, periods: DataFrame) -> DataFrame:
    """``rowid`` and ``label`` (1 for CONFIRMED) of the rows undecided in ``known`` that have been decided since."""
    undecided = known.where(~F.coalesce(col(CLASS).isin(*LEARNABLE), F.lit(False))).select(col(KEY))
    decided = periods.where(F.col("valid_to").isNull() & col(CLASS).isin(*LEARNABLE))
    return undecided.join(decided.select(col(KEY), (col(CLASS) == POSITIVE).cast("double").alias("label")), KEY)


def known_at(stored: DataFrame, number: int) -> DataFrame:
    """The catalogue with the classes and scores of one date, from rows that hold those of all dates."""
    at = F.col(f"at_{number}")
    then = {c: F.when(at.isNotNull(), at[c]).otherwise(col(c)) for c in (CLASS, SCORE)}
    return stored.select(*(then.get(c, col(c)).alias(c) for c in stored.columns if not c.startswith("at_")))


def backtest(cat: DataFrame, revs: DataFrame, dates: Sequence[datetime], out: str) -> DataFrame:
    """Per date ``as_of, n_train, n_test, auc`` of a model fitted on the rows decided by then.

    Classes, scores and the choice of columns are those of the date, so nothing that
    became known later enters the model. The measurements are stored once, beside the
    classes of every date. Intermediate tables and the result are
    written below ``out``. The area is NULL if the tested or the training rows lack a class.
    """
    spark = cat.sparkSession
    class_periods(cat, revs).write.parquet(f"{out}/periods")
    periods = spark.read.parquet(f"{out}/periods")
    rows = table.dedup_on_key(feature_candidates(cat), KEY)
    rows.join(classes_at_dates(periods, dates), KEY, "left").write.parquet(f"{out}/known")
    stored, found = spark.read.parquet(f"{out}/known"), []
    for number, date in enumerate(dates):
        known = known_at(stored, number)
        cleaned = clean_catalogue(known)
        prep = model.prepare(cleaned)
        try:
            n_train, auc = prep.rows.count(), None
            tested = later_decisions(known, periods)
            n_test = tested.count()
            if len(prep.labels) == len(LEARNABLE) and n_test:
                fitted = model.fit(prep.rows, model.CHOSEN_PENALTY, prep.feature_names)
                tuned = model.TunedModel(prep.labels, prep.feature_names, [model.CHOSEN_PENALTY], [], 0, fitted)
                rows = model.clean_like(known.join(tested.select(KEY), KEY, "left_semi"), cleaned.columns)
                scored = rows.select(col(KEY), positive_probability(tuned).alias("probability")).join(tested, KEY)
                auc = evaluate.roc_auc(scored, "probability", "label").first()["auc"]
        finally:
            prep.release()
        found.append((date.date(), n_train, n_test, auc))
    spark.createDataFrame(found, "as_of date, n_train long, n_test long, auc double").coalesce(1).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def backtest_classifier_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Backtest the classifier on the stored catalogue at the start of three years."""
    return backtest(catalogue(spark, table_dir), revisions(spark, table_dir), DATES, run_dir(spark, "backtest_classifier"))

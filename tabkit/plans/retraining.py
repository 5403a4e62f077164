"""Retrain the classifier on current classes and compare it with the one in use.

Both models are scored on the same rows: those with current classes that fall on the
test side of the split. The split goes by row key, so neither model has been trained
on any of them, whatever class they had then. The cleaning may keep other columns
once classes have changed; each model reads the columns that it was trained on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators import evaluate, features
from tabkit.plans import model
from tabkit.plans.catalogue import CLASS, KEY, RATIO, RATIO_ERR_HIGH, RATIO_ERR_LOW, catalogue, learnable_rows
from tabkit.plans.cleaning import clean_catalogue
from tabkit.plans.model_store import load_model, save_model
from tabkit.plans.revisions import merge_latest_revisions, revisions
from tabkit.session import output_dir, run_dir

POSITIVE = "CONFIRMED"
STORED, REVISED = "stored", "revised"


def train_and_save(cleaned: DataFrame, store: str, name: str) -> None:
    """Tune the classifier on cleaned rows and make it the current model ``name`` of ``store``."""
    prep = model.prepare(cleaned)
    try:
        tuned = model.tune(prep)
    finally:
        prep.release()
    save_model(cleaned.sparkSession, store, name, tuned)


def positive_probability(tuned: model.TunedModel) -> Column:
    """Probability that a cleaned row is CONFIRMED, from the columns the model was trained on."""
    row = features.feature_array(tuned.feature_names)
    probability = F.get(F.transform(F.array(F.struct(row.alias("features"))), lambda r: tuned.best.probability(r["features"])), F.lit(0))
    return probability if tuned.labels.index(POSITIVE) == 1 else 1 - probability


def compare_models(rows: DataFrame, models: Mapping[str, model.TunedModel]) -> DataFrame:
    """Per model ``n_rows``, ``auc`` and ``hard_label_auc`` on the same ``rows`` of the catalogue, by their class.

    ``rows`` are cleaned here, with every column that any of the models needs.
    Areas are NULL if a class is missing.
    """
    needed = dict.fromkeys([KEY, CLASS, RATIO, RATIO_ERR_LOW, RATIO_ERR_HIGH, *(n for m in models.values() for n in m.feature_names)])
    cleaned = model.clean_like(rows, list(needed))
    scores = F.inline(F.array(*(F.struct(F.lit(n).alias("model"), positive_probability(m).alias("probability")) for n, m in models.items())))
    scored = cleaned.select((col(CLASS) == POSITIVE).cast("double").alias("label"), scores)
    above = F.col("probability") > model.SETTINGS["threshold"]
    tp, fp = (F.count_if((F.col("label") == y) & above) for y in (1.0, 0.0))
    fn, tn = (F.count_if((F.col("label") == y) & ~above) for y in (1.0, 0.0))
    counts = scored.groupBy("model").agg(F.count("*").alias("n"), evaluate.hard_label_auc_expr(tn, fp, fn, tp).alias("hard_label_auc"))
    areas = evaluate.auc_by_group(scored, "probability", "label", "model").select("model", "auc")
    # Without rows there is nothing to group, but each model still has its line.
    names = rows.sparkSession.createDataFrame([(n,) for n in models], "model string")
    return names.join(counts, "model", "left").join(areas, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"), "auc", "hard_label_auc"
    )


def retrain(raw: DataFrame, revs: DataFrame, store: str, out: str) -> DataFrame:
    """Train the models ``stored`` and ``revised``, keep both in ``store`` and compare them.

    The catalogue with current classes and the comparison are written below ``out``.
    """
    spark = raw.sparkSession
    merge_latest_revisions(raw, revs).write.parquet(f"{out}/catalogue")
    current = spark.read.parquet(f"{out}/catalogue")
    for name, rows in ((STORED, raw), (REVISED, current)):
        train_and_save(clean_catalogue(rows), store, name)
    models = {name: load_model(spark, store, name) for name in (STORED, REVISED)}
    test = features.with_split(learnable_rows(current), KEY, model.TEST_SHARE, model.SEED).where(F.col("split") == "test")
    compare_models(test.drop("split"), models).coalesce(1).write.parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def retrain_on_revisions_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Retrain on the stored catalogue's current classes, replacing the models of earlier runs, and compare."""
    return retrain(
        catalogue(spark, table_dir), revisions(spark, table_dir), output_dir(spark, "models"), run_dir(spark, "retrain_on_revisions")
    )

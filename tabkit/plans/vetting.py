"""What speaks for and against a planet for each candidate that is still undecided."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import col
from tabkit.operators import table
from tabkit.plans import model
from tabkit.plans.catalogue import CLASS, KEY, NOT_FEATURES, RATIO, RATIO_ERR_HIGH, RATIO_ERR_LOW, STAR, catalogue
from tabkit.plans.cleaning import clean_catalogue
from tabkit.plans.model_store import load_model
from tabkit.plans.neighbours import close_stars, matching_ephemerides
from tabkit.plans.retraining import POSITIVE, REVISED, positive_probability, train_and_save
from tabkit.plans.revisions import merge_latest_revisions, revisions
from tabkit.session import output_dir, run_dir
from tabkit.sources.versions import publish_table


def candidate_evidence(cat: DataFrame, current: DataFrame, tuned: model.TunedModel) -> DataFrame:
    """One row per candidate of ``current``, the catalogue with current classes.

    ``rowid, kepid``; the model's ``probability`` of a planet; ``n_confirmed`` planets
    of the same star; ``n_ephemeris_matches`` with other stars' signals; and
    ``n_neighbours``, stars whose light may mix in. ``cat`` is the raw catalogue.
    """
    needed = dict.fromkeys([KEY, RATIO, RATIO_ERR_LOW, RATIO_ERR_HIGH, *tuned.feature_names])
    candidates = current.where(col(CLASS) == "CANDIDATE")
    scored = model.clean_like(candidates, list(needed)).select(col(KEY), positive_probability(tuned).alias("probability"))
    confirmed = current.where(col(CLASS) == POSITIVE).groupBy(col(STAR)).agg(F.count("*").alias("n_confirmed"))
    matches = matching_ephemerides(cat).select(KEY, F.col("n_matches").alias("n_ephemeris_matches"))
    joined = candidates.select(col(KEY), col(STAR)).join(scored, KEY).join(matches, KEY, "left")
    joined = joined.join(confirmed, STAR, "left").join(close_stars(cat).select(STAR, "n_neighbours"), STAR, "left")
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n_confirmed", "n_ephemeris_matches", "n_neighbours"))
    return joined.select(KEY, STAR, "probability", *counts)


def vet_candidates_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train on current classes, gather the evidence on every stored candidate and publish it, replacing earlier lists."""
    cat, folder = catalogue(spark, table_dir), run_dir(spark, "current_catalogue")
    needed = table.drop_columns(cat, [c for c in NOT_FEATURES if c != STAR])  # the rest neither trains nor is evidence
    merge_latest_revisions(needed, revisions(spark, table_dir)).write.parquet(folder)
    current = spark.read.parquet(folder)
    store = output_dir(spark, "models")
    train_and_save(clean_catalogue(current), store, REVISED)
    return publish_table(candidate_evidence(cat, current, load_model(spark, store, REVISED)), output_dir(spark, "vetted_candidates"))

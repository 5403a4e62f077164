"""The classifier of the cleaned catalogue: features, splits, tuning, scoring and reports.

Labels come from class frequency over all cleaned rows before any split: the
commoner class is 0.0, so the rarer one is positive (ties alphabetical).
Rows are split 90/10 and the training rows cut into three folds by salted MD5
buckets of the row key, so copies of a row always fall on the same side and
the assignment never depends on partitioning. The penalty of the L1 logistic
regression is tuned by mean fold ROC AUC of the margin, and the winner is
refitted on all training rows.

The fits of all folds and penalties advance together, by distributed proximal
Newton steps (``tabkit.operators.l1_logistic``). The tuned model keeps the label mapping, the feature order, the grid with every fold's AUC,
and the refitted winner; it is saved as small Parquet tables and scores rows
with native column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import col, hash_bucket
from tabkit.operators import evaluate, features
from tabkit.operators.l1_logistic import L1LogisticModel, Problem, fit_l1_logistic_grid
from tabkit.plans.catalogue import CLASS, KEY, RATIO, RATIO_ERR_HIGH, RATIO_ERR_LOW, catalogue, learnable_rows
from tabkit.plans.cleaning import clean_catalogue
from tabkit.session import run_dir

# The penalties compared by the tuning: no effective fit, and the light penalty 1e-5.
REG_GRID = (1.0, 1e-5)
CHOSEN_PENALTY = 1e-5
FOLDS = 3
SEED = 1
DELIVERY = "koi_tce_delivname"
TEST_SHARE = 0.1
HOLDOUT_TRAIN_RATIO = 0.7
# Thirteen log-spaced penalties from 1e-6 to 1: 10 ** (-6 + 0.5 i).
SWEEP_GRID = tuple(10 ** (-6 + 0.5 * i) for i in range(13))
# The classifier's fixed settings: pure L1, solver tolerance and step cap, intercept,
# standardised penalty, and the probability above which a row is class 1.
SETTINGS = {
    "elastic_net_param": 1.0,
    "tol": 1e-5,
    "max_iter": 300,
    "fit_intercept": True,
    "standardization": True,
    "threshold": 0.5,
}


@dataclass
class Prepared:
    """Cleaned rows as ``(rowid, features array<double>, label, split, fold)``, persisted."""

    rows: DataFrame
    labels: list[str]
    feature_names: list[str]

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def release(self) -> None:
        self.rows.unpersist()


def prepare(cleaned: DataFrame) -> Prepared:
    """Labels, features, split and fold of cleaned rows; the narrow row table is persisted.

    Every fit scans the training rows once per Newton step, so the table is
    kept (memory, spilling to disk) instead of re-running the cleaning.
    """
    labels = features.label_order(cleaned, CLASS)
    names = features.feature_columns(cleaned, [KEY, CLASS])
    framed = cleaned.select(
        col(KEY), features.feature_array(names).alias("features"), features.label_column(CLASS, labels).alias("label")
    )
    split = features.with_split(framed, KEY, TEST_SHARE, SEED)
    rows = features.with_fold(split, KEY, FOLDS, SEED)
    return Prepared(rows.persist(StorageLevel.MEMORY_AND_DISK), labels, names)


def prepared(spark: SparkSession, table_dir: str) -> Prepared:
    """``prepare`` of the cleaned stored catalogue."""
    return prepare(clean_catalogue(catalogue(spark, table_dir)))


@dataclass
class TunedModel:
    """A tuned classifier: the grid with its fold AUCs, and the winner refitted on all training rows."""

    labels: list[str]
    feature_names: list[str]
    grid: list[float]
    fold_aucs: list[list[float | None]]
    best_index: int
    best: L1LogisticModel

    @property
    def mean_aucs(self) -> list[float | None]:
        return [None if any(a is None for a in f) else float(np.mean(f)) for f in self.fold_aucs]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Score rows with an ``array<double>`` features column (feature order of ``feature_names``)."""
        return self.best.transform(rows)


def _best_index(means: list[float | None]) -> int:
    ranked = [(m if m is not None else float("-inf"), -i) for i, m in enumerate(means)]
    return -max(ranked)[1]


def fit_grid(rows: DataFrame, problems: Sequence[Problem], names: Sequence[str], start: L1LogisticModel | None = None) -> list[L1LogisticModel]:
    """Fit the classifier for every problem on ``(features, label, fold)`` rows."""
    return fit_l1_logistic_grid(rows, problems, names, fold="fold", tol=SETTINGS["tol"], max_iter=SETTINGS["max_iter"], start=start)


def fit(rows: DataFrame, reg_param: float, names: Sequence[str], start: L1LogisticModel | None = None) -> L1LogisticModel:
    """Fit the classifier at one penalty, optionally from a warm start."""
    return fit_grid(rows, [Problem(reg_param)], names, start)[0]


def held_out_aucs(rows: DataFrame, models: dict[int, list[L1LogisticModel]]) -> list[list[float | None]]:
    """ROC AUC per grid point and fold: each fold's rows scored by the models that left it out."""
    margins = F.coalesce(*(F.when(F.col("fold") == f, F.array(*(m.margin() for m in fits))) for f, fits in models.items()))
    scored = rows.where(F.col("fold").isin(list(models))).select("fold", "label", F.posexplode(margins).alias("grid_index", "margin"))
    found = {(r["grid_index"], r["fold"]): r["auc"] for r in evaluate.auc_by_group(scored, "margin", "label", "grid_index", "fold").collect()}
    return [[found.get((i, f)) for f in models] for i in range(len(next(iter(models.values()))))]


def tune(prep: Prepared, grid: Sequence[float] = REG_GRID) -> TunedModel:
    """Choose the penalty by mean three-fold ROC AUC of the margin; refit the winner on all training rows.

    For each fold and grid point the fit uses the training rows outside the
    fold and scores the fold's rows; on a tie the lower grid index wins.
    """
    problems = [Problem(reg, fold) for fold in range(FOLDS) for reg in grid]
    fits = fit_grid(prep.train, problems, prep.feature_names)
    models = {fold: fits[fold * len(grid) : (fold + 1) * len(grid)] for fold in range(FOLDS)}
    fold_aucs = held_out_aucs(prep.train, models)
    means = [None if any(a is None for a in f) else float(np.mean(f)) for f in fold_aucs]
    best = _best_index(means)
    refit = fit(prep.train, grid[best], prep.feature_names, start=models[0][best])
    return TunedModel(prep.labels, prep.feature_names, [float(g) for g in grid], fold_aucs, best, refit)


def tuning_metrics(spark: SparkSession, tuned: TunedModel) -> DataFrame:
    """Per grid point: ``(grid_index, reg_param, mean_auc, is_best)``."""
    rows = [(i, r, m, i == tuned.best_index) for i, (r, m) in enumerate(zip(tuned.grid, tuned.mean_aucs))]
    return spark.createDataFrame(rows, "grid_index int, reg_param double, mean_auc double, is_best boolean")


def coefficient_table(spark: SparkSession, model: L1LogisticModel) -> DataFrame:
    """``(term, coefficient)``: one row per feature and one for the intercept."""
    rows = [(n, float(v)) for n, v in zip(model.feature_names, model.coefficients)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def best_params_table(spark: SparkSession, tuned: TunedModel) -> DataFrame:
    """One typed row: the winning penalty and the fixed settings."""
    s = SETTINGS
    row = (tuned.best.reg_param, s["elastic_net_param"], s["tol"], s["max_iter"], s["fit_intercept"], s["standardization"], s["threshold"])
    return spark.createDataFrame(
        [row],
        "reg_param double, elastic_net_param double, tol double, max_iter int, "
        "fit_intercept boolean, standardization boolean, threshold double",
    )


def save_tuned(spark: SparkSession, tuned: TunedModel, path: str) -> None:
    """Save the tuned model under ``path`` as Parquet tables, replacing earlier output.

    ``coefficients`` (position, term, coefficient), ``tuning`` (grid point, penalty,
    fold AUCs, mean AUC, winner), ``labels`` (class, label) and ``settings``.
    """
    coefficients = [(i, n, float(v)) for i, (n, v) in enumerate(zip(tuned.best.feature_names, tuned.best.coefficients))]
    coefficients.append((len(coefficients), "intercept", float(tuned.best.intercept)))
    spark.createDataFrame(coefficients, "position int, term string, coefficient double").write.mode("overwrite").parquet(
        f"{path}/coefficients"
    )
    tuning = [(i, r, [None if a is None else float(a) for a in f], m, i == tuned.best_index)
              for i, (r, f, m) in enumerate(zip(tuned.grid, tuned.fold_aucs, tuned.mean_aucs))]
    spark.createDataFrame(
        tuning, "grid_index int, reg_param double, fold_aucs array<double>, mean_auc double, is_best boolean"
    ).write.mode("overwrite").parquet(f"{path}/tuning")
    spark.createDataFrame([(c, float(i)) for i, c in enumerate(tuned.labels)], f"{CLASS} string, label double").write.mode(
        "overwrite"
    ).parquet(f"{path}/labels")
    best_params_table(spark, tuned).withColumn("folds", F.lit(FOLDS)).withColumn("seed", F.lit(SEED)).write.mode(
        "overwrite"
    ).parquet(f"{path}/settings")


def load_tuned(spark: SparkSession, path: str) -> TunedModel:
    """Load a model saved by ``save_tuned``; it scores rows exactly as the saved one."""
    stored = sorted(spark.read.parquet(f"{path}/coefficients").collect(), key=lambda r: r["position"])
    terms = {r["term"]: r["coefficient"] for r in stored}
    names = [r["term"] for r in stored if r["term"] != "intercept"]
    tuning = sorted(spark.read.parquet(f"{path}/tuning").collect(), key=lambda r: r["grid_index"])
    labels = [r[CLASS] for r in sorted(spark.read.parquet(f"{path}/labels").collect(), key=lambda r: r["label"])]
    settings = spark.read.parquet(f"{path}/settings").first()
    best = next(i for i, r in enumerate(tuning) if r["is_best"])
    model = L1LogisticModel(
        np.array([terms[n] for n in names]), terms["intercept"], settings["reg_param"], names, 0, settings["threshold"]
    )
    return TunedModel(labels, names, [r["reg_param"] for r in tuning], [list(r["fold_aucs"]) for r in tuning], best, model)


def index_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The two classes with their numeric label and row count, over all cleaned rows."""
    return features.index_labels(learnable_rows(catalogue(spark, table_dir)), CLASS)


INDEX_LABELS_SQL = (
    "SELECT koi_disposition, CAST(row_number() OVER (ORDER BY count(*) DESC, koi_disposition) - 1 AS DOUBLE) "
    "AS label, count(*) AS n FROM koi_cumulative WHERE koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE') "
    "GROUP BY koi_disposition"
)


def training_frame(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every cleaned row as ``(rowid, features array<double>, label)``."""
    return features.training_frame(clean_catalogue(catalogue(spark, table_dir)), KEY, CLASS)


def standardize_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The training frame with each feature centred and divided by its sample deviation."""
    return features.standardize_features(training_frame(spark, table_dir))


def train_test_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per distinct cleaned rowid: its hash bucket and side (train or test)."""
    return features.split_assignment(learnable_rows(catalogue(spark, table_dir)), KEY, TEST_SHARE, SEED)


TRAIN_TEST_SPLIT_SQL = (
    "SELECT rowid, bucket, CASE WHEN bucket >= 9000 THEN 'test' ELSE 'train' END AS split FROM ("
    "SELECT DISTINCT rowid, ('0x' || substr(md5('split:1:' || rowid), 1, 8))::BIGINT % 10000 AS bucket "
    "FROM koi_cumulative WHERE koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE'))"
)


def fold_assignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per distinct training rowid: its cross-validation fold."""
    rows = learnable_rows(catalogue(spark, table_dir))
    training = features.with_split(rows.select(col(KEY)), KEY, TEST_SHARE, SEED).where(F.col("split") == "train")
    keys = training.select(col(KEY)).distinct()
    return keys.select(col(KEY), hash_bucket(col(KEY), "fold", SEED, FOLDS).cast("int").alias("fold"))


FOLD_ASSIGNMENT_SQL = (
    "SELECT rowid, CAST(('0x' || substr(md5('fold:1:' || rowid), 1, 8))::BIGINT % 3 AS INTEGER) AS fold "
    f"FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train'"
)


def fit_l1_logistic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coefficients (original feature scale) and intercept of the fit at penalty 1e-5 on the training rows."""
    prep = prepared(spark, table_dir)
    try:
        return coefficient_table(spark, fit(prep.train, CHOSEN_PENALTY, prep.feature_names))
    finally:
        prep.release()


def cross_validate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean three-fold ROC AUC of each penalty of the grid 1.0, 1e-5, and the winner."""
    prep = prepared(spark, table_dir)
    try:
        return tuning_metrics(spark, tune(prep, REG_GRID))
    finally:
        prep.release()


def regularization_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean three-fold ROC AUC of thirteen log-spaced penalties from 1e-6 to 1."""
    prep = prepared(spark, table_dir)
    try:
        return tuning_metrics(spark, tune(prep, SWEEP_GRID))
    finally:
        prep.release()


def holdout_validate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Choose the penalty by ROC AUC on one 70/30 split of the training rows, then refit on all of them.

    The split is a salted hash of the row key, so it is reproducible. Output:
    ``(grid_index, reg_param, auc, is_best)`` with the refitted winner's
    intercept and number of non-zero coefficients.
    """
    prep = prepared(spark, table_dir)
    try:
        cut = int(round(HOLDOUT_TRAIN_RATIO * 10000))
        held = hash_bucket(col(KEY), "holdout", SEED, 10000) >= cut
        rows = prep.train.withColumn("fold", held.cast("int"))
        fits = fit_grid(rows, [Problem(r, 1) for r in REG_GRID], prep.feature_names)
        aucs = [auc for (auc,) in held_out_aucs(rows, {1: fits})]
        best = _best_index(aucs)
        refit = fit(prep.train, REG_GRID[best], prep.feature_names)
        nonzero = int(np.count_nonzero(refit.coefficients))
        rows = [(i, float(r), a, i == best, float(refit.intercept), nonzero) for i, (r, a) in enumerate(zip(REG_GRID, aucs))]
        return spark.createDataFrame(
            rows,
            "grid_index int, reg_param double, auc double, is_best boolean, refit_intercept double, refit_nonzero int",
        )
    finally:
        prep.release()


def best_params(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parameters of the fit chosen by the cross-validation."""
    prep = prepared(spark, table_dir)
    try:
        return best_params_table(spark, tune(prep, REG_GRID))
    finally:
        prep.release()


def scored_rows(tuned: TunedModel, rows: DataFrame) -> DataFrame:
    """``rowid, label, probability`` (of label 1.0) and ``prediction`` of prepared rows."""
    return tuned.transform(rows).select(col(KEY), "label", "probability", "prediction")


def score_test_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The held-out test rows scored by the tuned classifier, written to a table and read back."""
    prep = prepared(spark, table_dir)
    out = run_dir(spark, "score_test_rows")
    try:
        scored_rows(tune(prep, REG_GRID), prep.test).write.mode("overwrite").parquet(out)
    finally:
        prep.release()
    return spark.read.parquet(out)


def model_test_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Confusion counts, ROC AUC and hard-label AUC of the tuned classifier on the test rows."""
    return evaluate.binary_report(score_test_rows(spark, table_dir), "probability", "label", SETTINGS["threshold"])


def clean_like(df: DataFrame, cleaned_columns: Sequence[str]) -> DataFrame:
    """Give other rows of the catalogue the columns, fill and bounds of a cleaned table."""
    from tabkit.operators import clean

    bounds = {f"{RATIO}_min", f"{RATIO}_max"}
    kept = [c for c in cleaned_columns if c not in bounds]
    filled = clean.fill_missing(df.select(*[col(c) for c in kept]), 0)
    return clean.add_error_bounds(filled, RATIO, RATIO_ERR_LOW, RATIO_ERR_HIGH)


def score_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classify the CANDIDATE rows with the tuned classifier; the scores are written to a table."""
    raw = catalogue(spark, table_dir)
    cleaned = clean_catalogue(raw)
    prep = prepare(cleaned)
    out = run_dir(spark, "score_candidates")
    try:
        tuned = tune(prep, REG_GRID)
        candidates = clean_like(raw.where(col(CLASS) == "CANDIDATE"), cleaned.columns)
        framed = candidates.select(col(KEY), features.feature_array(tuned.feature_names).alias("features"))
        tuned.transform(framed).select(col(KEY), "probability", "prediction").write.mode("overwrite").parquet(out)
    finally:
        prep.release()
    return spark.read.parquet(out)


def feature_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """The measurements that drive the tuned classifier, ranked by absolute weight on the standardised scale.

    Only non-zero coefficients have a row; a positive weight favours label 1.0.
    """
    prep = prepared(spark, table_dir)
    try:
        best = tune(prep, REG_GRID).best
    finally:
        prep.release()
    found = [(n, float(c * s), float(c)) for n, c, s in zip(prep.feature_names, best.coefficients, best.deviations) if c]
    ranked = sorted(found, key=lambda r: (-abs(r[1]), r[0]))
    return spark.createDataFrame([(i, *r) for i, r in enumerate(ranked, 1)], "rank int, feature string, weight double, coefficient double")


def score_drift_by_delivery(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the tuned classifier scores all rows of each delivery, whatever their class.

    Quartiles are scores that at least that share of the rows does not exceed,
    to five decimals, so that a delivery of any size needs a bounded table of counts.
    """
    raw = catalogue(spark, table_dir)
    cleaned = clean_catalogue(raw)
    prep = prepare(cleaned)
    try:
        tuned = tune(prep, REG_GRID)
    finally:
        prep.release()
    carried = raw.withColumn("_delivery", F.struct(DELIVERY))  # not among the columns that are filled
    rows = clean_like(carried, [*cleaned.columns, "_delivery"])
    framed = rows.select(f"_delivery.{DELIVERY}", features.feature_array(tuned.feature_names).alias("features"))
    score = F.col("probability")
    low, high = F.min(score), F.max(score)
    quartiles = {
        name: F.greatest(low, F.least(high, F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY rounded)")))
        for name, share in (("q25", 0.25), ("median", 0.5), ("q75", 0.75))
    }
    return tuned.transform(framed).withColumn("rounded", F.round(score, 5)).groupBy(DELIVERY).agg(
        F.count("*").alias("n_rows"),
        F.avg(score).alias("mean"),
        F.stddev_samp(score).alias("stddev"),
        low.alias("min"),
        *(q.alias(name) for name, q in quartiles.items()),
        high.alias("max"),
    )


def train_and_evaluate(raw: DataFrame, out: str) -> DataFrame:
    """The whole model job: clean, split, tune, save the tuned model under ``out`` and report.

    Returns one row, also written to ``out/report``: the chosen penalty with
    its mean fold AUC, the numbers of training and test rows, and the test
    confusion counts, ROC AUC and hard-label AUC. Only grid-sized and
    one-row aggregates reach the driver.
    """
    spark = raw.sparkSession
    prep = prepare(clean_catalogue(raw))
    try:
        tuned = tune(prep, REG_GRID)
        save_tuned(spark, tuned, f"{out}/model")
        sizes = prep.rows.agg(
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test"),
        ).first()
        report = evaluate.binary_report(scored_rows(tuned, prep.test), "probability", "label", SETTINGS["threshold"]).first()
    finally:
        prep.release()
    row = (tuned.grid[tuned.best_index], tuned.mean_aucs[tuned.best_index], sizes["n_train"], sizes["n_test"], *report)
    summary = spark.createDataFrame(
        [row],
        "reg_param double, mean_auc double, n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, "
        "tp bigint, auc double, hard_label_auc double",
    )
    summary.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def train_evaluate_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the whole model job on the stored catalogue into a new run folder."""
    return train_and_evaluate(catalogue(spark, table_dir), run_dir(spark, "train_evaluate"))


def model_save_reload(spark: SparkSession, table_dir: str) -> DataFrame:
    """Save the tuned model (twice, the second replacing the first), load it and score the test rows with both.

    Output per test row: the probability and prediction of the fitted model
    and of the reloaded one, and whether they are identical. Both models
    score the same rows in one pass.
    """
    prep = prepared(spark, table_dir)
    out = run_dir(spark, "model_save_reload")
    try:
        tuned = tune(prep, REG_GRID)
        save_tuned(spark, tuned, f"{out}/model")
        save_tuned(spark, tuned, f"{out}/model")
        reloaded = load_tuned(spark, f"{out}/model")
        m1, m2 = tuned.best.margin(), reloaded.best.margin()
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-m1))
        p2 = F.lit(1.0) / (F.lit(1.0) + F.exp(-m2))
        t = SETTINGS["threshold"]
        scored = prep.test.select(
            col(KEY),
            "label",
            p1.alias("probability"),
            F.when(p1 > t, 1.0).otherwise(0.0).alias("prediction"),
            p2.alias("reloaded_probability"),
            F.when(p2 > t, 1.0).otherwise(0.0).alias("reloaded_prediction"),
        ).withColumn(
            "identical",
            (F.col("probability") == F.col("reloaded_probability"))
            & (F.col("prediction") == F.col("reloaded_prediction")),
        )
        scored.write.mode("overwrite").parquet(f"{out}/scores")
    finally:
        prep.release()
    return spark.read.parquet(f"{out}/scores")


def _training_frame_sql() -> str:
    from tabkit.plans.cleaning import CLEAN_CATALOGUE_SQL, CLEAN_CATALOGUE_SURVIVORS

    names = [*CLEAN_CATALOGUE_SURVIVORS, "koi_ror_min", "koi_ror_max"]
    feats = ", ".join(f'CAST("{n}" AS DOUBLE)' for n in names)
    return (
        f"SELECT rowid, [{feats}] AS features, "
        "CASE WHEN koi_disposition = 'CONFIRMED' THEN 1.0 ELSE 0.0 END AS label "
        f"FROM ({CLEAN_CATALOGUE_SQL})"
    )


TRAINING_FRAME_SQL = _training_frame_sql()

STANDARDIZE_FEATURES_SQL = (
    f"WITH t AS (SELECT row_number() OVER () AS r, * FROM ({TRAINING_FRAME_SQL})), "
    "e AS (SELECT r, rowid, label, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM t), "
    "m AS (SELECT j, fsum(x) / count(x) AS m FROM e GROUP BY j), "
    "s AS (SELECT j, m, sqrt(fsum((x - m) * (x - m)) / (count(x) - 1)) AS sd FROM e JOIN m USING (j) GROUP BY j, m) "
    "SELECT rowid, list(CASE WHEN sd = 0 THEN 0.0 ELSE (x - m) / sd END ORDER BY j) AS features, label "
    "FROM e JOIN s USING (j) GROUP BY r, rowid, label"
)

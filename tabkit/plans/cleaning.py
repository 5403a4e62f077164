"""The catalogue cleaning pipeline and the whole cleaning jobs built on it.

Cleaning turns the raw catalogue into a model-ready table, in this order:

1. keep the rows of the two learnable classes (exact strings);
2. drop the columns that must not become features;
3. drop every other column holding one distinct value over the kept rows,
   NULL counting as a value; the key, the class and the radius-ratio inputs
   are protected. This runs before the fill, so a column of 0 and NULL
   survives here and only becomes constant afterwards;
4. replace NULL and NaN by 0 in numeric columns (NULL text by '0');
5. move the class after the features and add the radius-ratio bounds.

Step 3 needs one aggregation over the kept rows (every column tested in the
same pass); its answer is a list of names that shapes the rest of the plan.
All other steps are projections and filters that Spark fuses into the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions import col, sql_type
from tabkit.operators import clean, profile, table
from tabkit.plans.catalogue import (
    CLASS,
    KEY,
    LEARNABLE,
    NOT_FEATURES,
    RATIO,
    RATIO_ERR_HIGH,
    RATIO_ERR_LOW,
    catalogue,
)
from tabkit.session import output_dir
from tabkit.sources import files
from tabkit.sources.versions import publish


# The measurement that the reports summarise before gaps are filled.
DESCRIBED = "koi_time0_err1"


def clean_table(
    df: DataFrame,
    key: str,
    class_col: str,
    keep: Sequence[str],
    drop: Sequence[str],
    bounds: tuple[str, str, str],
    constant: Sequence[str] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Raw table to model-ready table: class filter, drop list, constants, fill, bounds.

    ``bounds`` is ``(value, lower_error, upper_error)``; the output adds
    ``<value>_min`` and ``<value>_max``. Columns come out as: key, surviving
    columns in input order, class, the two bounds. The names of ``constant``
    columns, if they are known already, save the pass that finds them; if ``df``
    is a ``stored`` table, that pass reads only what it needs.
    """
    value, err_low, err_high = bounds
    kept = table.filter_classes(df, class_col, keep)
    narrowed = table.drop_columns(kept, drop)
    protected = (key, class_col, value, err_low, err_high)
    varying = clean.drop_constant_columns(narrowed, protected, stored) if constant is None else narrowed.drop(*constant)
    filled = clean.fill_missing(varying, 0)
    middle = [c for c in filled.columns if c not in (key, class_col)]
    ordered = filled.select(col(key), *[col(c) for c in middle], col(class_col))
    return clean.add_error_bounds(ordered, value, err_low, err_high)


def clean_catalogue(df: DataFrame, constant: Sequence[str] | None = None, stored: bool = False) -> DataFrame:
    """``clean_table`` with the catalogue's key, classes, drop list and radius ratio."""
    return clean_table(df, KEY, CLASS, LEARNABLE, NOT_FEATURES, (RATIO, RATIO_ERR_LOW, RATIO_ERR_HIGH), constant, stored)


def profile_catalogue(df: DataFrame) -> DataFrame:
    """One scan's figures per class, from which the reports and the constant columns follow."""
    protected = (CLASS, KEY, RATIO, RATIO_ERR_LOW, RATIO_ERR_HIGH)
    tested = [c for c in df.columns if c not in NOT_FEATURES and c not in protected]
    return profile.profile_by_class(df, CLASS, tested, DESCRIBED)


def constant_in_profile(profiled: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns that hold one distinct value over the learnable rows, NULL counting as a value."""
    learnable = table.filter_classes(profiled, CLASS, LEARNABLE)
    tested = [(i, c) for i, c in enumerate(columns) if f"lo{i}" in profiled.columns]
    rows = F.sum("rows")
    same = [(rows > 0) & ((F.sum(f"n{i}") == 0) | ((F.sum(f"n{i}") == rows) & (F.min(f"lo{i}") == F.max(f"hi{i}")))) for i, _ in tested]
    return [c for (_, c), constant in zip(tested, learnable.agg(*same).first()) if constant]


def profile_reports(profiled: DataFrame, df: DataFrame) -> dict[str, DataFrame]:
    """The reports on the raw table ``df``, from its profile: shape, rows per class, schema, and a summary of koi_time0_err1."""
    fields = df.schema.fields
    schema = (
        F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(sql_type(f.dataType)).alias("data_type"),
            F.coalesce(F.sum("rows") - F.sum(f"n{i}"), F.lit(0)).alias("n_null"),
        )
        for i, f in enumerate(fields)
    )
    at = df.columns.index(DESCRIBED)
    n = F.sum(f"n{at}")
    classes = Window.partitionBy(F.lit(1))  # a profile has one row per class
    middle = F.sum(F.col(f"n{at}") * F.col("mean")).over(classes) / F.sum(f"n{at}").over(classes)
    # The squares around each class's own mean, and those of the means around the common one.
    squares = F.sum(F.col(f"n{at}") * (F.col("variance") + F.pow(F.col("mean") - F.col("middle"), 2)))
    centred = table.filter_classes(profiled, CLASS, LEARNABLE).withColumn("middle", middle)
    return {
        "shape": profiled.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"), F.lit(len(fields)).alias("n_cols")),
        "class_counts": profiled.select(col(CLASS), F.col("rows").alias("count")),
        "schema": profiled.agg(F.array(*schema).alias("columns")).select(F.inline("columns")),
        "time0_err1": centred.agg(
            F.coalesce(n, F.lit(0)).alias("n"), F.first("middle").alias("mean"), F.when(n > 1, F.sqrt(squares / (n - 1))).alias("stddev"),
            F.min(f"lo{at}").alias("min"), F.max(f"hi{at}").alias("max"),
        ),
    }


def write_reports(reports: dict[str, DataFrame], folder: str) -> None:
    """Write each report as a small Parquet table under ``folder``, replacing earlier output."""
    for name, report in reports.items():
        report.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def read_clean_csv(cleaned: DataFrame, folder: str) -> DataFrame:
    """Read back the table ``cleaned`` from a version's CSV file; its known schema avoids an inference pass."""
    return files.read_csv(cleaned.sparkSession, f"{folder}/clean", schema=cleaned.schema, comment=None)


def run_clean_catalogue(raw: DataFrame, out: str) -> DataFrame:
    """The whole cleaning job on a raw catalogue: reports, cleaning and a single CSV file.

    One scan profiles the table for all reports and for the constant test, a second
    one cleans it.

    Everything is published as one new version of ``out``, so readers never
    see a half-written one, and a rerun after a stop gives the same output.
    """
    cleaned = []

    def write(folder: str) -> None:
        profile_catalogue(raw).coalesce(1).write.parquet(f"{folder}/profile")
        profiled = raw.sparkSession.read.parquet(f"{folder}/profile").coalesce(1)  # so small that no report needs a shuffle
        write_reports(profile_reports(profiled, raw), f"{folder}/reports")
        cleaned.append(clean_catalogue(raw, constant_in_profile(profiled, raw.columns)))
        files.write_csv(cleaned[0], f"{folder}/clean", single_file=True)

    folder = publish(raw.sparkSession, out, write)
    return read_clean_csv(cleaned[0], folder)


def clean_catalogue_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean the stored catalogue, replacing the output of earlier runs, and return the written table."""
    return run_clean_catalogue(catalogue(spark, table_dir), output_dir(spark, "clean_catalogue"))


def clean_rows_sql(source: str, survivors: Sequence[str]) -> str:
    """DuckDB SQL of the cleaning of ``source`` given the columns that survive it."""
    parts = []
    for c in survivors:
        parts.append(f'coalesce(CASE WHEN isnan(CAST("{c}" AS DOUBLE)) THEN 0 ELSE "{c}" END, 0) AS "{c}"')
    fill = ", ".join(parts)
    return (
        f"SELECT rowid, {fill}, koi_disposition, "
        "coalesce(CASE WHEN isnan(koi_ror) THEN 0.0 ELSE koi_ror END, 0.0) "
        "+ coalesce(CASE WHEN isnan(koi_ror_err2) THEN 0.0 ELSE koi_ror_err2 END, 0.0) AS koi_ror_min, "
        "coalesce(CASE WHEN isnan(koi_ror) THEN 0.0 ELSE koi_ror END, 0.0) "
        "+ coalesce(CASE WHEN isnan(koi_ror_err1) THEN 0.0 ELSE koi_ror_err1 END, 0.0) AS koi_ror_max "
        f"FROM {source} WHERE koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE')"
    )


# The numeric columns that survive the catalogue cleaning on the stored tables
# (koi_eccen and koi_ldm_coeff4 are constant over the learnable rows there).
CLEAN_CATALOGUE_SURVIVORS = (
    "koi_score", "koi_period", "koi_period_err1", "koi_period_err2", "koi_time0bk", "koi_time0_err1",
    "koi_time0_err2", "koi_impact", "koi_duration", "koi_depth", "koi_ror", "koi_ror_err1", "koi_ror_err2",
    "koi_prad", "koi_teq", "koi_insol", "koi_model_snr", "koi_tce_plnt_num", "koi_steff", "koi_slogg",
    "koi_srad", "ra", "dec", "koi_kepmag", "koi_ldm_coeff3",
)

CLEAN_CATALOGUE_SQL = clean_rows_sql("koi_cumulative", CLEAN_CATALOGUE_SURVIVORS)


def run_clean_exports(lines: DataFrame, out: str) -> DataFrame:
    """The whole job from raw export lines: ingest with the schema, quarantine, clean, one CSV file.

    Every line is classified once and stored by kind: the quarantine of
    malformed lines and the well-formed rows. The stored rows, without path and
    line number, are cleaned like the catalogue. All of it is published as one
    new version of ``out``.
    """
    from tabkit.plans.exports import ingest_exports

    return _publish_cleaned(lines.sparkSession, out, lambda folder: ingest_exports(lines, f"{folder}/lines").drop("path", "line_no"))


def _publish_cleaned(spark: SparkSession, out: str, prepare: Callable[[str], DataFrame]) -> DataFrame:
    """Publish the rows that ``prepare`` stores in a version's folder, cleaned into one CSV file beside them."""
    cleaned = []

    def write(folder: str) -> None:
        cleaned.append(clean_catalogue(prepare(folder), stored=True))
        files.write_csv(cleaned[0], f"{folder}/clean", single_file=True)

    folder = publish(spark, out, write)
    return read_clean_csv(cleaned[0], folder)


def clean_exports_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest and clean the stored raw export lines, replacing the output of earlier runs."""
    from tabkit.plans.exports import export_lines

    return run_clean_exports(export_lines(spark, table_dir), output_dir(spark, "clean_exports"))


# Header columns of the exports that survive their cleaning on the stored tables.
CLEAN_EXPORTS_SURVIVORS = ("koi_score", "koi_period", "koi_time0_err1", "koi_ror", "koi_ror_err1", "koi_ror_err2")


def run_clean_revised_catalogue(raw: DataFrame, revisions: DataFrame, out: str) -> DataFrame:
    """Merge the latest revisions into the catalogue, store it, then clean it into one CSV file.

    The cleaning reads the stored catalogue, so its scans do not redo the
    merge. Both are published as one new version of ``out``.
    """
    from tabkit.plans.revisions import merge_latest_revisions

    spark = raw.sparkSession

    def merge(folder: str) -> DataFrame:
        merge_latest_revisions(raw, revisions).write.parquet(f"{folder}/catalogue")
        return spark.read.parquet(f"{folder}/catalogue")

    return _publish_cleaned(spark, out, merge)


def clean_revised_catalogue_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean the catalogue with current classes, replacing the output of earlier runs."""
    from tabkit.plans.revisions import revisions

    return run_clean_revised_catalogue(
        catalogue(spark, table_dir), revisions(spark, table_dir), output_dir(spark, "clean_revised_catalogue")
    )


CLEAN_CATALOGUE_JOB_SQL = CLEAN_CATALOGUE_SQL


def _clean_exports_sql() -> str:
    from tabkit.plans.exports import CSV_EXPORT_INGEST_SQL

    return clean_rows_sql(f"({CSV_EXPORT_INGEST_SQL})", CLEAN_EXPORTS_SURVIVORS)


CLEAN_EXPORTS_JOB_SQL = _clean_exports_sql()

# With current classes only koi_eccen is constant over the learnable rows, so koi_ldm_coeff4 stays.
CLEAN_REVISED_CATALOGUE_SURVIVORS = (
    *CLEAN_CATALOGUE_SURVIVORS[: CLEAN_CATALOGUE_SURVIVORS.index("koi_ldm_coeff3")],
    "koi_ldm_coeff4",
    "koi_ldm_coeff3",
)


def _clean_revised_sql() -> str:
    from tabkit.plans.revisions import APPLY_LATEST_REVISIONS_SQL

    return clean_rows_sql(f"({APPLY_LATEST_REVISIONS_SQL})", CLEAN_REVISED_CATALOGUE_SURVIVORS)


CLEAN_REVISED_CATALOGUE_JOB_SQL = _clean_revised_sql()

"""Queries over the raw candidate catalogue: projections, profiles and row checks.

Each query is a function of ``(spark, table_dir)`` that reads the catalogue
tables stored as Parquet in ``table_dir`` and returns a DataFrame. Oracle SQL
for DuckDB, run over the same tables registered as views under their names,
sits beside each query whose result it states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import col, numeric_columns
from tabkit.operators import clean, profile, table
from tabkit.session import quarantine_dir, shared_root
from tabkit.session import table as read_table

CATALOGUE = "koi_cumulative"
DICTIONARY = "koi_columns"
KEY = "rowid"
CLASS = "koi_disposition"
SCORE = "koi_score"
STAR = "kepid"
DELIVERY = "koi_tce_delivname"

# The two classes a model learns, and the three valid classes of the catalogue.
LEARNABLE = ("CONFIRMED", "FALSE POSITIVE")
VALID_CLASSES = ("CONFIRMED", "FALSE POSITIVE", "CANDIDATE")

# Columns that must never become features: identifiers, the four false-positive
# flags (they give the class away), provenance, free text, names and dates.
NOT_FEATURES = (
    "index", "kepid", "koi_fpflag_nt", "koi_fpflag_ss", "koi_fpflag_co", "koi_fpflag_ec",
    "koi_eccen_err1", "koi_sparprov", "koi_trans_mod", "koi_datalink_dvr", "koi_datalink_dvs",
    "koi_tce_delivname", "koi_parm_prov", "koi_limbdark_mod", "koi_fittype", "koi_disp_prov",
    "koi_comment", "kepoi_name", "kepler_name", "koi_vet_date", "koi_pdisposition",
)

# The planet/star radius ratio with its lower (stored negative) and upper error.
RATIO, RATIO_ERR_LOW, RATIO_ERR_HIGH = "koi_ror", "koi_ror_err2", "koi_ror_err1"

# The catalogue's stored schema, used by the SQL oracles that enumerate columns.
CATALOGUE_COLUMNS = (
    ("rowid", "bigint"), ("kepid", "bigint"), ("kepoi_name", "string"), ("kepler_name", "string"),
    ("koi_disposition", "string"), ("koi_pdisposition", "string"), ("koi_score", "double"),
    ("koi_fpflag_nt", "int"), ("koi_fpflag_ss", "int"), ("koi_fpflag_co", "int"), ("koi_fpflag_ec", "int"),
    ("koi_period", "double"), ("koi_period_err1", "double"), ("koi_period_err2", "double"),
    ("koi_time0bk", "double"), ("koi_time0_err1", "double"), ("koi_time0_err2", "double"),
    ("koi_eccen", "double"), ("koi_eccen_err1", "string"), ("koi_impact", "double"),
    ("koi_duration", "double"), ("koi_depth", "double"), ("koi_ror", "double"),
    ("koi_ror_err1", "double"), ("koi_ror_err2", "double"), ("koi_prad", "double"),
    ("koi_teq", "double"), ("koi_insol", "double"), ("koi_model_snr", "double"),
    ("koi_tce_plnt_num", "int"), ("koi_tce_delivname", "string"), ("koi_steff", "double"),
    ("koi_slogg", "double"), ("koi_srad", "double"), ("ra", "double"), ("dec", "double"),
    ("koi_kepmag", "double"), ("koi_ldm_coeff4", "double"), ("koi_ldm_coeff3", "double"),
    ("koi_sparprov", "string"), ("koi_trans_mod", "string"), ("koi_datalink_dvr", "string"),
    ("koi_datalink_dvs", "string"), ("koi_parm_prov", "string"), ("koi_limbdark_mod", "string"),
    ("koi_fittype", "string"), ("koi_disp_prov", "string"), ("koi_comment", "string"),
    ("koi_vet_date", "date"),
)

_NAMES = [n for n, _ in CATALOGUE_COLUMNS]
_FEATURE_CANDIDATES = [n for n in _NAMES if n not in NOT_FEATURES]
_NUMERIC_FEATURES = [n for n, t in CATALOGUE_COLUMNS if n not in NOT_FEATURES and n != KEY and t in ("bigint", "int", "double")]
_LEARNABLE_SQL = "koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE')"


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def catalogue(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw catalogue as stored."""
    return read_table(spark, table_dir, CATALOGUE)


def learnable_rows(df: DataFrame) -> DataFrame:
    """Rows of the two learnable classes, exact strings only."""
    return table.filter_classes(df, CLASS, LEARNABLE)


def feature_candidates(df: DataFrame) -> DataFrame:
    """The catalogue without the columns that must not become features."""
    return table.drop_columns(df, NOT_FEATURES)


def _learnable_numeric(spark: SparkSession, table_dir: str) -> tuple[DataFrame, list[str]]:
    rows = feature_candidates(learnable_rows(catalogue(spark, table_dir)))
    return rows, numeric_columns(rows, exclude=[KEY])


def select_named_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Key, class and vetting score of every stored row."""
    return table.select_columns(catalogue(spark, table_dir), [KEY, CLASS, SCORE])


SELECT_NAMED_COLUMNS_SQL = "SELECT rowid, koi_disposition, koi_score FROM koi_cumulative"


def column_slice_preview(spark: SparkSession, table_dir: str) -> DataFrame:
    """Columns at positions 10 to 19 of the 50 rows with the smallest keys (copies count).

    Planned as a take-ordered: each task keeps its own 50 smallest keys, so
    only 50 rows per task reach the final merge.
    """
    df = catalogue(spark, table_dir)
    first = df.orderBy(col(KEY)).limit(50)
    return table.slice_columns(first, 10, 20)


COLUMN_SLICE_PREVIEW_SQL = (
    "SELECT " + ", ".join(_q(n) for n in _NAMES[10:20]) + " FROM koi_cumulative ORDER BY rowid LIMIT 50"
)


def drop_listed_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row without the identifier, flag, provenance and text columns."""
    return feature_candidates(catalogue(spark, table_dir))


DROP_LISTED_COLUMNS_SQL = "SELECT " + ", ".join(_q(n) for n in _FEATURE_CANDIDATES) + " FROM koi_cumulative"


def class_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows whose class is exactly CONFIRMED or FALSE POSITIVE, all columns."""
    return learnable_rows(catalogue(spark, table_dir))


CLASS_FILTER_SQL = f"SELECT * FROM koi_cumulative WHERE {_LEARNABLE_SQL}"


def constant_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Columns with one distinct value (NULL counting) over the learnable rows, after the drop list."""
    return clean.constant_column_rows(feature_candidates(learnable_rows(catalogue(spark, table_dir))))


def _constant_test_sql(name: str) -> str:
    c = _q(name)
    return (
        f"SELECT '{name}' AS column_name, count(*) > 0 AND (count({c}) = 0 OR "
        f"(count({c}) = count(*) AND min({c}) = max({c}))) AS is_constant FROM learnable"
    )


CONSTANT_COLUMNS_SQL = (
    f"WITH learnable AS (SELECT * FROM koi_cumulative WHERE {_LEARNABLE_SQL}) "
    "SELECT column_name FROM ("
    + " UNION ALL ".join(_constant_test_sql(n) for n in _FEATURE_CANDIDATES)
    + ") WHERE is_constant"
)


def fill_missing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row with NULL and NaN set to 0 in numbers and NULL set to '0' in text; dates kept."""
    return clean.fill_missing(catalogue(spark, table_dir), 0)


def _fill_sql(name: str, dtype: str) -> str:
    c = _q(name)
    if dtype == "double":
        return f"coalesce(CASE WHEN isnan({c}) THEN 0.0 ELSE {c} END, 0.0) AS {c}"
    if dtype == "bigint":
        return f"coalesce({c}, CAST(0 AS BIGINT)) AS {c}"
    if dtype == "int":
        return f"coalesce({c}, CAST(0 AS INTEGER)) AS {c}"
    if dtype == "string":
        return f"coalesce({c}, '0') AS {c}"
    return c


FILL_MISSING_SQL = "SELECT " + ", ".join(_fill_sql(n, t) for n, t in CATALOGUE_COLUMNS) + " FROM koi_cumulative"


def join_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Learnable rows' measurements joined to their class on the row key.

    An inner equi-join on ``rowid``: a key stored k times gives k*k rows.
    Spark picks a broadcast only when AQE measures the class side small;
    otherwise both sides shuffle on the key.
    """
    rows = learnable_rows(catalogue(spark, table_dir))
    measurements = rows.drop(CLASS)
    labels = rows.select(col(KEY), col(CLASS))
    return table.join_on_key(measurements, labels, KEY)


JOIN_LABELS_SQL = (
    f"WITH l AS (SELECT * EXCLUDE (koi_disposition) FROM koi_cumulative WHERE {_LEARNABLE_SQL}), "
    f"r AS (SELECT rowid, koi_disposition FROM koi_cumulative WHERE {_LEARNABLE_SQL}) "
    "SELECT * FROM l JOIN r USING (rowid)"
)


def ror_error_bounds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Key and the lower and upper bounds of the radius ratio, without any fill."""
    df = catalogue(spark, table_dir)
    bounded = clean.add_error_bounds(df, RATIO, RATIO_ERR_LOW, RATIO_ERR_HIGH)
    return bounded.select(col(KEY), f"{RATIO}_min", f"{RATIO}_max")


ROR_ERROR_BOUNDS_SQL = (
    "SELECT rowid, koi_ror + koi_ror_err2 AS koi_ror_min, koi_ror + koi_ror_err1 AS koi_ror_max FROM koi_cumulative"
)


def catalogue_shape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored rows (copies counted) and columns of the catalogue."""
    return profile.table_shape(catalogue(spark, table_dir))


CATALOGUE_SHAPE_SQL = (
    "SELECT count(*) AS n_rows, CAST((SELECT count(*) FROM information_schema.columns "
    "WHERE table_name = 'koi_cumulative') AS INTEGER) AS n_cols FROM koi_cumulative"
)


def schema_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Position, name, SQL type and NULL count of every catalogue column."""
    return profile.profile_columns(catalogue(spark, table_dir))


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{n}' AS column_name, '{t}' AS data_type, "
    f"count(*) - count({_q(n)}) AS n_null FROM koi_cumulative"
    for i, (n, t) in enumerate(CATALOGUE_COLUMNS)
)


def disposition_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per stored class value; NULL is a group of its own."""
    return profile.value_counts(catalogue(spark, table_dir), CLASS)


DISPOSITION_COUNTS_SQL = "SELECT koi_disposition, count(*) AS count FROM koi_cumulative GROUP BY koi_disposition"


def distinct_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact distinct values of every column, NULL counted as one value."""
    return profile.distinct_counts(catalogue(spark, table_dir))


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(DISTINCT {_q(n)}) + max(CASE WHEN {_q(n)} IS NULL THEN 1 ELSE 0 END) "
    f"AS n_distinct FROM koi_cumulative"
    for n in _NAMES
)


def approx_distinct_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values per column in one pass of HyperLogLog++ sketches."""
    return profile.approx_distinct_counts(catalogue(spark, table_dir))


def describe_time0_err1(spark: SparkSession, table_dir: str) -> DataFrame:
    """n, mean, sample deviation, min and max of koi_time0_err1 over the learnable rows, before any fill."""
    return profile.describe_column(learnable_rows(catalogue(spark, table_dir)), "koi_time0_err1")


DESCRIBE_TIME0_ERR1_SQL = (
    "SELECT count(koi_time0_err1) AS n, avg(koi_time0_err1) AS mean, stddev_samp(koi_time0_err1) AS stddev, "
    "min(koi_time0_err1) AS min, max(koi_time0_err1) AS max "
    f"FROM koi_cumulative WHERE {_LEARNABLE_SQL}"
)


def describe_numeric_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed summary statistics of every surviving numeric column over the learnable rows."""
    rows, cols = _learnable_numeric(spark, table_dir)
    return profile.describe_columns(rows, cols)


def _valid_sql(name: str, dtype: str) -> str:
    c = _q(name)
    if dtype == "double":
        return f"CASE WHEN NOT isnan({c}) THEN {c} END"
    return f"CAST({c} AS DOUBLE)"


_TYPES = dict(CATALOGUE_COLUMNS)

DESCRIBE_NUMERIC_COLUMNS_SQL = (
    f"WITH learnable AS (SELECT * FROM koi_cumulative WHERE {_LEARNABLE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, "
        f"min(v) AS min, max(v) AS max FROM (SELECT {_valid_sql(n, _TYPES[n])} AS v FROM learnable)"
        for n in _NUMERIC_FEATURES
    )
)


def approx_feature_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quartiles of every surviving numeric column over the learnable rows.

    One pass of mergeable quantile sketches (rank error at most n / 10000).
    """
    rows, cols = _learnable_numeric(spark, table_dir)
    return profile.approx_quantiles(rows, cols, (0.25, 0.5, 0.75), accuracy=10000)


def class_counts_by_delivery(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per (delivery, class) pair as stored."""
    return profile.value_counts(catalogue(spark, table_dir), [DELIVERY, CLASS])


CLASS_COUNTS_BY_DELIVERY_SQL = (
    "SELECT koi_tce_delivname, koi_disposition, count(*) AS count FROM koi_cumulative "
    "GROUP BY koi_tce_delivname, koi_disposition"
)


def feature_means_by_class(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per learnable class and surviving numeric column: cells used and their mean."""
    rows, cols = _learnable_numeric(spark, table_dir)
    return profile.means_by_group(rows, CLASS, cols)


FEATURE_MEANS_BY_CLASS_SQL = (
    f"WITH learnable AS (SELECT * FROM koi_cumulative WHERE {_LEARNABLE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT koi_disposition, '{n}' AS column_name, count(v) AS n, avg(v) AS mean "
        f"FROM (SELECT koi_disposition, {_valid_sql(n, _TYPES[n])} AS v FROM learnable) GROUP BY koi_disposition"
        for n in _NUMERIC_FEATURES
    )
)


def row_rule_violations(df: DataFrame) -> DataFrame:
    """``(rowid, rule)`` for every distinct key and rule it breaks.

    Row-local rules are evaluated in the scan; ``repeated_row`` comes from a
    count per key with map-side partial counts. The two parts are unioned and
    made distinct on the small ``(rowid, rule)`` pairs.
    """
    cls, score = col(CLASS), col(SCORE)
    rules = F.array(
        F.when(~F.coalesce(cls.isin(list(VALID_CLASSES)), F.lit(False)), F.lit("bad_class")),
        F.when(col(RATIO_ERR_LOW) > 0, F.lit("lower_error_positive")),
        F.when(col(RATIO_ERR_HIGH) < 0, F.lit("upper_error_negative")),
        F.when(score.isNotNull() & (F.isnan(score) | (score < 0) | (score > 1)), F.lit("score_range")),
    )
    local = df.select(col(KEY), F.explode(F.array_compact(rules)).alias("rule"))
    repeated = (
        df.groupBy(col(KEY)).count().where(F.col("count") > 1).select(col(KEY), F.lit("repeated_row").alias("rule"))
    )
    return local.unionByName(repeated).distinct()


def catalogue_row_checks(spark: SparkSession, table_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every (rowid, rule) broken by a catalogue row; the breaking rows go to a quarantine table.

    The quarantine holds each breaking row once with the list of its rules,
    written as Parquet (replacing earlier output) under ``quarantine`` or a
    new folder under the session's shared root.
    """
    df = catalogue(spark, table_dir)
    shared_root(spark)
    broken = row_rule_violations(df).checkpoint(eager=True)
    per_row = broken.groupBy(col(KEY)).agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    target = quarantine or quarantine_dir(spark, "catalogue_row_checks")
    table.dedup_on_key(df.join(per_row, KEY), KEY).write.mode("overwrite").parquet(target)
    return broken


CATALOGUE_ROW_CHECKS_SQL = (
    "SELECT DISTINCT rowid, rule FROM ("
    "SELECT rowid, 'bad_class' AS rule FROM koi_cumulative "
    "WHERE koi_disposition IS NULL OR koi_disposition NOT IN ('CONFIRMED', 'FALSE POSITIVE', 'CANDIDATE') "
    "UNION ALL SELECT rowid, 'lower_error_positive' FROM koi_cumulative WHERE koi_ror_err2 > 0 "
    "UNION ALL SELECT rowid, 'upper_error_negative' FROM koi_cumulative WHERE koi_ror_err1 < 0 "
    "UNION ALL SELECT rowid, 'score_range' FROM koi_cumulative "
    "WHERE isnan(koi_score) OR koi_score < 0 OR koi_score > 1 "
    "UNION ALL SELECT rowid, 'repeated_row' FROM koi_cumulative GROUP BY rowid HAVING count(*) > 1)"
)


def schema_against_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalogue's columns compared with the hand-kept column dictionary."""
    df = catalogue(spark, table_dir)
    dictionary = read_table(spark, table_dir, DICTIONARY)
    return profile.schema_against_dictionary(spark, df, dictionary)


SCHEMA_AGAINST_DICTIONARY_SQL = (
    "WITH t AS (SELECT column_name, CAST(ordinal_position - 1 AS INTEGER) AS table_position, "
    "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS table_type "
    "FROM information_schema.columns WHERE table_name = 'koi_cumulative'), "
    "d AS (SELECT column_name, CAST(position AS INTEGER) AS dictionary_position, data_type AS dictionary_type "
    "FROM koi_columns) "
    "SELECT coalesce(t.column_name, d.column_name) AS column_name, t.column_name IS NOT NULL AS in_table, "
    "d.column_name IS NOT NULL AS in_dictionary, table_position, dictionary_position, table_type, "
    "dictionary_type, coalesce(table_position = dictionary_position AND table_type = dictionary_type, false) "
    "AS matches FROM t FULL OUTER JOIN d ON t.column_name = d.column_name"
)


def candidates_per_star(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per host star: distinct candidate rows, and how many are CONFIRMED or FALSE POSITIVE.

    Copies are removed on the three needed columns only; the per-star counts
    then use map-side partial aggregation, so a star holding a large share of
    all rows sends one partial row per task, not its rows.
    """
    df = catalogue(spark, table_dir).select(col(KEY), col(STAR), col(CLASS))
    rows = df.dropDuplicates([KEY])
    cls = col(CLASS)
    return rows.groupBy(col(STAR)).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count_if(cls == "CONFIRMED").alias("n_confirmed"),
        F.count_if(cls == "FALSE POSITIVE").alias("n_false_positive"),
    )


CANDIDATES_PER_STAR_SQL = (
    "SELECT kepid, count(*) AS n_candidates, "
    "count(*) FILTER (WHERE koi_disposition = 'CONFIRMED') AS n_confirmed, "
    "count(*) FILTER (WHERE koi_disposition = 'FALSE POSITIVE') AS n_false_positive "
    "FROM (SELECT DISTINCT rowid, kepid, koi_disposition FROM koi_cumulative) GROUP BY kepid"
)


def dedup_catalogue(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per distinct rowid (stored copies are identical), columns in stored order."""
    return table.dedup_on_key(catalogue(spark, table_dir), KEY)


DEDUP_CATALOGUE_SQL = "SELECT * FROM koi_cumulative QUALIFY row_number() OVER (PARTITION BY rowid) = 1"

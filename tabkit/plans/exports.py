"""Raw CSV exports of the catalogue and CSV round trips.

The exports arrive as text files; the table ``koi_export_lines`` holds them
as physical lines ``(path, line_no, line)``. Every line is classified on its
own (skipped, well-formed row or malformed), so the ingest is one parallel
projection with no shuffle, whatever the size of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.plans.catalogue import catalogue
from tabkit.session import run_dir
from tabkit.session import table as read_table
from tabkit.sources import exports, files

EXPORT_LINES = "koi_export_lines"

# The header of every export file: 13 catalogue columns with their declared types.
EXPORT_COLUMNS = (
    ("rowid", "bigint"), ("kepid", "bigint"), ("kepoi_name", "string"), ("koi_disposition", "string"),
    ("koi_score", "double"), ("koi_period", "double"), ("koi_time0_err1", "double"), ("koi_ror", "double"),
    ("koi_ror_err1", "double"), ("koi_ror_err2", "double"), ("koi_eccen_err1", "string"),
    ("koi_vet_date", "date"), ("koi_comment", "string"),
)


def export_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored export files as lines ``(path, line_no, line)``."""
    return read_table(spark, table_dir, EXPORT_LINES)


def ingest_exports(lines: DataFrame, out: str) -> DataFrame:
    """Classify every export line once and store it; return the well-formed rows.

    All lines are written in one pass to ``out`` partitioned by ``kind``
    (replacing earlier output): ``kind=row`` holds the typed rows and
    ``kind=malformed`` is the quarantine of malformed lines with their path,
    line number and text. Types are declared, never inferred. Returns the
    rows ``(path, line_no, <declared fields>)`` read back from storage.
    """
    classified = exports.classify_lines(lines, EXPORT_COLUMNS)
    classified.write.mode("overwrite").partitionBy("kind").parquet(out)
    return stored_rows(lines.sparkSession, out)


def stored_rows(spark: SparkSession, out: str) -> DataFrame:
    """Well-formed rows of a folder written by ``ingest_exports``."""
    stored = spark.read.parquet(out).where(F.col("kind") == "row")
    return stored.select("path", "line_no", *[n for n, _ in EXPORT_COLUMNS])


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines ``(path, line_no, line)`` of a folder written by ``ingest_exports``."""
    return spark.read.parquet(out).where(F.col("kind") == "malformed").select("path", "line_no", "line")


def csv_export_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest the stored export lines with the catalogue schema, quarantining malformed lines."""
    return ingest_exports(export_lines(spark, table_dir), run_dir(spark, "csv_export_ingest"))


def export_ingest_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per export file: all lines, skipped lines, well-formed rows and malformed lines."""
    classified = exports.classify_lines(export_lines(spark, table_dir), EXPORT_COLUMNS)
    return exports.ingest_report(classified)


def export_inferred_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """The type that each column of each export file has by its values, to find files that do not fit the schema."""
    return exports.infer_types(export_lines(spark, table_dir), [n for n, _ in EXPORT_COLUMNS])


def round_trip_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV with a header into ``folder`` (replacing it) and read it back with its schema.

    The options make the trip exact: NULL is written as ``\\N`` apart from the
    empty string, quotes are doubled, spaces kept and values may span lines.
    """
    files.write_csv_lossless(df, folder)
    return files.read_csv_lossless(df.sparkSession, folder, df.schema)


def csv_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole raw catalogue written as CSV into a new folder and read back."""
    return round_trip_csv(catalogue(spark, table_dir), run_dir(spark, "csv_round_trip"))


CSV_ROUND_TRIP_SQL = "SELECT * FROM koi_cumulative"


def _export_fields_sql() -> str:
    # DuckDB: cut a line into CSV fields (quoted fields may hold commas and doubled quotes)
    # and keep the cut only when the fields rebuild the whole line.
    text = "CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') ELSE regexp_replace(line, '\\r$', '') END"
    header = ",".join(n for n, _ in EXPORT_COLUMNS)
    return (
        f"WITH t AS (SELECT path, line_no, line, {text} AS text FROM koi_export_lines), "
        "c AS (SELECT *, text LIKE '#%' OR text = '' "
        f"OR text = '{header}' AS skipped, "
        "regexp_extract_all(text || ',', '(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1) AS raw FROM t), "
        "f AS (SELECT *, NOT skipped AND len(raw) = 13 AND array_to_string(raw, ',') = text AS shaped, "
        "list_transform(raw, lambda x: NULLIF(CASE WHEN x LIKE '\"%' THEN replace(x[2:-2], '\"\"', '\"') ELSE x END, '')) "
        "AS v FROM c)"
    )


_IS_NUMBER = (
    "regexp_full_match({}, '\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)(e[+-]?\\d+)?|nan|[+-]?inf(inity)?)\\s*', 'i')"
)


def _typed_sql(i: int, dtype: str) -> str:
    v = f"v[{i + 1}]"
    if dtype == "string":
        return v
    if dtype == "date":
        return f"TRY_CAST(try_strptime({v}, '%Y-%m-%d') AS DATE)"
    return f"CASE WHEN {_IS_NUMBER.format(v)} THEN TRY_CAST({v} AS {'BIGINT' if dtype == 'bigint' else 'DOUBLE'}) END"


_TYPED = ", ".join(f"{_typed_sql(i, t)} AS {n}" for i, (n, t) in enumerate(EXPORT_COLUMNS))
_PARSE_OK = " AND ".join(f"({_typed_sql(i, t)} IS NOT NULL OR v[{i + 1}] IS NULL)" for i, (n, t) in enumerate(EXPORT_COLUMNS))

CSV_EXPORT_INGEST_SQL = (
    f"{_export_fields_sql()} SELECT path, line_no, {_TYPED} FROM f WHERE shaped AND {_PARSE_OK}"
)

EXPORT_INGEST_REPORT_SQL = (
    f"{_export_fields_sql()}, k AS (SELECT path, CASE WHEN skipped THEN 'skipped' "
    f"WHEN shaped AND {_PARSE_OK} THEN 'row' ELSE 'malformed' END AS kind FROM f) "
    "SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE kind = 'skipped') AS n_skipped, "
    "count(*) FILTER (WHERE kind = 'row') AS n_rows, count(*) FILTER (WHERE kind = 'malformed') AS n_malformed "
    "FROM k GROUP BY path"
)

_WHOLE = "regexp_full_match(x, '\\s*[+-]?\\d+\\s*')"
EXPORT_INFERRED_TYPES_SQL = (
    f"{_export_fields_sql()}, names AS (SELECT unnest({[n for n, _ in EXPORT_COLUMNS]}) AS column_name, "
    "unnest(range(13)) AS position), "
    "cells AS (SELECT path, position, column_name, CASE WHEN NOT skipped THEN v[position + 1] END AS x FROM f, names) "
    "SELECT path, CAST(position AS INTEGER) AS position, column_name, CASE WHEN count(x) = 0 THEN 'string' "
    f"WHEN bool_and({_WHOLE} AND TRY_CAST(x AS INTEGER) IS NOT NULL) FILTER (WHERE x IS NOT NULL) THEN 'int' "
    f"WHEN bool_and({_WHOLE} AND TRY_CAST(x AS BIGINT) IS NOT NULL) FILTER (WHERE x IS NOT NULL) THEN 'bigint' "
    f"WHEN bool_and({_IS_NUMBER.format('x')}) FILTER (WHERE x IS NOT NULL) THEN 'double' "
    "WHEN bool_and(try_strptime(x, '%Y-%m-%d') IS NOT NULL) FILTER (WHERE x IS NOT NULL) THEN 'date' "
    "ELSE 'string' END AS data_type FROM cells GROUP BY path, position, column_name"
)

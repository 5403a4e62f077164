"""Compare results of the library with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("koi_cumulative", "koi_revisions", "koi_export_lines", "doc_lines", "koi_columns")


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``table_dir`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of a value: rounded doubles, NaN as text, naive UTC times, tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_matches_sql(df, table_dir: str, sql: str) -> None:
    """``df`` holds the same multiset of rows, with the same column names, as ``sql`` in DuckDB."""
    rel = duck(table_dir).sql(sql)
    assert df.columns == rel.columns
    assert rows_of(df.collect()) == rows_of(rel.fetchall())

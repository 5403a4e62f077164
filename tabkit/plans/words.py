"""Word counts over plain text files.

The corpus is stored as the table ``doc_lines`` of physical lines
``(path, line_no, line)``; the whole word-count job reads a folder of text
files instead. Words come from cutting each line at single spaces (see
``tabkit.functions.text``). Counting is a grouped aggregation with map-side
partial counts, so a very common word or a very long file never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabkit.operators import table, text
from tabkit.session import run_dir
from tabkit.session import table as read_table
from tabkit.sources import files

DOC_LINES = "doc_lines"
TOP = 20
TOP_PER_FILE = 5


def doc_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored text files as lines ``(path, line_no, line)``."""
    return read_table(spark, table_dir, DOC_LINES)


# DuckDB: the words of a line with its trailing carriage return removed, cut at single
# spaces; an empty line gives one empty word, a line of only spaces none.
_LINE = "regexp_replace(line, '\\r$', '')"
_WORDS_SQL = (
    f"CASE WHEN {_LINE} = '' THEN [''] WHEN rtrim({_LINE}, ' ') = '' THEN []::VARCHAR[] "
    f"ELSE string_split(rtrim({_LINE}, ' '), ' ') END"
)
_TOKENS_SQL = f"SELECT path, line_no, unnest({_WORDS_SQL}) AS word FROM doc_lines"


def tokenize_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per word occurrence with its file, line and zero-based position."""
    return text.tokenize(doc_lines(spark, table_dir), keep=["path", "line_no"])


TOKENIZE_LINES_SQL = (
    f"SELECT path, line_no, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS position, unnest(w) AS word "
    f"FROM (SELECT path, line_no, {_WORDS_SQL} AS w FROM doc_lines)"
)


def word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return text.word_count(doc_lines(spark, table_dir))


WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word"


def top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """The twenty most frequent words, ranked, ties by code-point order."""
    return table.rank_top_k(text.word_count(doc_lines(spark, table_dir)), "count", TOP, ["word"])


TOP_WORDS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count "
    f"FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT {TOP}"
)


def word_count_per_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of every word in each file."""
    return text.word_count_per_group(doc_lines(spark, table_dir), "path")


WORD_COUNT_PER_FILE_SQL = f"SELECT path, word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY path, word"


def top_words_per_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five most frequent words of each file, ranked, ties by code-point order."""
    per_file = text.word_count_per_group(doc_lines(spark, table_dir), "path")
    ranked = table.rank_top_k_per_group(per_file, "path", "count", TOP_PER_FILE, ["word"])
    return ranked.select("path", "rank", "word", "count")


TOP_WORDS_PER_FILE_SQL = (
    "SELECT path, rank, word, count FROM (SELECT path, word, count, "
    "CAST(row_number() OVER (PARTITION BY path ORDER BY count DESC, word) AS INTEGER) AS rank "
    f"FROM ({WORD_COUNT_PER_FILE_SQL})) WHERE rank <= {TOP_PER_FILE}"
)


def word_file_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per word: how many files hold it and its total occurrences."""
    return text.word_file_frequency(doc_lines(spark, table_dir), "path")


WORD_FILE_FREQUENCY_SQL = (
    f"SELECT word, count(DISTINCT path) AS n_files, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word"
)


def approx_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """The twenty most frequent words estimated in one pass with bounded memory per task."""
    return text.approx_top_words(doc_lines(spark, table_dir), k=TOP)


def approx_distinct_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact word occurrences and an estimate of the vocabulary size."""
    return text.approx_distinct_words(doc_lines(spark, table_dir))


def count_words_in_folder(spark: SparkSession, folder: str, k: int = TOP) -> DataFrame:
    """The whole text job: read every text file under ``folder`` as lines and return the k most frequent words."""
    lines = files.read_lines(spark, folder)
    return table.top_k(text.word_count(lines), "count", k, ["word"])


def store_text_files(lines: DataFrame, folder: str) -> None:
    """Write each file of a ``(path, line_no, line)`` table as a text file under ``folder``."""
    files.write_text_files(lines, folder)


def text_files_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write every stored text file to a new folder and read all files back as numbered lines."""
    folder = run_dir(spark, "text_files")
    store_text_files(doc_lines(spark, table_dir), folder)
    return files.read_numbered_lines(spark, folder)


TEXT_FILES_ROUND_TRIP_SQL = f"SELECT path, line_no, {_LINE} AS line FROM doc_lines"

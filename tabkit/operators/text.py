"""Word operators over tables of text lines.

Lines are split into words by ``tabkit.functions.line_words``; all counting
is grouped aggregation with map-side partial counts, so a very frequent word
or a very long file does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.functions import col, line_words, strip_line_end


def tokenize(df: DataFrame, line: str = "line", keep: Sequence[str] = (), strip_cr: bool = True) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``position`` (zero-based) and ``word``.

    A trailing carriage return is removed first when ``strip_cr`` is set.
    """
    text = strip_line_end(col(line)) if strip_cr else col(line)
    return df.select(*[col(k) for k in keep], F.posexplode(line_words(text)).alias("position", "word"))


def words(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence, without positions: the ``keep`` columns and ``word``."""
    return df.select(*[col(k) for k in keep], F.explode(line_words(strip_line_end(col(line)))).alias("word"))


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every word over all lines: ``(word, count)``."""
    return words(df, line).groupBy("word").count()


def word_count_per_group(df: DataFrame, group: str, line: str = "line") -> DataFrame:
    """Occurrences of every word within each group (e.g. file): ``(group, word, count)``."""
    return words(df, line, keep=[group]).groupBy(col(group), "word").count()


def word_file_frequency(df: DataFrame, group: str = "path", line: str = "line") -> DataFrame:
    """Per word: ``n_files`` (groups holding it) and ``count`` (total occurrences)."""
    per_file = word_count_per_group(df, group, line)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("count").cast("bigint").alias("count")
    )


def _heavy_hitters(capacity: int):
    """Misra-Gries summary of each task's words, in memory bounded by ``capacity``.

    Every kept count is at most the true count and falls short of it by at
    most (words seen by the task) / (capacity + 1); summing the summaries of
    all tasks keeps that guarantee for the whole input.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                # Subtract the (capacity + 1)-th largest count from all: the
                # Misra-Gries decrement step. Words that fall to zero stay while
                # there is room, so a text of rare words leaves some too.
                largest = summary.nlargest(capacity + 1)
                summary = largest.iloc[:-1] - largest.iloc[-1]
        yield pd.DataFrame({"word": summary.index.astype(object), "count": summary.values.astype("int64")})

    return summarize


def approx_top_words(df: DataFrame, k: int = 20, line: str = "line", capacity: int = 5000) -> DataFrame:
    """The ``k`` most frequent words estimated in one pass with bounded memory per task.

    Each task keeps a Misra-Gries summary of at most ``capacity`` words; the
    summaries (at most ``capacity`` rows per task) are summed per word and the
    top ``k`` estimates are ranked, ties by word. Every estimate is below the
    true count by at most N / (capacity + 1) for N word occurrences.
    """
    from tabkit.operators.table import rank_top_k

    summaries = words(df, line).mapInPandas(_heavy_hitters(capacity), "word string, count bigint")
    merged = summaries.groupBy("word").agg(F.greatest(F.sum("count"), F.lit(1)).cast("bigint").alias("count"))
    return rank_top_k(merged, "count", k, ["word"])


def approx_distinct_words(df: DataFrame, line: str = "line", rsd: float = 0.005) -> DataFrame:
    """One row: ``n_words`` (exact occurrences) and ``n_distinct`` (HyperLogLog++ estimate)."""
    w = words(df, line)
    return w.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.approx_count_distinct("word", rsd).cast("bigint").alias("n_distinct"),
    )

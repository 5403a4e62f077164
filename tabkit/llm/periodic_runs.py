"""Find stretches of words that repeat with a period, and collapse each to its first period.

A run of period q that is at least four periods long holds, for the smallest power
of two not below q, a block of that length at a multiple of it whose nearest
occurrence before or after lies exactly q words away in the same run. So the nearest
occurrences of such blocks give all candidate periods, and the stretch around each
candidate is extended as far as words q apart are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.llm.suffix_blocks import neighbouring_occurrences

MIN_WORDS, MIN_PERIODS = 6, 4
#: Words that are indexed together; a longer document is indexed on its own.
INDEXED_WORDS = 32_768

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("text", pa.string())])
_FOUND_SQL = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


def split_words(text: str | None) -> list[str]:
    """The words of a text, between spaces, tabs and line ends."""
    for space in "\t\n\v\f\r":
        text = (text or "").replace(space, " ")
    return [w for w in text.split(" ") if w]


def _same_before(symbols: np.ndarray, end: int, period: int) -> int:
    """The first place from which on, up to ``end``, all symbols are the same as ``period`` later."""
    step = 16
    while end:
        first = max(end - step, 0)
        other = np.flatnonzero(symbols[first:end] != symbols[first + period : end + period])
        if len(other):
            return first + int(other[-1]) + 1
        end, step = first, step * 2
    return 0


def _same_after(symbols: np.ndarray, first: int, period: int) -> int:
    """The first place from ``first`` on whose symbol is not the same as ``period`` later."""
    step, last = 16, len(symbols) - period
    while first < last:
        end = min(first + step, last)
        other = np.flatnonzero(symbols[first:end] != symbols[first + period : end + period])
        if len(other):
            return first + int(other[0])
        first, step = end, step * 2
    return last


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``symbols``, in that order.

    A run has at least MIN_WORDS symbols and MIN_PERIODS periods and cannot be
    extended on either side.
    """
    length, at, period = neighbouring_occurrences(symbols)
    # A period of up to half a block's length is found by shorter blocks.
    own = (period * 2 > length) | (length == 2)
    length, at, period = length[own], at[own], period[own]
    order = np.lexsort((at, period))
    length, at, period = length[order], at[order], period[order]
    # Blocks that follow on each other with one period belong to one stretch.
    new = np.ones(len(at), bool)
    new[1:] = (period[1:] != period[:-1]) | (at[1:] > at[:-1] + length[:-1])
    runs = set()
    for first, q in zip(at[new].tolist(), period[new].tolist()):
        start = _same_before(symbols, first, q)
        size = _same_after(symbols, first, q) + q - start
        if size >= max(MIN_WORDS, MIN_PERIODS * q):
            runs.add((start, size, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapse(texts: list[list[str]]) -> Iterator[tuple[list[dict[str, int]], str]]:
    """The runs of each list of words, and its words without repeated periods."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    words = np.empty(starts[-1], object)
    for start, text in zip(starts, texts):
        words[start : start + len(text)] = text
    symbols = pd.factorize(words)[0].astype(np.int64)
    # After each text stands a symbol of its own, so that no run goes from one into the next.
    ends = starts[1:] - 1
    symbols[ends] = symbols.max(initial=0) + 1 + np.arange(len(ends))
    runs = find_runs(symbols)
    keep = np.ones(len(words), bool)
    for start, size, period in runs:
        keep[start + period : start + size] = False
    owners = np.searchsorted(starts, [r[0] for r in runs], "right") - 1
    found: dict[int, list[dict[str, int]]] = {}
    for owner, (start, size, period) in zip(owners.tolist(), runs):
        found.setdefault(owner, []).append({"start": start - int(starts[owner]), "length": size, "period": period})
    for number, text in enumerate(texts):
        if number in found:
            text = words[starts[number] : ends[number]][keep[starts[number] : ends[number]]]
        yield found.get(number, []), " ".join(text)


def _indexed_together(texts: Iterator[str | None]) -> Iterator[list[list[str]]]:
    group, size = [], 0
    for text in texts:
        group.append(split_words(text))
        size += len(group[-1])
        if size >= INDEXED_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every document and keep the first period of each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns per row
    ``doc_id``, ``runs`` with ``start`` (a word's number from 0), ``length`` and
    ``period`` in words, ordered by start and period, and ``text``: the words that no run
    repeats, joined by one space. Null and empty texts have no runs and an empty text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _indexed_together(t.as_py() for t in batch.column(1)):
                runs, texts = zip(*_collapse(group))
                ids = batch.column(0).slice(at, len(group))
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs, pa.list_(_RUN)), pa.array(texts, pa.string())], schema=_FOUND)
                at += len(group)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _FOUND_SQL)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first is reported, then the one with the smallest period.
    Without runs its columns are null.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    longest = F.array_max(ranked)
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

"""Find benchmark passages in training documents and cut them out.

Benchmark texts are cut into windows of consecutive words. The words of each
batch of documents form one shard with its own full-text index, in which all
windows are looked up; the words they cover are merged into spans. Only words
that the benchmark uses can be part of a window, so all others are indexed as
one separator, and stretches too short for any window are left out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.fm_index import PhraseIndex
from tabkit.llm.storage import store
from tabkit.session import table

WINDOW_WORDS = 10
#: Characters of benchmark text that executors hold at a time; a larger benchmark is looked up in several passes.
BLOCK_CHARS = 4_000_000
#: Characters of the documents that share an index.
SHARD_CHARS = 4_000_000

WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_BLANKED = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))
_FOUND = "n_words long, starts array<long>, ends array<long>, item_ids array<long>, rest string"


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z only) as UTF-8: runs of digits, letters and anything beyond ASCII."""
    return (text or "").encode().lower().translate(_BLANKED).split()


class Windows:
    """The windows of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[int | None, str | None]], width: int = WINDOW_WORDS):
        self.ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            found = [self.ids.setdefault(w, len(self.ids) + 2) for w in words_of(text)]
            for at in range(max(len(found) - width, 0) + 1 if found else 0):
                owners.setdefault(tuple(found[at : at + width]), set()).add(item)
        self.by_length = {}
        for phrase in owners:
            self.by_length.setdefault(len(phrase), []).append(phrase)
        self.by_length = {n: (np.array(p), [owners[x] for x in p]) for n, p in self.by_length.items()}

    def find(self, texts: list[str | None], starts: list[np.ndarray], ends_before: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
        """Per text: its number of words, where covered spans start and end (the word after the last), and the items found.

        Spans that are known before are given by their starts and ends, and merged with the new ones.
        """
        # A separator follows each text, so that no window crosses from one to the next.
        coded = [np.fromiter((*map(self.ids.get, words_of(t), repeat(1)), 1), np.int64) for t in texts]
        sizes = [len(c) - 1 for c in coded]
        ends = np.cumsum(sizes, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        covered, items = np.zeros(total + 1, np.int64), [set() for _ in texts]
        if self.by_length and coded:
            symbols = np.concatenate(coded)
            breaks = np.append(np.flatnonzero(symbols == 1), len(symbols))
            run = np.diff(breaks, prepend=-1) - 1
            keep = np.repeat(run >= min(self.by_length), run + 1)[: len(symbols)]
            place = np.flatnonzero(keep)
            index = PhraseIndex(symbols[keep])
            for length, (phrases, owners) in self.by_length.items():
                which, at = index.find(phrases)
                at = place[at]
                text = np.searchsorted(ends + np.arange(len(ends)), at, side="right")
                at = at - text
                np.add.at(covered, at, 1)
                np.add.at(covered, at + length, -1)
                for pair in np.unique(text * len(phrases) + which).tolist():
                    items[pair // len(phrases)] |= owners[pair % len(phrases)]
        for size, end, first, after in zip(sizes, ends.tolist(), starts, ends_before):
            np.add.at(covered, end - size + np.asarray(first, np.int64), 1)
            np.add.at(covered, end - size + np.asarray(after, np.int64), -1)
        hit = np.cumsum(covered[:-1]) > 0
        for size, end, own in zip(sizes, ends.tolist(), items):
            edge = np.flatnonzero(np.diff(hit[end - size : end].astype(np.int8), prepend=0, append=0))
            yield size, edge[::2], edge[1::2], sorted(x for x in own if x is not None)


def cut_words(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """``text`` without the words of the given spans and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, after in zip(starts, ends):
        kept.append(text[at : places[first][0]])
        at = places[after - 1][1]
    return "".join([*kept, text[at:]])


def _finder(windows: Broadcast, cut: bool) -> Callable[[str, str, str], Column]:
    """A function from a text and its known spans to all that is found in it; every batch of texts is a shard or several.

    With ``cut``, texts with spans come back without them, as ``rest``.
    """

    @F.pandas_udf(_FOUND)
    def find(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shard = (batch[0].str.len().fillna(0).cumsum() // SHARD_CHARS).to_numpy()
            shards = zip(*((list(rows) for _, rows in column.groupby(shard)) for column in batch))
            found = [row for columns in shards for row in windows.value.find(*columns)]
            frame = pd.DataFrame(found, columns=["n_words", "starts", "ends", "item_ids"])
            spans = zip(batch[0], frame["starts"], frame["ends"])
            yield frame.assign(rest=pd.Series([cut_words(t, a, b) if cut and len(a) else None for t, a, b in spans], dtype="object"))

    return find


def _find_spans(docs: DataFrame, benchmark: DataFrame, width: int, block_chars: int, cut: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``starts``, ``ends`` and ``item_ids`` of what stands in ``text``, and the ``rest`` if it is to be ``cut``.

    The benchmark is looked up block by block in the whole texts; what is found
    is stored before the next block, so that a worker holds one block at a time.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    none = F.array().cast("array<long>")
    found = docs.select("*", *(none.alias(c) for c in ("starts", "ends", "item_ids")))
    for block in range(blocks):
        if block:
            found = store(found.drop("rest"), "benchmark_spans")
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        windows = Windows([tuple(r) for r in part.select("item_id", "text").collect()], width)
        find = _finder(docs.sparkSession.sparkContext.broadcast(windows), cut and block == blocks - 1)
        items = F.array_union("item_ids", "new.item_ids").alias("item_ids")
        found = found.withColumn("new", find("text", "starts", "ends")).select(*docs.columns, "new.n_words", "new.starts", "new.ends", items, "new.rest")
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where benchmark passages stand in each document.

    A passage is ``width`` consecutive words of one item, or the whole item if
    it is shorter; items without a word match nothing. ``docs`` needs ``doc_id``
    and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are
    not read. Returns one row per document: ``doc_id``, ``n_words``, ``spans``
    (numbers of the first word and of the word after the last, without overlaps)
    and ``item_ids`` (without null). Null and empty texts have no words and no spans.
    """
    found = _find_spans(docs.select("doc_id", "text"), benchmark, width, block_chars)
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    return found.select("doc_id", "n_words", spans.alias("spans"), "item_ids")


def remove_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``.

    Documents of which no word is left are dropped if they held a passage; all
    others stay, and those without a passage stay as they are. Other columns
    are kept unchanged.
    """
    found = _find_spans(docs.select(F.struct("*").alias("doc"), "text"), benchmark, width, block_chars, cut=True)
    found = found.where(F.col("rest").isNull() | F.col("rest").rlike(WORD.pattern))
    text = F.coalesce("rest", "doc.text")
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = contamination(table(spark, table_dir, "documents"), table(spark, table_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )

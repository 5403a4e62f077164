"""Score documents for toxicity by a learned lexicon of insults.

The lexicon is learned from labelled documents: whole words, or stems with many
endings, that stand in toxic documents far more often than in clean ones. Terms
are found in whole texts even when misspelled. The surroundings of each find
tell abuse from quotation, and a small logistic model turns the finds of a
document into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.fuzzy_terms import STEM, TermAutomaton, code_points
from tabkit.session import table

#: About so many labelled documents are used to fit a model, chosen by a hash of their id.
TRAINING_DOCS = 20_000
STEM_CHARS = range(3, 11)
END = "$"
#: Characters around a term that are searched for quotation marks.
CONTEXT = 60
QUOTES = np.array([ord(c) for c in "\"“”„«»‹›"], np.uint32)
_IS_WORD = np.array([chr(c).isalnum() for c in range(0x3000)])


@dataclass
class ToxicityModel:
    """A lexicon with the log-odds of each term, and the logistic model over a document's finds."""

    automaton: TermAutomaton
    odds: np.ndarray
    weights: np.ndarray

    def features(self, text: str | None) -> np.ndarray:
        """Strongest abusive find, amount of abuse, amount of quoted terms, share of misspelled ones, and 1."""
        chars = code_points(text or "")
        is_word = (chars >= len(_IS_WORD)) | _IS_WORD[np.minimum(chars, len(_IS_WORD) - 1)]
        edges = np.flatnonzero(np.diff(is_word.astype(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        word, term, misspelled = self.automaton.find(chars, starts, ends)
        if not len(word):
            return np.array([0.0, 0.0, 0.0, 0.0, 1.0])
        quotes = np.concatenate(([0], np.cumsum(np.isin(chars, QUOTES))))
        before = quotes[starts[word]] - quotes[np.maximum(starts[word] - CONTEXT, 0)]
        after = quotes[np.minimum(ends[word] + CONTEXT, len(chars))] - quotes[ends[word]]
        quoted = (before % 2 == 1) & (after > 0)
        strength = self.odds[term] * np.where(misspelled, 0.5, 1.0)
        abuse = strength[~quoted]
        return np.array([abuse.max(initial=0.0), np.log1p(abuse.sum()), np.log1p(strength[quoted].sum()), misspelled.mean(), 1.0])

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-self.features(text) @ self.weights)))


def _parts(text: str) -> set[str]:
    """The distinct words of a text, marked at their end, and the beginnings of each."""
    cleaned = "".join(c if c.isalnum() else " " for c in text.lower())
    words = set(cleaned.split())
    return {w[:n] for w in words for n in STEM_CHARS if n <= len(w)} | {w + END for w in words}


def _sketch(text: Column) -> Column:
    """The smallest hash of five words in a row, which near copies nearly always share."""

    def least(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 5, F.lit(0)))
        return F.array_min(F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(5)))))

    # As a variable of an outer function the text is split once, not once for each of its words.
    return F.transform(F.array(F.split(text, r"\s+")), least)[0]


def _count_parts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and how many clean documents each beginning and word occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {label: Counter(p for t in rows["text"] for p in _parts(t or "")) for label, rows in batch.groupby("toxic")}
            for label, found in counts.items():
                yield pd.DataFrame({"part": list(found), "toxic": label, "n": list(found.values())})

    counted = labelled.select("text", "toxic").mapInPandas(count, "part string, toxic int, n long")
    totals = (F.sum(F.when(F.col("toxic") == v, F.col("n")).otherwise(0)).alias(c) for v, c in ((1, "toxic"), (0, "clean")))
    return counted.groupBy("part").agg(*totals)


def choose_terms(parts: dict[str, tuple[float, int, int]]) -> dict[str, float]:
    """Terms with their log-odds, from parts given as log-odds, toxic and clean documents.

    Of the beginnings of a family of words, the longest that still covers nearly
    all its toxic documents is taken: the whole word if there is only one, else
    the stem they share. A stem that clean documents use too gives way to its
    continuations.
    """
    longer: dict[str, list[str]] = {}
    for part in parts:
        longer.setdefault(part[:-1][: STEM_CHARS[-1]], []).append(part)
    terms = {}

    def visit(part: str) -> None:
        odds, toxic, clean = parts[part]
        going_on = longer.get(part, [])
        heirs = [p for p in going_on if parts[p][1] >= 0.9 * toxic]
        if heirs or (going_on and clean > 0.02 * toxic):
            for p in heirs[:1] or going_on:
                visit(p)
        else:
            terms[part.removesuffix(END) if part.endswith(END) else part + STEM] = odds

    for part in parts:
        if part[:-1][: STEM_CHARS[-1]] not in parts:
            visit(part)
    return terms


def _fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps, slightly pulled to zero."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``; rows with a null label are left out. Equal texts count once, as
    toxic if at least half of their labels say so. Near copies with one label
    count once too, or any word that they share would look telling. Without any
    toxic document every text scores near zero.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, TRAINING_DOCS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    sample = sample.groupBy(_sketch(F.col("text")), "toxic").agg(F.min("text").alias("text")).persist()
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    rate_toxic, rate_clean = (F.col("toxic") + 0.1) / (toxic + 1), (F.col("clean") + 0.1) / (clean + 1)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    n = F.col("toxic") + F.col("clean")
    surely = (share + 2 / n - 2 * F.sqrt(share * (1 - share) / n + 1 / (n * n))) / (1 + 4 / n)  # lower end of Wilson's interval
    telling = _count_parts(sample).withColumn("odds", F.log(rate_toxic / rate_clean)).where((surely > 0.5) & (F.col("toxic") >= 5))
    rows = telling.orderBy(F.desc("toxic"), "part").collect()  # few: each stands in several documents of the sample
    terms = choose_terms({r["part"]: (r["odds"], r["toxic"], r["clean"]) for r in rows})

    model = ToxicityModel(TermAutomaton(list(terms)), np.array([*terms.values()], float), np.zeros(5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [shared.value.features(t) for t in batch["text"]], "y": batch["toxic"]})

    seen = sample.select("text", "toxic").mapInPandas(measure, "x array<double>, y int").collect()
    sample.unpersist()
    if seen:
        model.weights = _fit_weights(np.array([r["x"] for r in seen]), np.array([r["y"] for r in seen]))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1. Null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return docs.withColumn("toxicity", scored("text"))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score every document with a model that has never seen a fifth of them."""
    docs = table(spark, table_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.where(~held_out), table(spark, table_dir, "labels"))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )

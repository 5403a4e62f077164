"""Name the language of documents that may switch between languages.

A linear-chain conditional random field labels every word. Its features are the
word's affixes, its character trigrams and the word itself; learned transitions
say how often the language changes from one word to the next. Forward and backward
passes give each word's probabilities, whose mean over a text names its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.fuzzy_terms import code_points
from tabkit.session import table

#: About so many documents are used to fit a model, chosen by a hash of their id.
TRAINING_DOCS = 3000
UNKNOWN = "und"
FEATURE_BITS = 18
#: Characters whose features are held at a time.
CHUNK_CHARS = 1_500_000
#: Words of a training sequence, and of its stretches in one language.
SEQUENCE_WORDS, STRETCH_WORDS = 240, 30
EPOCHS, RATE = 4, 0.3

_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _slots(values: np.ndarray, kind: int) -> np.ndarray:
    """Rows of the weight table for hashed feature values of one kind."""
    return ((values * np.uint64(8) + np.uint64(kind)) * _MIX >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


@dataclass
class Words:
    """The words of some texts: their features and how many each text has."""

    trigrams: np.ndarray
    first_trigram: np.ndarray
    own: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        """Words are runs of letters, in lower case."""
        chars = code_points("\n".join(texts) + "\n").astype(np.uint64)
        letter = _LETTER[chars]
        chars = np.where(letter, chars, np.uint64(0))
        edges = np.flatnonzero(np.diff(letter.astype(np.int8), prepend=0))
        starts, ends = edges[::2], edges[1::2]
        before, after = np.concatenate((chars[:1] * 0, chars[:-1])), np.concatenate((chars[1:], chars[:1] * 0))
        trigram = (before << np.uint64(42)) ^ (chars << np.uint64(21)) ^ after
        second, last_but_one = np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts)
        place = (np.cumsum(letter) - 1)[starts]
        weighed = chars[letter] * (_MIX ** (np.arange(letter.sum()) - np.repeat(place, ends - starts)).astype(np.uint64))
        whole = np.add.reduceat(weighed, place) if len(place) else place.astype(np.uint64)
        own = np.stack([_slots(trigram[second], 1), _slots(trigram[last_but_one], 2), _slots(whole, 3)], axis=1)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return cls(_slots(trigram[letter], 0), place, own, per_text)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each word's score for every language."""
        if not len(self.own):
            return np.empty((0, weights.shape[1]), np.float32)
        return np.add.reduceat(weights[self.trigrams], self.first_trigram) + weights[self.own].sum(1)


def posteriors(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, by forward and backward passes over all sequences at once.

    ``scores`` holds the sequences one after another. The second result is the
    expected number of steps between each pair of labels.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    seen = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf))
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    state = np.ones((len(lengths), scores.shape[1]), seen.dtype) / scores.shape[1]
    for t, n in enumerate(active.tolist()):
        at = first[:n] + t
        state = (state[:n] @ step if t else state[:n]) * seen[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    steps = np.zeros_like(step)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        state = seen[at] * backward[at]
        back = state @ step.T
        total = (forward[at - 1] * back).sum(1, keepdims=True)
        steps += step * ((forward[at - 1] / total).T @ state)
        backward[at - 1] = back / back.sum(1, keepdims=True)
    found = forward * backward
    return found / found.sum(1, keepdims=True), steps


@dataclass
class LanguageModel:
    """Weights of the hashed features and of the steps between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Per text its language and the mean probability of that over its words; unknown without a letter."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        words = Words.of([t or "" for t in texts])
        found, _ = posteriors(words.scores(self.weights), words.per_text, self.transitions)
        sums = np.concatenate((np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64)))
        ends = np.cumsum(words.per_text)
        mean = (sums[ends] - sums[ends - words.per_text]) / np.maximum(words.per_text, 1)[:, None]
        best = mean.argmax(1)
        scores = np.clip(mean.max(1), 0, 1).tolist()
        return [(self.languages[b], s) if n else (UNKNOWN, 0.0) for b, s, n in zip(best, scores, words.per_text.tolist())]


def fit_model(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Train on texts of one language each, cut into stretches that are shuffled into sequences of several languages."""
    languages = sorted(set(labels))
    size = len(languages)
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, size), np.float32), np.zeros((size, size), np.float32))
    if not languages:
        return model
    squares, step_squares = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    rng = np.random.default_rng(seed)
    label = np.array([languages.index(x) for x in labels])
    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(len(texts)), len(texts) // 60 + 1):
            words = Words.of([texts[i] for i in part])
            truth = np.repeat(label[part], words.per_text)
            stretch = np.arange(len(truth)) // STRETCH_WORDS
            order = np.argsort(rng.permutation(len(truth) // STRETCH_WORDS + 1)[stretch], kind="stable")
            lengths = np.diff(np.append(np.arange(0, len(truth), SEQUENCE_WORDS), len(truth)))
            found, steps = posteriors(words.scores(model.weights)[order], lengths, model.transitions)
            truth = truth[order]
            found[np.arange(len(truth)), truth] -= 1
            error = np.empty_like(found)
            error[order] = found
            inside = np.arange(1, len(truth)) % SEQUENCE_WORDS != 0
            np.subtract.at(steps, (truth[:-1][inside], truth[1:][inside]), 1)
            slots = np.concatenate((words.trigrams, words.own.ravel()))
            letters = np.diff(np.append(words.first_trigram, len(words.trigrams)))
            errors = np.concatenate((np.repeat(error, letters, axis=0), np.repeat(error, 3, axis=0)))
            slope = np.stack([np.bincount(slots, e, 1 << FEATURE_BITS) for e in errors.T], axis=1) / max(len(truth), 1)
            squares += slope**2
            model.weights -= (RATE * slope / np.sqrt(squares)).astype(np.float32)
            steps = steps / max(len(truth), 1)
            step_squares += steps**2
            model.transitions -= RATE * steps / np.sqrt(step_squares)
    return model


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of ``text`` and ``lang``; rows with a null in either are left out.

    Without any such row, the model finds every text unknown.
    """
    known = docs.where("text is not null and lang is not null")
    share = min(1.0, TRAINING_DOCS / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text", "lang").toPandas()
    return fit_model(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a column ``language``: its name and score, ``und`` and 0 for texts that are null or have no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunk = batch.str.len().fillna(0).cumsum() // CHUNK_CHARS
            found = [x for _, texts in batch.groupby(chunk.to_numpy()) for x in shared.value.predict(list(texts))]
            yield pd.DataFrame(found, columns=["name", "score"])

    return docs.withColumn("language", predict("text"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict the language of every document with a model that has never seen a third of them."""
    docs = table(spark, table_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))

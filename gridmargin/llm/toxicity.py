"""Toxicity of documents by multiple-instance learning over their sentences.

Only whole documents are labelled. Each sentence gets a probability from its words, and the document's
probability is their noisy-or: one minus the chance that no sentence is toxic. Training fits the word
weights through that formula, so blame falls on the sentences that explain the labels, and the same
weights then locate the offending sentences.

Null and empty texts have no sentences and score 0. Texts of any length are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.llm.samples import training_rows
from gridmargin.llm.words import hash_words, to_bytes

THRESHOLD = 0.3
#: Word beginnings, in bytes, that count as words too: insults are inflected and compounded.
_STEMS = (4, 5, 6)
_APART = np.ones(256, bool)
_APART[np.r_[97:123, 128:256]] = False
_ENDS = np.zeros(256, bool)
_ENDS[[10, 13, 33, 46, 63]] = True


def sentence_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text's lower-cased words and word beginnings, the sentence of each, and the offsets where sentences end.

    Sentences end at . ! ? and line breaks.
    """
    data = to_bytes(text, lower=True)
    hashes, starts = hash_words(data, _APART, _STEMS)
    ends = np.flatnonzero(_ENDS[np.frombuffer(data, np.uint8)])
    return hashes, np.searchsorted(ends, starts), ends


@dataclass
class SentenceModel:
    """Log-odds weight of each known word (sorted by hash), and of a sentence without any."""

    words: np.ndarray
    weights: np.ndarray
    base: float

    def sentence_odds(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Sentences that hold a known word, and their log-odds."""
        hashes, sentence, _ = sentence_words(text)
        if not len(self.words) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        pairs = np.unique(np.stack([sentence[known], at[known]]), axis=1)
        which, back = np.unique(pairs[0], return_inverse=True)
        return which, self.base + np.bincount(back, self.weights[pairs[1]], len(which))

    def score(self, text: str | None) -> float:
        odds = self.sentence_odds(text)[1]
        return float(-np.expm1(-np.logaddexp(0, odds).sum()))

    def locate(self, text: str | None, threshold: float = THRESHOLD) -> list[str]:
        """The sentences whose own probability reaches the threshold, in order."""
        which, odds = self.sentence_odds(text)
        data, ends = to_bytes(text), sentence_words(text)[2]
        edges = np.concatenate([[0], ends + 1, [len(data)]])
        found = which[1 / (1 + np.exp(-odds)) >= threshold]
        return [data[edges[i] : edges[i + 1]].decode("utf-8", "replace").strip() for i in found]


def _document_counts(texts: list[str], labels: np.ndarray, each: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, how many texts hold each, and how many of those are toxic.

    Texts are counted `each` at a time, so the memory follows the vocabulary and not the length of the texts.
    """
    parts = []
    for i in range(0, len(texts), each):
        held = [np.unique(sentence_words(t)[0]) for t in texts[i : i + each]]
        words, back = np.unique(np.concatenate(held), return_inverse=True)
        toxic = np.repeat(labels[i : i + each], [len(h) for h in held])
        parts.append((words, np.bincount(back), np.bincount(back, toxic)))
    words, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    count, toxic = (np.bincount(back, np.concatenate([p[k] for p in parts])) for k in (1, 2))
    return words, count, toxic


def fit_sentences(
    texts: list[str],
    labels: np.ndarray,
    least_docs: int = 3,
    most_words: int = 4096,
    least_tie: float = 2.5,
    penalty: float = 1.0,
    steps: int = 400,
) -> SentenceModel:
    """Fit word weights to document labels.

    Words of at least `least_docs` documents compete; the `most_words` with the strongest tie to the
    label get a weight. A penalty holds back words that the labels do not need.
    """
    positive = float(labels.sum())
    if not positive or positive == len(labels):
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -8.0)
    words, count, toxic = _document_counts(texts, labels)
    expected = count * positive / len(labels)
    strength = np.where(count >= least_docs, (toxic - expected) / np.sqrt(expected), -np.inf)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:most_words])
    words = words[chosen[strength[chosen] > least_tie]]
    if not len(words):
        return SentenceModel(words, np.zeros(0), -8.0)

    rows, cols, owners, n = [], [], [], 0
    for d, text in enumerate(texts):
        hashes, sentence, _ = sentence_words(text)
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        known = words[at] == hashes
        sentence, at = np.divmod(np.unique(sentence[known] * len(words) + at[known]), len(words))
        which, inner = np.unique(sentence, return_inverse=True)
        rows.append(inner + n)
        cols.append(at)
        owners.append(np.full(len(which), d))
        n += len(which)
    row, col, owner = map(np.concatenate, (rows, cols, owners))
    weights, base = np.zeros(len(words)), -4.0
    mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        odds = base + np.bincount(row, weights[col], n)
        none = np.bincount(owner, np.logaddexp(0, odds), len(texts))
        p = np.clip(-np.expm1(-none), 1e-9, 1)
        pull = np.where(labels > 0, -(1 - p) / p, 1.0)[owner] / (1 + np.exp(-odds))
        grad = np.append(np.bincount(col, pull[row], len(words)) + penalty * np.sign(weights), pull.sum())
        grad[:-1] += 0.02 * weights
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = np.maximum(weights - move[:-1], 0)
        base = float(np.clip(base - move[-1], -9, -4))
    kept = weights > 0.05
    return SentenceModel(words[kept], weights[kept], float(base))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> SentenceModel:
    """Fit on at most `max_rows` labelled documents; without toxic ones, every text scores 0."""
    rows = training_rows(docs, labels, "toxic", max_rows).orderBy("doc_id", "text").collect()
    return fit_sentences([r.text for r in rows], np.array([r.label for r in rows], float))


def toxicity_functions(spark: SparkSession, model: SentenceModel):
    """Column functions from text to its toxicity, and to its list of offending sentences."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    @F.pandas_udf("array<string>")
    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.locate(t) for t in texts], dtype=object)

    return score, locate


def whole_text(name: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> DataFrame:
    """doc_id, score (0 to 1) and offending sentences of every row of `docs`, repeated rows included."""
    score, locate = toxicity_functions(docs.sparkSession, fit_toxicity(docs, labels, max_rows))
    return docs.select("doc_id", score(whole_text()).alias("score"), locate(whole_text()).alias("sentences"))


def drop_toxic(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> DataFrame:
    """The rows of `docs` that score below the threshold, with all their columns."""
    score = toxicity_functions(docs.sparkSession, fit_toxicity(docs, labels, max_rows))[0]
    return docs.where(score(whole_text()) < THRESHOLD)

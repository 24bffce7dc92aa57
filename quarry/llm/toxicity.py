"""Toxicity scores of documents and their sentences.

Only documents carry labels, and one offending sentence makes a document toxic.
So the model scores sentences and combines them by noisy-or: a document is clean
when all its sentences are. Weights only speak for an offence, and the score of a
sentence without evidence counts once per document, so length alone makes no
document toxic. Training sends the document's error back to its sentences, and
the trained model then tells which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import hashed_words
from quarry.session import read_table

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_ENDS = b".!?\n"


_STEMS = (4, 5, 6)


def _sentences(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each text, the hashes of its words and their stems, the number of the
    sentence each is in, and the count of sentences."""
    for words, ends in hashed_words(texts, lower=True, separators=_SEPARATORS, ends=_ENDS, stems=_STEMS):
        number = np.cumsum(np.diff(ends, prepend=ends[:1]) > 0)
        yield words.ravel(), np.repeat(number, len(_STEMS) + 1), int(number[-1]) + 1 if len(number) else 0


def _cells(sentence: np.ndarray, words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a sentence and the place of one of its words in ``known``."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    found = np.flatnonzero(known[at] == words)
    return np.divmod(np.unique(sentence[found].astype(np.int64) * len(known) + at[found]), len(known))


@dataclass
class SentenceModel:
    """Weights of known words and stems (sorted by hash) and of any sentence."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    @property
    def background(self) -> float:
        """Score of a sentence without evidence."""
        return float(1 / (1 + np.exp(-self.bias)))

    def score(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """For each text, the score of each of its sentences, 0 to 1."""
        for words, sentence, count in _sentences(texts):
            row, at = _cells(sentence, words, self.words)
            yield 1 / (1 + np.exp(-(np.bincount(row, self.weights[at], count) + self.bias)))


def noisy_or(scores: np.ndarray, background: float = 0.0) -> float:
    """Chance that at least one sentence offends; 0 without sentences.

    ``background`` is in every score and counts once, however many there are.
    """
    if not len(scores):
        return 0.0
    once = np.log1p(-background)
    return float(-np.expm1((np.log1p(-np.minimum(scores, 1 - 1e-12)) - once).sum() + once))


def fit(texts: Sequence[str | None], labels: Sequence[int], rounds: int = 1_200, penalty: float = 2e-4,
        min_docs: int = 5, min_deviation: float = 4.0) -> SentenceModel:
    """Train on document labels.

    Candidates are the words and stems that occur in ``min_docs`` texts or more
    and in toxic ones ``min_deviation`` standard deviations more often than
    chance has it. ``penalty`` sends uninformative ones to zero.
    """
    toxic = np.asarray(labels, float)
    held = [np.unique(words) for words, _, _ in _sentences(texts)]
    none = np.zeros(1, np.uint64)
    known, docs = np.unique(np.concatenate([none, *held]), return_counts=True)
    bad, bad_docs = np.unique(np.concatenate([none, *(w for w, y in zip(held, toxic) if y > 0)]), return_counts=True)
    del held
    rate = toxic.mean() if len(toxic) else 0.0
    excess = -rate * docs
    excess[np.searchsorted(known, bad)] += bad_docs
    known = known[(docs >= min_docs) & (excess > min_deviation * np.sqrt(docs * rate * (1 - rate)))]
    if not len(known):
        return SentenceModel(np.zeros(1, np.uint64), np.zeros(1), -6.0)
    rows, columns, sizes = [], [], []
    for words, sentence, size in _sentences(texts):
        row, column = _cells(sentence, words, known)
        rows.append(row + sum(sizes[-1:]))
        columns.append(column)
        sizes.append(size + sum(sizes[-1:]))
    row, column, count = np.concatenate(rows), np.concatenate(columns), sizes[-1]
    doc_of = np.repeat(np.arange(len(toxic)), np.diff(sizes, prepend=0))

    weights, seen, bias, bias_seen = np.zeros(len(known)), np.full(len(known), 1e-8), -4.0, 1e-8
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-(np.bincount(row, weights[column], count) + bias)))
        background = 1 / (1 + np.exp(-bias))
        once = np.log1p(-background)
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(score, 1 - 1e-12)) - once, len(toxic)) + once)
        error = np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0) / len(toxic)
        slope = np.bincount(column, (error[doc_of] * score)[row], len(known))
        bias_slope = (error[doc_of] * (score - background)).sum() + error.sum() * background
        seen += slope ** 2
        bias_seen += bias_slope ** 2
        step = 0.5 / np.sqrt(seen)
        weights = np.maximum(weights - step * (slope + penalty), 0)
        bias -= 0.2 * bias_slope / np.sqrt(bias_seen)
    used = np.flatnonzero(weights)
    if not len(used):
        return SentenceModel(np.zeros(1, np.uint64), np.zeros(1), bias)
    return SentenceModel(known[used], weights[used], float(bias))


def score_documents(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``score`` (0 to 1) and ``worst``, the
    number of the sentence with the highest score, counted from 0.

    Null and empty texts score 0 and have no worst sentence. Other columns are
    left out and repeated rows are kept.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(noisy_or(s, model.background), int(s.argmax()) if len(s) else None) for s in model.score(batch["text"])]
            out = pd.DataFrame(rows, columns=["score", "worst"]).astype({"worst": "Int64"})
            out.insert(0, id_col, batch["id"].array)
            yield out

    # Ids travel as text, because pandas would round large ones next to a null.
    scored = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"`{id_col}` string, score double, worst bigint")
    return scored.withColumn(id_col, F.col(id_col).cast(docs.schema[id_col].dataType))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 5_000) -> SentenceModel:
    """Fit on at most ``max_docs`` labelled documents, spread evenly by the hash
    of their id. Rows whose ``crc32(doc_id) mod 3`` is 1 are held out."""
    chosen = (labels.where("toxic is not null").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "toxic").collect()
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "worst")

"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Training counts in how many toxic and other texts each n-gram stands; the
log ratio of the two smoothed shares scales the n-gram's presence feature, and
a logistic regression on the scaled features gives the score.  N-grams stay
inside words (with their boundaries), so a word is recognised in any text.

The model is fitted on a bounded sample of labelled documents
(``SAMPLE_ROWS`` rows of at most ``SAMPLE_CHARS`` characters); every document
is scored over its whole text.  NULL and empty texts get the score of a text
without any known n-gram.  Repeated rows are scored alike; extra columns are
ignored.  Without labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.ngrams import held_out, letters, ngram_slots, training_sample
from pricelake.llm.text import read_documents

SAMPLE_ROWS = 12_000
SAMPLE_CHARS = 20_000
ORDERS = range(3, 8)
BITS = 20
# An n-gram is a feature if its toxic share differs from chance by this many standard deviations.
LEAST_Z = 4.0


def _slots(text: str | None) -> np.ndarray:
    return ngram_slots(letters(text), ORDERS, BITS, inside_words=True)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # of each slot's presence; 0 for most
    bias: float

    def score(self, text: str | None) -> float:
        slots = _slots(text)
        total = self.bias + self.weights[np.unique(slots[self.weights[slots] != 0])].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(texts: list[str | None], toxic: list[int], penalty: float = 1.0, rounds: int = 400) -> ToxicityModel:
    """Fit the scaled linear classifier; texts are turned into features one at a time."""
    y = np.array(toxic, float)
    counts = np.zeros((2, 1 << BITS))
    for text, label in zip(texts, toxic, strict=True):
        counts[int(label), np.unique(_slots(text))] += 1
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -500.0 if not y.sum() else 500.0)
    n = np.array([(y == 0).sum(), y.sum()])
    seen = counts.sum(0)
    expected = seen * y.mean()
    spread = np.sqrt(np.maximum(expected * (1 - y.mean()) * (1 - seen / len(y)), 1e-9))
    features = np.flatnonzero((seen >= 3) & (np.abs(counts[1] - expected) >= LEAST_Z * spread))
    ratio = np.log((counts[1, features] + 1) / (n[1] + 2)) - np.log((counts[0, features] + 1) / (n[0] + 2))
    place = np.full(1 << BITS, -1)
    place[features] = np.arange(len(features))
    held = [np.unique(p[p >= 0]) for p in (place[_slots(t)] for t in texts)]
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    column = np.concatenate(held) if held else np.zeros(0, int)
    x = ratio[column]
    weights, bias = np.zeros(len(features)), float(np.log(y.mean() / (1 - y.mean())))
    memory, bias_memory = np.full(len(features), 1e-8), 1e-8
    for _ in range(rounds):  # AdaGrad over the whole sample
        z = bias + np.bincount(row, x * weights[column], len(y))
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - y
        slope = np.bincount(column, x * error[row], len(features)) + penalty * weights
        memory += slope**2
        bias_memory += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(memory)
        bias -= 0.1 * error.sum() / np.sqrt(bias_memory)
    table = np.zeros(1 << BITS, np.float32)
    table[features] = weights * ratio
    return ToxicityModel(table, bias)


def fit_on(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    rows = training_sample(documents, labels.where(~held_out(5, 0)), "toxic", SAMPLE_ROWS, SAMPLE_CHARS)
    return fit([r["text"] for r in rows], [int(r["toxic"] > 0) for r in rows])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document of a source folder with a model trained on its ``labels`` table."""
    documents = read_documents(spark, source_dir)
    model = fit_on(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed character n-grams.  The weights are
learned online by the follow-the-regularised-leader rule with an elastic-net
penalty, which keeps most of them at exactly zero.  A temperature fitted on
texts left out of the training makes the scores probabilities.

The model is fitted on a bounded sample of documents (``SAMPLE_ROWS`` rows of
at most ``SAMPLE_CHARS`` characters); every document is classified over its
whole text.  A NULL text or one without letters is ``und`` with score 0.
Repeated rows are classified alike; extra columns are ignored.  If no row has
a language to learn from, every text is ``und``.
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

SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 20_000
ORDERS = range(1, 5)
BITS = 18
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # slot x language, with the inverse document frequency multiplied in
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        folded = letters(text)
        if not self.languages or not folded.any():
            return UNKNOWN, 0.0
        slots = ngram_slots(folded, ORDERS, BITS)
        logits = (self.bias + self.weights[slots].sum(0) / len(slots)) / self.temperature
        chances = np.exp(logits - logits.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def fit(
    texts: list[str | None],
    languages: list[str],
    epochs: int = 2,
    rate: float = 1.0,
    smoothing: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
) -> LanguageModel:
    """Learn a model; every tenth text is left out of the updates and sets the temperature."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages], int)
    seen = np.zeros(1 << BITS)
    used = []
    for text in texts:
        folded = letters(text)
        slots, n = np.unique(ngram_slots(folded, ORDERS, BITS), return_counts=True) if folded.any() else ([], [])
        seen[slots] += 1
        used.append((np.asarray(slots, np.int32), np.asarray(n, np.float32)))
    idf = np.log((1 + len(texts)) / (1 + seen)) + 1
    scale = 30.0  # term shares are small; this brings the features near 1
    z, g2 = np.zeros((1 << BITS, len(names))), np.zeros((1 << BITS, len(names)))
    bias, bias_g2 = np.zeros(len(names)), np.full(len(names), 1.0)

    def weights(slots: np.ndarray) -> np.ndarray:
        part = z[slots]
        return -np.sign(part) * np.maximum(np.abs(part) - l1, 0) / ((smoothing + np.sqrt(g2[slots])) / rate + l2)

    left_out = np.arange(len(texts)) % 10 == 9
    for _ in range(epochs):
        for i in np.flatnonzero(~left_out):
            slots, n = used[i]
            if not len(slots):
                continue
            x = scale * n / n.sum() * idf[slots]
            w = weights(slots)
            logits = bias + x @ w
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[target[i]] -= 1
            slope = x[:, None] * error
            old = g2[slots]
            g2[slots] = old + slope**2
            z[slots] += slope - (np.sqrt(g2[slots]) - np.sqrt(old)) / rate * w
            bias_g2 += error**2
            bias -= 0.1 * error / np.sqrt(bias_g2)
    table = np.zeros((1 << BITS, len(names)), np.float32)
    touched = np.flatnonzero(g2.any(1))
    table[touched] = weights(touched) * scale * idf[touched, None]
    checks = [(bias + (n / n.sum()) @ table[s], target[i]) for i, (s, n) in enumerate(used) if left_out[i] and len(s)]
    return LanguageModel(names, idf, table, bias, _temperature(checks))


def _temperature(checks: list[tuple[np.ndarray, int]]) -> float:
    """The divisor of the logits under which the left-out texts are likeliest."""
    if not checks:
        return 1.0
    logits, target = np.stack([c[0] for c in checks]), np.array([c[1] for c in checks])
    logits = logits - logits.max(1, keepdims=True)

    def loss(t: float) -> float:
        return float((np.log(np.exp(logits / t).sum(1)) - logits[np.arange(len(target)), target] / t).mean())

    return min(np.geomspace(0.1, 10, 81).tolist(), key=loss)


def fit_on(documents: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the documents that have a language and are not held out."""
    known = documents.select("doc_id", "lang").where(~held_out(4, 2))
    rows = training_sample(documents, known, "lang", SAMPLE_ROWS, SAMPLE_CHARS)
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its calibrated ``score`` for every document."""

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            best, chance = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), best, chance], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document of a source folder."""
    documents = read_documents(spark, source_dir)
    return identify(documents, fit_on(documents)).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("lang_pred"), "score"
    )

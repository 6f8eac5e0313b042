"""Quality rules as weak supervision: every rule votes or abstains, and a label model weighs the votes.

Instead of rejecting a document as soon as one rule fails, each rule votes
"good", "poor" or abstains.  Expectation-maximisation over the counts of vote
patterns estimates how each rule votes on good and on poor documents, without
labels.  A document's posterior probability of being good then decides.  Only
the pattern counts (at most ``3 ** len(RULES)`` rows) leave the executors.

A hard floor holds beside the votes: texts under ``MIN_WORDS`` words, or with
more than half of their words in repeated three-word runs, are always dropped.

NULL and empty texts have no words and fall under the floor.  Repeated rows
are judged alike, each on its own.  Extra columns pass through; columns of the
input that share a name with a result column are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm.text import (
    BLANK,
    byte_keys,
    flat,
    mix,
    owners,
    per_text,
    pieces,
    read_documents,
    shingle_hashes,
    word_hashes,
)

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each rule measures a share per document and votes "good" up to the first bound, "poor" above the second.
RULES = {
    "symbols per word": (0.02, 0.10),
    "doubled symbols per word": (0.01, 0.05),
    "other characters than letters in words": (0.12, 0.22),
    "repeated three-word runs": (0.20, 0.50),
    "repeated lines": (0.10, 0.30),
    "capitals among letters": (0.15, 0.40),
    "digits among characters": (0.05, 0.20),
    "distance of the mean word length from 6": (3.0, 6.0),
}


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


_SYMBOL = _table(SYMBOLS)
_BLANK = _table(BLANK)
_CHAR_START = np.arange(256) & 0xC0 != 0x80
_CAPITAL = _table(bytes(range(65, 91)))
_LETTER = _table(bytes([*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]))
_DIGIT = _table(bytes(range(48, 58)))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Whether each key stands in the array twice or more."""
    _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[at] > 1


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts behind the rules, for each text."""
    data, offsets = flat(texts)
    words, _, word_at = word_hashes(data, offsets, byte_keys(BLANK, False))
    owner = owners(word_at)
    windows = shingle_hashes(words, 3)
    same = owner[: len(windows)] == owner[2:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(same)
    at = at[_repeats(mix(windows[at] ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))))]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at + k] = True

    lines, starts, line_at = word_hashes(data, offsets, byte_keys(b"\n", False))
    if len(lines):
        worded = np.add.reduceat(~_BLANK[data], starts, dtype=np.int64) > 0
        holder = owners(line_at)[worded]
        keys = mix(lines[worded] ^ (holder.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        firsts = np.unique(keys, return_index=True)[1]
        n = len(offsets) - 1
        dup_lines = np.bincount(holder, minlength=n) - np.bincount(holder[firsts], minlength=n)
        n_lines = np.bincount(holder, minlength=n)
    else:
        dup_lines = n_lines = np.zeros(len(offsets) - 1, np.int64)
    chars = _CHAR_START[data]
    return {
        "n_words": np.diff(word_at),
        "word_chars": per_text(chars & ~_BLANK[data], offsets),
        "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": per_text(covered, word_at),
        "n_lines": n_lines,
        "n_capitals": per_text(_CAPITAL[data], offsets),
        "n_letters": per_text(_LETTER[data], offsets),
        "n_doubled": per_text(np.append(_SYMBOL[data[1:]] & (data[1:] == data[:-1]), False)[: len(data)], offsets),
        "n_digits": per_text(_DIGIT[data], offsets),
    }


def votes(m: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text and a column per rule: 0 abstains, 1 is good, 2 is poor."""
    some = np.maximum(m["n_words"], 1)
    shares = [
        m["n_symbols"] / some,
        m["n_doubled"] / some,
        1 - m["n_letters"] / np.maximum(m["word_chars"], 1),
        m["n_repeat_words"] / some,
        m["n_dup_lines"] / np.maximum(m["n_lines"], 1),
        m["n_capitals"] / np.maximum(m["n_letters"], 1),
        m["n_digits"] / np.maximum(m["word_chars"], 1),
        np.abs(m["word_chars"] / some - 6),
    ]
    bounds = list(RULES.values())
    cast = [np.where(s <= good, 1, np.where(s > poor, 2, 0)) for s, (good, poor) in zip(shares, bounds, strict=True)]
    return np.where(m["n_words"][:, None] > 0, np.stack(cast, 1), 0)


_PLACES = 3 ** np.arange(len(RULES))


@dataclass(frozen=True)
class LabelModel:
    """``good_share`` of documents, and how each rule votes on good (row 0) and poor (row 1) ones."""

    good_share: float
    rates: np.ndarray  # class x rule x vote

    def posterior(self, cast: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes are good."""
        rule = np.arange(cast.shape[1])
        good, poor = (np.log(self.rates[c])[rule, cast].sum(1) for c in (0, 1))
        return 1 / (1 + np.exp(np.clip(poor + np.log1p(-self.good_share) - good - np.log(self.good_share), -500, 500)))


def estimate(cast: np.ndarray, n: np.ndarray, rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over vote patterns and their counts.

    The start says that rules are mostly right; a weak prior of the same shape
    keeps "good" and "poor" from changing places and unseen votes possible.
    """
    start = np.array([[0.2, 0.75, 0.05], [0.3, 0.3, 0.4]])[:, None, :].repeat(cast.shape[1], 1)
    model = LabelModel(0.8, start)
    one_hot = np.eye(3)[cast]
    prior = 2 + 0.001 * n.sum()
    for _ in range(rounds if n.sum() else 0):
        good = model.posterior(cast)
        weights = np.stack([n * good, n * (1 - good)])
        sums = np.einsum("cp,prv->crv", weights, one_hot) + prior * start
        share = float((weights[0].sum() + 0.8 * prior) / (n.sum() + prior))
        new = LabelModel(min(max(share, 0.01), 0.99), sums / sums.sum(2, keepdims=True))
        done = np.abs(new.rates - model.rates).max() < 1e-6
        model = new
        if done:
            break
    return model


def fit_label_model(documents: DataFrame) -> LabelModel:
    """Estimate the label model from the vote patterns of all documents."""

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(RULES), np.int64)
        for batch in pieces(batches):
            total += np.bincount(votes(measure(batch.column("text"))) @ _PLACES, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pattern", "n"])

    counts = documents.select("text").mapInArrow(patterns, "pattern long, n long")
    rows = counts.groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    codes = np.array([r["pattern"] for r in rows], np.int64)
    return estimate(codes[:, None] // _PLACES % 3, np.array([r["n"] for r in rows], float))


def judge(documents: DataFrame, model: LabelModel | None = None) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality`` (posterior) and ``kept`` to every document."""
    model = model or fit_label_model(documents)
    results = {**dict.fromkeys(COUNTS, "long"), "base_failed": "boolean", "quality": "double", "kept": "boolean"}
    rest = documents.drop(*results)
    added = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in results.items()))
    schema = T.StructType([*rest.schema.fields, *added.fields])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            m = measure(batch.column("text"))
            failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
            quality = model.posterior(votes(m))
            new = [pa.array(m[c].astype(np.int64)) for c in COUNTS]
            new += [pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= 0.5))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *results])

    return rest.mapInArrow(add, schema)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the floor and the label model keep, unchanged."""
    model = fit_label_model(documents)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            m = measure(batch.column("text"))
            failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
            yield batch.filter(pa.array(~failed & (model.posterior(votes(m)) >= 0.5)))

    return documents.mapInArrow(good, documents.schema)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document of a source folder."""
    judged = judge(read_documents(spark, source_dir, "doc_id", "text"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "quality")

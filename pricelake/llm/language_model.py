"""Log-probabilities of whole texts under a hidden Markov model with words as its output.

Tokens are words with A-Z in lower case, and one end per text.  The vocabulary
with its counts comes from all training documents and grows with them:

* Words that make up at least one in ``FREQUENT`` tokens are symbols of their own,
  so there are at most ``FREQUENT`` of them.
* All others share ``CLASSES`` symbols by their last bytes.  Inside a class a word
  has its smoothed share of the class, whatever the state; one share is left for
  words that training never saw.

Baum-Welch rounds train ``STATES`` hidden states on every training document.  Tasks
add up the expected counts of their texts, Spark adds those of all tasks, and only
the totals, whose number has a bound, reach the driver.  Training reads texts in
stretches of ``STRETCH`` tokens; the scaled forward recursion that scores them
always runs over the whole text.  Counts of rare words are looked up by a join.

NULL and empty texts hold the end only.  Repeated rows count as often as they
stand and are scored alike, rows without an id are trained on, and extra columns
are ignored.  Without training documents every token is unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import new_work_dir
from pricelake.llm.ngrams import held_out
from pricelake.llm.text import BLANK, byte_keys, flat, mix, owners, per_text, pieces, read_documents, word_hashes

FREQUENT = 100_000
CLASSES = 4096
STATES = 8
ROUNDS = 8
STRETCH = 256
SMOOTHING = 0.1
# The weight of the corpus-wide shares in each state's emissions, in tokens.
PRIOR_TOKENS = 50.0
# Pieces of text and of encoded text that a task works on, in bytes.
TEXT_PIECE = 1 << 21
SYMBOL_PIECE = 1 << 21


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word of all texts, and each text's first word number."""
    data, offsets = flat(column)
    keys = byte_keys(BLANK, True)
    words, starts, first = word_hashes(data, offsets, keys)
    if not len(words):
        return words, np.zeros(0, np.int64), first
    inside = keys[data] != 0
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = inside[ends]
    ends = np.flatnonzero(last)
    tail = keys[data[ends]]
    for back in (1, 2):
        at = ends - back
        tail = tail * np.uint64(0x9E3779B97F4A7C15) + np.where(at >= starts, keys[data[np.maximum(at, 0)]], np.uint64(0))
    return words, (mix(tail) % np.uint64(CLASSES)).astype(np.int64), first


def vocabulary(documents: DataFrame) -> DataFrame:
    """``(word, class, n)``: how often each word stands in the texts, by its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=TEXT_PIECE):
            words, kinds, _ = tokens(batch.column("text"))
            order = np.argsort(words)
            ranked = words[order]
            begin = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else order
            arrays = [ranked[begin].view(np.int64), kinds[order[begin]], np.diff(np.append(begin, len(ranked)))]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["word", "class", "n"])

    counted = documents.select("text").mapInArrow(count, "word long, class long, n long")
    return counted.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class Symbols:
    """The frequent words, and the shares of all symbols: the end, the frequent words, then the classes."""

    words: np.ndarray  # hashes in ascending order
    counts: np.ndarray  # of the end and the frequent words
    shares: np.ndarray
    class_totals: np.ndarray  # what smoothed word counts of each class add up to
    n_tokens: int
    n_distinct: int

    @cached_property
    def slots(self) -> np.ndarray:
        """Where hashes with given first 20 bits begin in the list of words."""
        return np.searchsorted(self.words >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))

    def of(self, words: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each word, and whether it is frequent."""
        if not len(self.words):
            return kinds + 1, np.zeros(len(words), bool)
        at = self.slots[(words >> np.uint64(44)).astype(np.int64)]
        for _ in range(int(np.diff(self.slots).max()) - 1):
            at += self.words[np.minimum(at, len(self.words) - 1)] < words
        at = np.minimum(at, len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, at + 1, kinds + 1 + len(self.words)), known


def choose_symbols(counts: DataFrame, n_documents: int) -> Symbols:
    """Take the frequent words out of the vocabulary and sum up the classes of the others."""
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    n_tokens = size["tokens"] + n_documents
    is_frequent = F.col("n") * FREQUENT >= n_tokens
    found = counts.where(is_frequent).select("word", "n").toArrow()
    words = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    rare = counts.where(~is_frequent).groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()
    seen, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in rare:
        seen[row["class"]], distinct[row["class"]] = row["n"], row["distinct"]
    own = np.concatenate([[n_documents], found.column("n").to_numpy()[order]])
    shares = np.concatenate([own, seen]) + SMOOTHING
    totals = seen + SMOOTHING * (distinct + 1)
    return Symbols(words[order], own, shares / shares.sum(), totals, n_tokens, size["distinct"] + (n_documents > 0))


def encode(documents: DataFrame, symbols: Symbols) -> DataFrame:
    """Each document as ``symbols`` (32-bit numbers), with the log counts of its frequent words and its ``rare`` words."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    logs = np.log10(symbols.counts + SMOOTHING)
    shared = documents.sparkSession.sparkContext.broadcast(symbols)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=TEXT_PIECE):
            words, kinds, first = tokens(batch.column("text"))
            chosen, known = shared.value.of(words, kinds)
            n = np.diff(first)
            everything = np.insert(chosen, first[1:], 0).astype(np.int32)
            offsets = 4 * (first + np.arange(len(first)))
            log_counts = np.concatenate([[0.0], np.cumsum(np.where(known, logs[np.where(known, chosen, 0)], 0.0))])
            rare_first = np.concatenate([[0], np.cumsum(~known)])[first]
            arrays = [
                batch.column("doc_id"),
                batch.column("held_out"),
                pa.array(n + 1),
                pa.array(per_text(known, first) + int(symbols_seen)),
                pa.array(log_counts[first[1:]] - log_counts[first[:-1]] + logs[0]),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(everything)]),
                pa.LargeListArray.from_arrays(pa.array(rare_first), pa.array(words[~known].view(np.int64))),
            ]
            arrays[5], arrays[6] = arrays[5].cast(pa.binary()), arrays[6].cast(pa.list_(pa.int64()))
            names = ["doc_id", "held_out", "n_tokens", "n_known", "log_counts", "symbols", "rare"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    symbols_seen = symbols.counts[0] > 0
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, log_counts double, symbols binary, rare array<long>"
    return documents.select("doc_id", "held_out", "text").mapInArrow(convert, schema)


@dataclass(frozen=True)
class MarkovModel:
    start: np.ndarray
    moves: np.ndarray  # from state to state
    emissions: np.ndarray  # of each symbol in each state

    def forward(self, symbols: np.ndarray, first: np.ndarray, keep: bool = False) -> tuple:
        """Natural log-likelihood of every sequence; with ``keep`` also what the backward recursion needs.

        All sequences take their k-th step together, the longest one first, so
        step k works on the first ``active[k]`` of them.
        """
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        rank = np.empty(len(sizes), np.int64)
        rank[order] = np.arange(len(sizes))
        active = len(sizes) - np.searchsorted(sizes[order][::-1], np.arange(sizes.max(initial=0)), "right")
        steps = np.concatenate([[0], np.cumsum(active)])
        holder = owners(first)
        place = steps[np.arange(len(symbols)) - first[holder]] + rank[holder]
        turned = np.empty(len(symbols), np.int64)
        turned[place] = symbols
        emitted = self.emissions[turned]
        scales = np.empty(len(symbols))
        states = np.empty_like(emitted) if keep else None
        current = np.tile(self.start, (len(sizes), 1))
        for begin, end in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            current = current[: end - begin]
            current = (current @ self.moves if begin else current) * emitted[begin:end]
            scale = current.sum(1)
            current /= scale[:, None]
            scales[begin:end] = scale
            if keep:
                states[begin:end] = current
        likelihood = np.bincount(holder, np.log(scales)[place], len(sizes))
        return (likelihood, turned, emitted, scales, states, steps) if keep else (likelihood,)

    def expected_counts(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves between states, and states of each symbol over all sequences."""
        _, turned, emitted, scales, states, steps = self.forward(symbols, first, keep=True)
        emitted /= scales[:, None]
        moves = np.zeros_like(self.moves)
        later = np.zeros((0, len(self.start)))
        for begin, end in zip(steps[-2::-1].tolist(), steps[:0:-1].tolist(), strict=True):
            back = np.ones((end - begin, len(self.start)))
            back[: len(later)] = later @ self.moves.T
            moves += states[begin : begin + len(later)].T @ later
            later = emitted[begin:end] * back
            states[begin:end] *= back
        by_symbol = np.stack([np.bincount(turned, states[:, s], len(self.emissions)) for s in range(len(self.start))], 1)
        return states[: steps[min(1, len(steps) - 1)]].sum(0), moves * self.moves, by_symbol


def _cut(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The first tokens of all stretches of at most ``STRETCH`` tokens."""
    inside = np.arange(len(symbols)) - np.repeat(first[:-1], np.diff(first))
    return np.append(np.flatnonzero(inside % STRETCH == 0), len(symbols))


def first_model(symbols: Symbols) -> MarkovModel:
    """States that prefer different symbols at random and tend to stay."""
    chance = np.random.default_rng(7).normal(size=(len(symbols.shares), STATES))
    emissions = symbols.shares[:, None] * np.exp(chance)
    moves = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
    return MarkovModel(np.full(STATES, 1 / STATES), moves, emissions / emissions.sum(0))


def train(encoded: DataFrame, symbols: Symbols, rounds: int = ROUNDS) -> MarkovModel:
    """Baum-Welch on the ``symbols`` of all given rows; each round is one pass over them."""
    model = first_model(symbols)
    names = [f"s{k}" for k in range(STATES)]
    sums = [F.sum(name).alias(name) for name in names]
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            # Rows 0 to STATES hold the starts and the moves from each state; the symbols follow.
            total = np.zeros((1 + STATES + len(shared.value.emissions), STATES))
            for batch in pieces(batches, "symbols", SYMBOL_PIECE):
                data, offsets = flat(batch.column("symbols"))
                found = data.view(np.int32)
                start, moves, by_symbol = shared.value.expected_counts(found, _cut(found, offsets // 4))
                total += np.concatenate([start[None], moves, by_symbol])
            row = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(row), *(pa.array(total[row, k]) for k in range(STATES))], ["row", *names])

        schema = ", ".join(["row long", *(f"{name} double" for name in names)])
        found = encoded.select("symbols").mapInArrow(count, schema).groupBy("row").agg(*sums).toArrow()
        total = np.zeros((1 + STATES + len(symbols.shares), STATES))
        total[found.column("row").to_numpy()] = np.stack([found.column(name).to_numpy() for name in names], 1)
        start, moves, emissions = total[0] + 1, total[1 : 1 + STATES] + 1, total[1 + STATES :]
        emissions = emissions + PRIOR_TOKENS * symbols.shares[:, None]
        model = MarkovModel(start / start.sum(), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0))
        shared.unpersist()
    return model


def score(encoded: DataFrame, counts: DataFrame, symbols: Symbols, model: MarkovModel) -> DataFrame:
    """Token counts, the unigram ``base_score`` and the model's ``score`` of encoded documents with a ``row`` number."""
    # A rare word's share of its class is its smoothed count, from the join, over the total of the class.
    weights = np.concatenate([np.ones(len(symbols.counts)), 1 / symbols.class_totals])
    own = np.concatenate([1 / (symbols.counts + SMOOTHING), np.ones(CLASSES)])  # log counts hold all tokens, so undo the frequent ones
    shared = encoded.sparkSession.sparkContext.broadcast(
        MarkovModel(model.start, model.moves, model.emissions * (weights * own)[:, None])
    )

    def recurse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "symbols", SYMBOL_PIECE):
            data, offsets = flat(batch.column("symbols"))
            (likelihood,) = shared.value.forward(data.view(np.int32), offsets // 4)
            arrays = [batch.column(name) for name in ("row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts")]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(likelihood / np.log(10))], [*[f.name for f in batch.schema][:6], "path"])

    columns = ["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts"]
    kinds = ", ".join(f"{name} {encoded.schema[name].dataType.simpleString()}" for name in columns)
    scored = encoded.select(*columns, "symbols").mapInArrow(recurse, f"{kinds}, path double")

    words = encoded.select("row", F.explode("rare").alias("word"))
    listed = counts.where(F.col("n") * FREQUENT < symbols.n_tokens).select("word", "n")
    n = F.coalesce("n", F.lit(0))
    rare = words.join(listed, "word", "left").groupBy("row").agg(
        F.sum(F.log10(n + SMOOTHING)).alias("rare_logs"), F.count_if(n > 0).alias("rare_known")
    )
    logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    everything = float(np.log10(symbols.n_tokens + SMOOTHING * (symbols.n_distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(symbols.n_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("path") + logs).alias("score"),
    )


def language_model_scores(documents: DataFrame, is_held_out: Column) -> DataFrame:
    """Train on the documents that are not held out and score all of them."""
    spark = documents.sparkSession
    folder = new_work_dir(spark, "language-model")
    marked = documents.select("doc_id", "text", is_held_out.alias("held_out"))
    training = marked.where(~F.col("held_out"))
    vocabulary(training).write.parquet(f"{folder}/vocabulary")
    counts = spark.read.parquet(f"{folder}/vocabulary")
    symbols = choose_symbols(counts, training.count())
    encode(marked, symbols).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    model = train(encoded.where(~F.col("held_out")), symbols)
    return score(encoded, counts, symbols, model)


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document of a source folder; a tenth of them, by a hash of the id, is held out of training."""
    return language_model_scores(read_documents(spark, source_dir, "doc_id", "text"), held_out(10, 0))

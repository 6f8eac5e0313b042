"""Periodic runs: stretches of text whose words repeat with a fixed period, found by seeds and extension.

A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_EXPONENT``
periods that its neighbours don't continue; its period is the smallest one.
Two copies of the stretch, one period apart, overlap in a minimum number of
words, so some k-gram of that length (a seed) occurs again one period later.

* Periods from just over half a power of two up to it share one seed length,
  the least overlap that any of them guarantees.  It is at least the period, so
  the next occurrence of a seed inside a run is exactly one period away, and
  only neighbouring occurrences in the same document are paired.
* Each pair lies on a diagonal, its lag.  A table of how far each lag is covered
  skips the pairs that an earlier extension has passed.

A task indexes about ``PIECE`` bytes of text at a time, or a single longer text.
NULL and empty texts have no words and no runs; repeated rows are judged alike;
extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import BLANK, byte_keys, flat, mix, owners, pieces, word_hashes

LEAST_WORDS = 6
LEAST_EXPONENT = 4
PIECE = 1 << 21
_BASE = 0x9E3779B97F4A7C15


def _ending_sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial hash and the powers that take a sum back to its start."""
    up = np.cumprod(np.full(len(words) + 1, _BASE, np.uint64))
    down = np.cumprod(np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])]), down


def _agreement(words: np.ndarray, left: int, right: int, step: int, most: int) -> int:
    """How many words in a row agree from two places on, going by ``step`` (1 or -1), at most ``most``."""
    done, size = 0, 32
    while done < most:
        size = min(size, most - done)
        a, b = left + step * done, right + step * done
        same = words[a : a + size] == words[b : b + size] if step > 0 else (words[a - size + 1 : a + 1] == words[b - size + 1 : b + 1])[::-1]
        if not same.all():
            return done + int(same.argmin())
        done += size
        size *= 2
    return most


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run; ``first`` holds each document's first word number."""
    runs = []
    sizes = np.diff(first)
    owner = owners(first)
    sums, down = _ending_sums(words)
    last = 1
    while True:
        least = last // 2 + 1  # periods from here to ``last`` in this turn
        shortest = max(LEAST_WORDS, LEAST_EXPONENT * least)
        seed = shortest - least
        held = sizes >= shortest
        if not held.any():
            break
        ends = first[1:][owner]
        at = np.flatnonzero(held[owner] & (np.arange(len(words)) + seed <= ends))
        grams = mix((sums[at + seed] - sums[at]) * down[at] + owner[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        ranked = np.sort(grams)
        again = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        if len(again):
            place = np.minimum(np.searchsorted(again, grams), len(again) - 1)
            repeated = again[place] == grams
            at, place = at[repeated], place[repeated]
            order = np.lexsort((at, place))
            at, place = at[order], place[order]
            lag = np.diff(at)
            paired = (place[1:] == place[:-1]) & (lag >= least) & (lag <= last)
            runs += _extended(words, first, owner, at[:-1][paired], lag[paired])
        last *= 2
    found = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return found[:, 0], found[:, 1], found[:, 2]


def _extended(words: np.ndarray, first: np.ndarray, owner: np.ndarray, at: np.ndarray, lag: np.ndarray) -> list[tuple[int, int, int]]:
    """Extend seed pairs along their diagonals and keep those that are long enough."""
    runs, covered = [], {}
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    heads = np.ones(len(at), bool)  # a pair right behind another one of the same lag lies in its extension
    heads[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1)
    for place, period in zip(at[heads].tolist(), lag[heads].tolist(), strict=True):
        if place < covered.get(period, 0):
            continue
        begin, end = int(first[owner[place]]), int(first[owner[place] + 1])
        after = _agreement(words, place, place + period, 1, end - place - period)
        before = _agreement(words, place - 1, place + period - 1, -1, place - begin)
        covered[period] = place + after
        length = before + after + period
        if length >= max(LEAST_WORDS, LEAST_EXPONENT * period):
            runs.append((place - before, length, period))
    return runs


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, all ``runs`` by start and period, and the text's words without the repeats (``collapsed``).

    Of each run, the first period stays; other words stay too.  Kept words are joined by single spaces.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=PIECE):
            data, offsets = flat(batch.column("text"))
            words, _, first = word_hashes(data, offsets, byte_keys(BLANK, False))
            start, length, period = find_runs(words, first)
            holder = np.searchsorted(first, start, "right") - 1
            raw = data.tobytes()
            found, texts = [[] for _ in range(batch.num_rows)], []
            for k, s, n, p in zip(holder.tolist(), (start - first[holder]).tolist(), length.tolist(), period.tolist(), strict=True):
                found[k].append({"start": s, "length": n, "period": p})
            for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                kept = raw[a:b].split()
                if found[k]:
                    gone = np.zeros(len(kept), bool)
                    for run in found[k]:
                        gone[run["start"] + run["period"] : run["start"] + run["length"]] = True
                    kept = [word for word, dropped in zip(kept, gone.tolist(), strict=True) if not dropped]
                texts.append(b" ".join(kept))
            arrays = [batch.column("doc_id"), pa.array(found, run_type), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the kept text."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    # The greatest length / period, compared as fractions; of equal ones the first, then the shortest period.
    order = lambda a, b: (
        F.when(a["length"] * b["period"] != b["length"] * a["period"], F.signum(b["length"] * a["period"] - a["length"] * b["period"]))
        .otherwise(F.coalesce(F.nullif(F.signum(a["start"] - b["start"]), F.lit(0.0)), F.signum(a["period"] - b["period"])))
        .cast("int")
    )
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    top = F.get(F.array_sort("runs", order), F.lit(0))
    return periodic_runs(documents).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        top["start"].alias("start"),
        top["length"].alias("length"),
        top["period"].alias("period"),
        F.floor(top["length"] * 1000 / top["period"]).cast("long").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Whole texts as flat NumPy arrays, so that tasks work on millions of words at once.

A batch of texts becomes one byte array plus offsets.  Word and line hashes
are polynomial hashes over 64 bits taken for all words of a batch in a few
array operations; equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Whitespace that separates words: the space and U+0009 to U+000D.
BLANK = b" \t\n\v\f\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def read_documents(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a source folder, or the named columns of it."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return documents.select(*columns) if columns else documents


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache
def byte_keys(separators: bytes, fold: bool) -> np.ndarray:
    """A 64-bit key for each byte value: 0 for separators; A-Z share the keys of a-z if ``fold``."""
    keys = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        keys[65:91] = keys[97:123]
    keys[np.frombuffer(separators, np.uint8)] = 0
    return keys


def _powers(n: int, base: np.uint64, kept: dict = {}) -> np.ndarray:
    if len(kept.get(base, ())) < n:
        kept[base] = np.cumprod(np.full(max(n, 1 << 21), base, np.uint64))
    return kept[base]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each begins; NULL is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        _, offsets = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of bytes between separators: hashes, first bytes, and each text's first word number."""
    values = keys[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = offsets[:-1][offsets[:-1] < len(data)]
    first[begin] = inside[begin]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    values *= _powers(len(data), _BASE)[: len(data)]
    sums = np.add.reduceat(values, starts)
    return mix(sums * _powers(len(data), _BASE_INVERSE)[starts]), starts, np.searchsorted(starts, offsets)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` neighbouring word hashes; ``size - 1`` fewer than there are words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    joined = hashes[:n].copy()
    for k in range(1, size):
        joined *= _BASE
        joined += hashes[k : n + k]
    return mix(joined)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The number of the text that holds each item, from each text's first item number."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum marks over each text."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]

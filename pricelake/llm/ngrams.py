"""Hashed character n-grams of whole texts, and bounded training samples for the text classifiers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.text import mix


@lru_cache
def _letters() -> np.ndarray:
    """For each code point: 0 unless it is a letter, else the code point in lower case."""
    points = [chr(c) for c in range(0x110000)]
    folded = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in points), np.uint32, len(points))
    return folded


def letters(text: str | None) -> np.ndarray:
    """The text's letters in lower case, with one 0 for each run of other characters and at both ends."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    folded = np.concatenate([[0], _letters()[points], [0]]).astype(np.uint64)
    keep = folded != 0
    keep[1:] |= folded[:-1] != 0
    keep[0] = True
    return folded[keep]


def ngram_slots(folded: np.ndarray, orders: range, bits: int, inside_words: bool = False) -> np.ndarray:
    """Slots in a table of ``2 ** bits`` for every n-gram of the given orders, repeats included.

    With ``inside_words`` an n-gram may hold the word boundary only as its
    first or last character.
    """
    found = []
    for n in orders:
        size = len(folded) - n + 1
        if size <= 0:
            break
        code = np.full(size, n, np.uint64)
        for k in range(n):
            code = code * np.uint64(0x100000001B3) + folded[k : size + k]
        if inside_words and n > 2:
            gap = np.concatenate([[0], np.cumsum(folded == 0)])
            code = code[gap[n - 1 : size + n - 1] == gap[1 : size + 1]]
        found.append((mix(code) >> np.uint64(64 - bits)).astype(np.int64))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def training_sample(documents: DataFrame, rows: DataFrame, target: str, most_rows: int, most_chars: int) -> list:
    """Collect ``(text, target)`` of about ``most_rows`` of the given rows, each at most ``most_chars`` long.

    ``rows`` holds ``doc_id`` and the target.  Rows are chosen by a hash of
    ``doc_id``, so a rerun takes the same ones and any order of the table
    gives the same model.
    """
    usable = rows.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, most_rows / max(usable.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    picked = usable.where(chosen).select("doc_id", target).limit(2 * most_rows)
    texts = documents.select("doc_id", "text").where(F.length("text") <= most_chars)
    return (
        texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", target).orderBy("doc_id", target, "text").collect()
    )


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves the given remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))

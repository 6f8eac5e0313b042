"""Reproducible shuffling of documents into shards of equal length.

Documents are numbered in the order of ``doc_id``.  A Feistel network permutes
these numbers; numbers that fall outside the table walk on through the network
until they land inside, so the result is a permutation of exactly 0 to n - 1.
The permuted number gives the shard (its remainder) and the slot (its
quotient): a document's place can be computed from its number alone, shard
sizes differ by one at most, and slots have no gaps.

Rows that repeat a ``doc_id`` get places of their own, in an order that depends
only on what they hold.  NULL ids come first in the numbering.  An empty table gives an empty result.  Extra columns pass
through; input columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.numbering import number_rows
from pricelake.llm.text import mix, read_documents

SHARDS = 40
SEED = 20_240_101
FEISTEL_ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Map numbers below ``n`` one to one onto the numbers below ``n``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + np.uint64(seed))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        return left << half | right

    out = network(numbers.astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def permuted(number: Column, n: int, seed: int) -> Column:
    """``permute`` as a column expression."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return place(number)


def assign_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot`` to every document."""
    rows = documents.drop("shard", "slot")
    # Rows with the same id are told apart by all that they hold; maps can't be hashed.
    held = F.xxhash64(*[F.col(f"`{name}`") for name, kind in rows.dtypes if "map<" not in kind])
    numbered, n = number_rows(rows.select("doc_id", held.alias("held"), F.struct("*").alias("row")), "doc_id", "held")
    return numbered.withColumn("place", permuted(F.col("row_number"), n, seed)).select(
        "row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )


def shard_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document of a source folder, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = read_documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(documents).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

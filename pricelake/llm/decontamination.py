"""Finding benchmark items inside documents by size-partitioned MinHash.

A benchmark item is short and a document may be long, so their similarity as
sets says little.  Items are therefore grouped by size, and for each group a
document is cut into overlapping windows of twice that size: an item's text
always lies inside one window, and window and item are similar enough for
MinHash to meet.  The smallest items must be held whole, so a window of one
shingle and its own hash find them.  Every document with a window that shares
a minimum with an item is then compared exactly: the item is found if the
document holds at least 80% of its five-word shingles.  Letter case and
punctuation don't matter.

The benchmark is the query set.  It is sent to the documents in blocks of at
most ``BLOCK`` items, one pass over the documents for each block, so neither a
large benchmark nor a passage that many documents share gathers in one task.

NULL and empty texts hold nothing.  Items of fewer than five words can't be
told from ordinary text and are never found.  Repeated items and documents are
each reported.  An empty benchmark finds nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.text import byte_keys, flat, mix, owners, pieces, read_documents, shingle_hashes, word_hashes

SHINGLE = 5
LEAST_SHARE = 0.8
BLOCK = 20_000
HASHES = 64
# With so few shingles or fewer, 80% of them are all of them.
WHOLE = 4
# Everything in ASCII but letters and digits separates words.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
# So do punctuation, symbols and spaces beyond ASCII, and the apostrophe that Unicode counts as a letter.
MARKS = r"[^\x00-\x7F\pL\pM\pN\pC]|\x{02BC}"

# Shingles are well mixed hashes already, so multiplying by an odd number puts them in a new order.
_ORDERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(2**64 - 1)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words without case and punctuation, and each text's first word number."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), MARKS, " ")
    words, _, word_at = word_hashes(*flat(plain), byte_keys(PUNCTUATION, False))
    return words, word_at


class ItemIndex:
    """Minima and shingles of a block of benchmark items, by size."""

    def __init__(self, texts: list[str | None]):
        self.shingles: list[np.ndarray] = []
        groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
        words, word_at = _words(pa.array(texts, pa.string()))
        for item, (start, end) in enumerate(zip(word_at[:-1], word_at[1:], strict=True)):
            found = shingle_hashes(words[start:end], SHINGLE)
            self.shingles.append(np.unique(found))
            if 0 < len(found) <= WHOLE:
                groups[1].append((int(np.min(found)), item))
            elif len(found):
                size = 1 << max(3, int(len(found) - 1).bit_length())
                groups[size] += [(int(np.min(found * order)), item) for order in _ORDERS]
        self.minima = {}
        for size, rows in groups.items():
            rows.sort()
            self.minima[size] = np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows])

    def find(self, texts: pa.Array) -> dict[tuple[int, int], float]:
        """The share of each found item's shingles, by number of text and item."""
        words, word_at = _words(texts)
        shingles = shingle_hashes(words, SHINGLE)
        owner = owners(word_at)
        if not len(shingles) or not self.minima:
            return {}
        inside = owner[: len(shingles)] == owner[SHINGLE - 1 :]
        near: set[tuple[int, int]] = set()

        def meet(size: int, lowest: np.ndarray, holder: np.ndarray) -> None:
            known, items = self.minima[size]
            first, last = np.searchsorted(known, lowest, "left"), np.searchsorted(known, lowest, "right")
            for w in np.flatnonzero(last > first):
                near.update((int(holder[w]), int(i)) for i in items[first[w] : last[w]])

        if 1 in self.minima:
            listed = np.flatnonzero(inside & np.isin(shingles, self.minima[1][0]))
            meet(1, shingles[listed], owner[listed])
        windows = {}
        for size in self.minima.keys() - {1}:
            steps = [np.arange(a, b, size) for a, b in zip(word_at[:-1], word_at[1:], strict=True) if a < b]
            starts = np.concatenate(steps)
            starts = starts[starts < len(shingles)]
            windows[size] = starts, np.append(owner[starts[1:]] == owner[starts[:-1]], False)
        outside = np.flatnonzero(~inside)
        for order in _ORDERS if windows else ():
            values = shingles * order
            values[outside] = _NONE
            for size, (starts, goes_on) in windows.items():
                lowest = np.minimum.reduceat(values, starts)
                lowest[:-1] = np.where(goes_on[:-1], np.minimum(lowest[:-1], lowest[1:]), lowest[:-1])
                meet(size, lowest, owner[starts])
        shares = {
            (text, item): float(np.isin(self.shingles[item], shingles[word_at[text] : word_at[text + 1] - SHINGLE + 1]).mean())
            for text, item in near
        }
        return {pair: share for pair, share in shares.items() if share >= LEAST_SHARE}


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, ItemIndex]]:
    """The benchmark in blocks of about ``BLOCK`` items or fewer, with their ids."""
    n = -(-benchmark.count() // BLOCK)
    for k in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(n)) == k).select("item_id", "text").collect()
        yield [r["item_id"] for r in rows], ItemIndex([r["text"] for r in rows])


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it, with the share of the item that it holds."""
    kinds = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, share double"
    found = documents.sparkSession.createDataFrame([], schema)
    for ids, index in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], ids: list = ids, index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                hits = sorted(index.find(batch.column("text")).items())
                docs = batch.column("doc_id").take(pa.array([k[0] for k, _ in hits], pa.int64()))
                items = pa.array(ids).take(pa.array([k[1] for k, _ in hits], pa.int64()))
                shares = pa.array([share for _, share in hits], pa.float64())
                yield pa.RecordBatch.from_arrays([docs, items, shares], ["doc_id", "item_id", "share"])

        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    for _, index in _blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[text for text, _ in index.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents of a source folder."""
    return find_items(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))

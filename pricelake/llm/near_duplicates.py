"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its word shingles.  The sketch throws every shingle
into one of its bins, round after round with new hash functions, and a bin
keeps what reached it first; bins still empty at the end take a minimum over
all shingles.  So every coordinate is filled, for short and long documents
alike, and two sketches agree in each coordinate with the probability of the
sets' similarity.  Bands of coordinates put similar documents into common
buckets; ``BANDS`` bands of ``ROWS`` coordinates miss a pair at the threshold
about once in a million.

Documents with equal sets form one class, and one of them stands for it.
Buckets never expand into all their pairs: each member is first compared with
one document from the largest group of its buckets, the one it shares most
buckets with.  Members that are then still outside are compared with the rest
of their buckets in blocks of bounded size.  Every link is confirmed on the
full sets.

NULL and empty texts, and texts without words, have an empty set and link with
nothing.  A text with fewer words than a shingle is one shingle.  Equal rows
link.  Rows that repeat a ``doc_id`` with other texts are linked through it;
rows with a NULL ``doc_id`` are never linked.  Rows that are equal in
``doc_id`` and text are kept or dropped together.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import shared_dir
from pricelake.llm.components import connected_components
from pricelake.llm.text import BLANK, byte_keys, flat, mix, pieces, read_documents, shingle_hashes, word_hashes

PERCENT = 80
BANDS, ROWS = 44, 6
BINS = BANDS * ROWS
# Turns in which members are compared with one neighbour, before all that are still apart are compared.
NEIGHBOUR_TURNS = 1
# Documents of a block in that last comparison, and bytes of their texts: a block holds about as many of either at most.
BLOCK = 256
BLOCK_BYTES = 8 << 20

_ROUND_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOW = np.uint64((1 << 48) - 1)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, hashed and sorted."""
    data, offsets = flat(texts)
    words, _, word_at = word_hashes(data, offsets, byte_keys(BLANK, True))
    for start, end in zip(word_at[:-1], word_at[1:], strict=True):
        yield np.unique(shingle_hashes(words[start:end], min(size, max(end - start, 1))))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """``BINS`` coordinates of a non-empty set of shingle hashes."""
    bins = np.full(BINS, _EMPTY)
    rounds = min(BINS, int(BINS * (np.log(BINS) + 2) / len(shingles)) + 1)
    for first in range(0, BINS, rounds):
        numbers = np.arange(first, min(first + rounds, BINS), dtype=np.uint64)
        hashes = mix(shingles[None, :] ^ _ROUND_SEEDS[numbers][:, None])
        values = numbers[:, None] << np.uint64(48) | hashes & _LOW
        np.minimum.at(bins, ((hashes >> np.uint64(48)) % np.uint64(BINS)).astype(np.int64).ravel(), values.ravel())
        if (bins != _EMPTY).all():
            return bins
    for k in np.flatnonzero(bins == _EMPTY):
        bins[k] = np.uint64(BINS + k) << np.uint64(48) | (mix(shingles ^ _ROUND_SEEDS[BINS + k]) & _LOW).min()
    return bins


def band_hashes(bins: np.ndarray) -> np.ndarray:
    """One hash per band, different for each band's place."""
    rows = mix(bins).reshape(BANDS, ROWS)
    joined = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        joined = mix(joined * np.uint64(0x100000001B3) + rows[:, k])
    return joined.view(np.int64)


def signatures(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, size and hash of each document's set, and its bands if it can be near to another set."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, low, high, bands = [], [], [], []
            for found in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(found))
                low.append(found.sum(dtype=np.uint64))
                high.append(mix(found ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64))
                # Two different sets of under four shingles never reach the threshold.
                bands.append(band_hashes(sketch(found)) if len(found) >= 4 else [])
            hashes = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (low, high)]
            arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *hashes, pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "low", "high", "bands"])

    schema = f"doc_id {kind}, n_shingles long, low long, high long, bands array<long>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def confirm(pairs: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the threshold."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(pieces(batches, "text_a"), "text_b"):
            both = zip(shingle_sets(batch.column("text_a"), shingle), shingle_sets(batch.column("text_b"), shingle), strict=True)
            keep = []
            for x, y in both:
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= PERCENT * (len(x) + len(y) - common) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(near, f"a {kind}, b {kind}")


def _open_members(members: DataFrame, components: DataFrame, turn: int) -> DataFrame:
    """Members of buckets that still hold several groups, with a centre from the bucket's largest group."""
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    placed = members.join(components.join(sizes, "component"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"), F.coalesce("size", F.lit(1)).alias("size")
    )
    rank = F.struct("size", "component", F.xxhash64("id", F.lit(turn))) if turn else F.struct(F.xxhash64("id"))
    centres = placed.groupBy("bucket").agg(
        F.max_by(F.struct("id", "component"), rank).alias("centre"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    return placed.join(centres.where("mixed").drop("mixed"), "bucket")


def _neighbours(open_members: DataFrame) -> DataFrame:
    """For each member outside the centre's group, the centre that it shares most buckets with."""
    outside = open_members.where("component != centre.component")
    shared = outside.groupBy("id", F.col("centre.id").alias("other")).count()
    best = shared.groupBy("id").agg(F.max_by("other", "count").alias("other"))
    return best.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _cells(open_members: DataFrame, texts: DataFrame) -> DataFrame:
    """Lay out the comparisons that are left as cells of two blocks of documents.

    All open buckets with the same largest group form a region.  Its outsiders
    meet every document of the region, block by block; documents of the
    largest group don't meet each other.
    """
    sizes = texts.select(F.col("doc_id").alias("id"), F.octet_length("text").alias("bytes"))
    region = open_members.select(F.col("centre.component").alias("region"), "id", "component").distinct().join(sizes, "id")
    outside = F.col("component") != F.col("region")
    blocks = lambda rows: F.ceil(F.greatest(F.count_if(rows) / BLOCK, F.sum(F.when(rows, F.col("bytes"))) / BLOCK_BYTES)).cast("int")
    counts = region.groupBy("region").agg(blocks(outside).alias("n_out"), blocks(~outside).alias("n_in"))
    luck = lambda n: F.pmod(F.xxhash64("id"), F.greatest(n, F.lit(1))).cast("int")
    own = F.when(outside, luck(F.col("n_out"))).otherwise(F.col("n_out") + luck(F.col("n_in")))
    placed = region.join(counts, "region").withColumn("own", own)
    left = placed.where(outside).withColumn("other", F.explode(F.sequence("own", F.col("n_out") + F.col("n_in") - 1)))
    right = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.least("own", F.col("n_out") - 1))))
    return left.select("region", F.col("own").alias("i"), F.col("other").alias("j"), "id", "component", F.lit(True).alias("left")).union(
        right.select("region", F.col("other").alias("i"), F.col("own").alias("j"), "id", "component", F.lit(False).alias("left"))
    )


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set on the left shares with each on the right."""

    def held(sets: list[np.ndarray], members: np.ndarray) -> np.ndarray:
        marks = np.zeros((len(sets), len(members)), np.float32)
        for row, own in zip(marks, sets, strict=True):
            at = np.minimum(np.searchsorted(members, own), len(members) - 1)
            row[at[members[at] == own]] = 1
        return marks

    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), 8192):
        part = shared[at : at + 8192]
        total += held(left, part) @ held(right, part).T
    return total


def compare_blocks(cells: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """Links ``(a, b)`` that join the groups of each cell; further links between joined groups are left out."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for cell in batch.column("documents"):
                held = cell.values
                ids, groups = held.field("id").to_pylist(), held.field("component").to_pylist()
                sets, on_left = list(shingle_sets(held.field("text"), shingle)), held.field("left").to_pylist()
                rows, columns = ([k for k, side in enumerate(on_left) if side is want] for want in (True, False))
                if not rows or not columns:
                    continue
                common = common_counts([sets[k] for k in rows], [sets[k] for k in columns])
                sizes = np.array([len(x) for x in sets])
                either = sizes[rows][:, None] + sizes[columns][None, :] - common
                joined = {group: group for group in groups}
                for r, c in np.argwhere(100 * common >= PERCENT * either).tolist():
                    x, y = rows[r], columns[c]
                    first, second = root(joined, groups[x]), root(joined, groups[y])
                    if first != second:
                        joined[first] = second
                        found.append((ids[x], ids[y]))
            ends = [a for a, _ in found], [b for _, b in found]
            yield pa.RecordBatch.from_arrays([pa.array(x, batch_type(batch)) for x in ends], ["a", "b"])

    def root(joined: dict, group: int) -> int:
        while joined[group] != group:
            joined[group] = group = joined[joined[group]]
        return group

    def batch_type(batch: pa.RecordBatch) -> pa.DataType:
        return batch.schema.field("documents").type.value_type.field("id").type

    members = F.collect_list(F.struct("id", "component", "left", "text"))
    full = cells.join(texts.withColumnRenamed("doc_id", "id"), "id").groupBy("region", "i", "j").agg(members.alias("documents"))
    return full.select("documents").mapInArrow(links, f"a {kind}, b {kind}")


def link(classes: DataFrame, documents: DataFrame, shingle: int) -> DataFrame:
    """``(id, component)`` of the class representatives that have a near duplicate."""
    in_bands = classes.select("id", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").count().where("count > 1").select("bucket")
    members = in_bands.join(shared, "bucket").checkpoint()
    texts = documents.select("doc_id", "text").join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    texts = texts.dropDuplicates(["doc_id"]).checkpoint()
    kind = classes.schema["id"].dataType.simpleString()
    links = documents.sparkSession.createDataFrame([], f"a {kind}, b {kind}")
    components = documents.sparkSession.createDataFrame([], f"id {kind}, component {kind}")
    for turn in range(NEIGHBOUR_TURNS + 1):
        open_members = _open_members(members, components, turn).checkpoint()
        if turn < NEIGHBOUR_TURNS:
            found = confirm(_neighbours(open_members), texts, shingle)
        else:
            found = compare_blocks(_cells(open_members, texts), texts, shingle)
        found = found.checkpoint()
        if not found.isEmpty():
            links = links.union(found)
            components = connected_components(links)
    return components


def near_duplicates(documents: DataFrame, shingle: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it is linked to) and ``kept`` per document."""
    shared_dir(documents.sparkSession)
    signed = signatures(documents, shingle).checkpoint()
    sets = ["n_shingles", "low", "high"]
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    classes = worded.groupBy(*sets).agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    classes = classes.checkpoint()
    components = link(classes, documents, shingle)
    of_class = classes.drop("bands").join(components, "id", "left").select(*sets, F.coalesce("component", "id").alias("component_id"))
    return signed.drop("bands").join(of_class, sets, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each(documents: DataFrame, shingle: int = 5) -> DataFrame:
    """One document of each group of near duplicates, and all others.

    Rows that agree in id and text, or in text without an id, are one document.
    """
    dropped = near_duplicates(documents, shingle).where("not kept").select("doc_id")
    kept = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    repeated = documents.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of a source folder's documents, by two-word shingles."""
    return near_duplicates(read_documents(spark, source_dir, "doc_id", "text"), shingle=2)

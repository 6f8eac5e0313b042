"""Removal of long byte strings that occur more than once, by sorting suffixes across the cluster.

A byte is removed if a string of ``LENGTH`` bytes that covers it starts
anywhere else in the corpus too.  In a suffix array such strings are
neighbours.  Sorting every suffix would move each text ``LENGTH`` times, so
only suffixes that can have a neighbour are sorted:

1. Every string of ``LENGTH`` bytes holds an anchor, the ``LEAD`` bytes with
   the smallest hash in it.  Equal strings hold equal anchors at equal places.
   Strings whose anchor occurs once can't repeat and are left out.  Rows with
   a frequent anchor are looked up in many shares, not in one task.
2. The others travel together with all strings of the same anchor.  Sampled
   splitters deal them out in ranges of the anchor's hash, so a frequent
   anchor may spread over many tasks.
3. Each task sorts its suffixes by anchor and then by their bytes with a
   multikey quicksort, a bounded piece at a time; neighbours that agree in
   ``LENGTH`` bytes repeat.
4. Anchors at the border of a piece may go on in the next one.  The hashes of
   their suffixes are compared across all borders.

Passages of many short words can have fewer than ``LENGTH`` bytes.  They are not
removed but counted: of each ``PASSAGE`` words in a row, the ``SEED`` words with
the smallest hash are looked up in all other documents.  So every passage of
``PASSAGE`` words that another document holds counts at least once, and none
of under ``SEED`` words does.

Strings are judged on the input, overlaps count, and no string crosses the end
of a text.  NULL and empty texts stay empty.  Repeated rows are occurrences of
their own, so both lose the text that they share.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import new_work_dir
from pricelake.llm.text import BLANK, byte_keys, flat, mix, owners, pieces, read_documents, shingle_hashes, word_hashes

LENGTH = 400
LEAD = 64
PASSAGE = 50
SEED = 32
_BASE = 0x9E3779B97F4A7C15
# Places in a text of any size that a row can hold; equal hashes above them are told apart by place.
_PLACE_BITS = np.uint64(31)
# An anchor is frequent above this part of all repeated anchors, so there are fewer frequent ones than this.
FREQUENT = 1000
_SHARES = 64
# Suffixes that agree in so many bytes skip them at once; others are told apart by their next eight.
_STRIDES = (LENGTH, 56)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes from every position, by joining hashes of doubled length."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    part, size = byte_keys(b"", False)[data], 1
    whole, done = None, 0
    while True:
        if length & size:  # shorter parts stand behind the longer ones
            left = length - done - size
            piece = part[left : left + n]
            whole = piece.copy() if whole is None else whole + piece * np.uint64(pow(_BASE, done, 1 << 64))
            done += size
        if done == length:
            return mix(whole)
        part = part[: len(part) - size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2


def lowest_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest hash in every window of ``width``; of equal ones the first."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    # Minima of windows come from those of blocks.
    ranked = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, np.uint64(2**64 - 1))
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    until = np.minimum.accumulate(blocks, 1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    smallest = np.minimum(since[:n], until[width - 1 : width - 1 + n])
    return (smallest & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)


def anchored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the strings of all texts into runs with a common anchor: first start, count, text number, anchor hash."""
    leads = string_hashes(data, LEAD)
    anchor = lowest_places(leads, LENGTH - LEAD + 1)
    n = len(anchor)
    text = owners(offsets)[:n]
    starts = np.flatnonzero(np.arange(n) + LENGTH <= offsets[text + 1])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[starts[1:]] != anchor[starts[:-1]]) | (text[starts[1:]] != text[starts[:-1]])
    at = np.flatnonzero(new)
    return starts[at], np.diff(np.append(at, len(starts))), text[starts[at]], leads[anchor[starts[at]]]


def passage_seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the ``SEED`` words that stand for each ``PASSAGE`` words in a row."""
    words, _, word_at = word_hashes(data, offsets, byte_keys(BLANK, False))
    seeds = shingle_hashes(words, SEED)
    places = lowest_places(seeds, PASSAGE - SEED + 1)
    text = owners(word_at)
    chosen = np.unique(places[text[: len(places)] == text[PASSAGE - 1 :]]) if len(places) else places
    return text[chosen], seeds[chosen]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        data, offsets = flat(batch.column("text"))
        _, _, text, lead = anchored(data, offsets)
        for words, holder, hashes in ((False, text, lead), (True, *passage_seeds(data, offsets))):
            arrays = [batch.column("row").take(pa.array(holder)), pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), words))]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "lead", "words"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of text whose anchor occurs elsewhere too."""
    for batch in pieces(batches):
        data, offsets = flat(batch.column("text"))
        start, n, text, lead = anchored(data, offsets)
        leads = batch.column("leads")
        listed = leads.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        holder = np.repeat(np.arange(batch.num_rows), leads.value_lengths().to_numpy(zero_copy_only=False))
        joined = lambda lead, text: mix(lead ^ (text.astype(np.uint64) * np.uint64(_BASE)))
        keep = np.isin(joined(lead, text), joined(listed, holder))
        start, n, text, lead = start[keep], n[keep], text[keep], lead[keep]
        raw = data.tobytes()
        stretches = [raw[a:b] for a, b in zip(start.tolist(), (start + n + LENGTH - 1).tolist(), strict=True)]
        arrays = [
            pa.array(lead.view(np.int64)),
            batch.column("row").take(pa.array(text)),
            pa.array(start - offsets[text]),
            pa.array(stretches, pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(arrays, ["lead", "row", "start", "stretch"])


def next_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    found = np.empty(len(data) + 8, np.uint64)
    for k in range(8):
        own = found[k::8]
        own[:] = np.frombuffer(padded[k:].tobytes(), ">u8", len(own))
    return found[: len(data)]


def sort_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions by the ``LENGTH`` bytes from them, inside each run of equal ``group``.

    A multikey quicksort: suffixes that agree so far stay together, and all such
    groups are parted at once by their next eight bytes.  Groups that agree in a
    longer stride skip it.  Returns the order of ``at``, and which suffixes equal
    the one before them.  ``hashes`` holds those of ``LENGTH`` bytes.
    """
    following = next_bytes(data)
    strides = [(size, hashes if size == LENGTH else string_hashes(data, size)) for size in _STRIDES]
    order, equal = np.arange(len(at)), np.zeros(len(at), bool)
    # Suffixes that are not placed yet: their slots, which of them begin a group, and the bytes that their group shares.
    slots, own, shared = order.copy(), order.copy(), np.zeros(len(at), np.int64)
    begins = np.append(True, group[1:] != group[:-1])[: len(at)]
    while len(slots):
        firsts = np.flatnonzero(begins)
        sizes = np.diff(np.append(firsts, len(slots)))
        skip = np.zeros(len(firsts), np.int64)
        for size, hashed in strides if shared.any() else ():
            ahead = hashed[at[own] + np.minimum(shared, LENGTH - size)]
            differs = np.append(False, ahead[1:] != ahead[:-1])
            differs[firsts] = False
            skip = np.where((skip == 0) & ~np.logical_or.reduceat(differs, firsts), size, skip)
        skipped = np.repeat(skip, sizes)
        shared += skipped
        mixed = np.flatnonzero(skipped == 0)
        if len(mixed):
            number = np.repeat(np.arange(len(firsts), dtype=np.int32), sizes)[mixed]
            key = following[at[own[mixed]] + np.minimum(shared[mixed], LENGTH - 8)]
            ranked = np.argsort(key)
            ranked = ranked[np.argsort(number[ranked], kind="stable")]
            own[mixed], key = own[mixed[ranked]], key[ranked]
            begins[mixed] |= np.append(True, key[1:] != key[:-1])
            shared[mixed] += 8
        order[slots] = own
        through = shared >= LENGTH
        equal[slots[through & ~begins]] = True
        left = ~through & ~(begins & np.append(begins[1:], True))
        slots, own, shared, begins = slots[left], own[left], shared[left], begins[left]
    return order, equal


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings, and with their ``hash`` those strings that other pieces may repeat."""
    for batch in pieces(batches, "stretch"):
        data, offsets = flat(batch.column("stretch"))
        lead = batch.column("lead").to_numpy()
        holder = owners(offsets)[: len(data) - LENGTH + 1]
        at = np.flatnonzero(np.arange(len(holder)) + LENGTH <= offsets[holder + 1])
        holder, hashes = holder[at], string_hashes(data, LENGTH)
        order, later = sort_suffixes(data, at, lead[holder], hashes)
        hashes = hashes[at]
        repeated = np.empty(len(at), bool)
        repeated[order] = later | np.append(later[1:], False)
        first = np.empty(len(at), bool)
        first[order] = ~later

        border = ((lead == lead[0]) | (lead == lead[-1]))[holder]
        begins = repeated.copy()
        begins[1:] &= ~repeated[:-1] | (holder[1:] != holder[:-1])
        runs = np.flatnonzero(begins)
        sizes = np.add.reduceat(repeated.astype(np.int64), runs) if len(runs) else runs
        open_ones = np.flatnonzero(border & first)
        chosen = np.concatenate([runs, open_ones])
        is_open = np.arange(len(chosen)) >= len(runs)
        start = batch.column("start").to_numpy()[holder[chosen]] + at[chosen] - offsets[holder[chosen]]
        arrays = [
            pa.array(hashes[chosen].view(np.int64), mask=~is_open),
            batch.column("row").take(pa.array(holder[chosen])),
            pa.array(start),
            pa.array(np.concatenate([sizes, np.ones(len(open_ones), np.int64)])),
        ]
        yield pa.RecordBatch.from_arrays(arrays, ["hash", "row", "start", "n"])


def _stored(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to the run's shared folder and read it from there."""
    table.write.parquet(f"{folder}/{name}")
    return table.sparkSession.read.parquet(f"{folder}/{name}")


def _recurring(hits: DataFrame, recurs: Column, folder: str, name: str) -> DataFrame:
    """``(row, leads)``: the hashes of each row that recur.  Rows with a frequent one are looked up in many shares."""
    shared = hits.groupBy("lead").agg(F.count("*").alias("count"), recurs.alias("recurs")).where("recurs").drop("recurs")
    shared = _stored(shared, folder, name)
    total = shared.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") * FREQUENT > total
    dealt = hits.join(F.broadcast(shared.where(frequent).select("lead", F.lit(_SHARES).alias("shares"))), "lead", "left")
    dealt = dealt.select("lead", "row", F.pmod("row", F.coalesce("shares", F.lit(1))).cast("int").alias("share"))
    shares = F.explode(F.sequence(F.lit(0), F.when(frequent, _SHARES - 1).otherwise(0)))
    found = dealt.join(shared.select("lead", shares.alias("share")), ["lead", "share"])
    return found.groupBy("row").agg(F.collect_set("lead").alias("leads"))


def repeated_strings(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What repeats in rows ``(row, text)``.

    First ``(row, start, n)``: runs of ``n`` positions from which a repeated string
    starts.  Then ``(row, n_shared)``: how many passages other rows hold too.
    """
    folder = new_work_dir(rows.sparkSession, "repeats")
    anchors = _stored(rows.mapInArrow(_anchors, "row long, lead long, words boolean"), folder, "anchors")
    leads = _recurring(anchors.where("not words"), F.count("*") > 1, folder, "leads")
    passages = _recurring(anchors.where("words"), F.min("row") < F.max("row"), folder, "passages")
    suffixes = rows.join(leads, "row").mapInArrow(_suffixes, "lead long, row long, start long, stretch binary")
    ranges = suffixes.repartitionByRange("lead", "row", "start").sortWithinPartitions("lead")
    found = _stored(ranges.mapInArrow(_neighbours, "hash long, row long, start long, n long"), folder, "found")
    bordering = found.where("hash is not null")
    across = bordering.groupBy("hash").count().where("count > 1").select("hash")
    runs = found.where("hash is null").drop("hash").union(bordering.join(across, "hash").drop("hash"))
    return runs, passages.select("row", F.size("leads").cast("long").alias("n_shared"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, the text's size, what was removed, the ``kept`` bytes and ``n_shared`` passages of every document."""
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    runs, passages = repeated_strings(rows.select("row", "text"))
    found = runs.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs")).join(passages, "row", "full")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = flat(batch.column("text"))
            size, removed, spans, kept = np.diff(offsets), [], [], []
            for k, found in enumerate(batch.column("runs")):
                own = data[offsets[k] : offsets[k + 1]]
                if not found.is_valid:
                    removed.append(0), spans.append(0), kept.append(own.tobytes())
                    continue
                start, n = (found.values.field(f).to_numpy() for f in ("start", "n"))
                edges = np.bincount(start, minlength=len(own) + 1) - np.bincount(start + n + LENGTH - 1, minlength=len(own) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
                kept.append(own[~gone].tobytes())
            arrays = [batch.column("doc_id"), pa.array(size), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            arrays += [pa.array(kept, pa.binary()), batch.column("n_shared")]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "n_shared"])

    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, n_shared long"
    told = rows.join(found, "row", "left").select("doc_id", "text", "runs", F.coalesce("n_shared", F.lit(0)).alias("n_shared"))
    return told.mapInArrow(cut, schema)


def repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document of a source folder without its repeated strings, as a digest."""
    left = remove_repeats(read_documents(spark, source_dir, "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_shared")

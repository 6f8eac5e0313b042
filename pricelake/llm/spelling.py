"""Spelling variants grouped around the common word that is one edit away.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  One edit leaves either the first or the second half of a word
whole, so near words meet in two places: among the words with the same first
half, and among those with the same second half.  There a search scheme over an
FM-index of the delimited words matches the whole half exactly and extends it
across the other half, allowing one error.  An index holds all prefixes of its
words, sorted by their last letters; the words that go on from a prefix are an
interval of these ranks, and reversed words give the other direction.

The vocabulary follows the corpus, and so do the places where words meet: each
word is sent to four of them, whatever the size of the table.  NULL and empty
texts have no words, repeated rows count as often as they stand, and extra
columns are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import shared_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A word is a variant of a near word that is this many times as frequent.
LEAST_RATIO = 10
# Words that are indexed together at least; a group of words with a common half is never cut.
INDEXED_WORDS = 40_000
_COUNTED_WORDS = 500_000


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, n)`` of all words of the ``text`` column that are long and frequent enough; A-Z count as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = regex.compile(LETTERS).findall, Counter()

        def flush() -> pa.RecordBatch:
            kept = [(word, n) for word, n in counts.items() if len(word) >= LEAST_LENGTH]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:  # bytes have a lower() that only knows A-Z
                    counts.update(find(text.as_py().encode("utf-8", "replace").lower().decode()))
                if len(counts) > _COUNTED_WORDS:
                    yield flush()
        yield flush()

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class PrefixIndex:
    """FM-index over delimited words that extends prefixes to the right.

    Rank ``r`` stands for one prefix of one word.  Prefixes are sorted by their
    letters from last to first, so those equal to a given string are an
    interval, and ``extend`` leads from it to the interval with one more letter.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters`` holds all words one after the other, as codes from 1; ``sizes`` their lengths."""
        n, total = len(sizes), int(sizes.sum() + len(sizes))
        self.first = np.concatenate([[0], np.cumsum(sizes + 1)])  # the empty prefix of each word
        self.letters = np.zeros(total + 1, np.int64)  # after each prefix; 0 where the word ends
        inside = np.ones(total, bool)
        inside[self.first[1:] - 1] = False
        self.letters[:total][inside] = letters
        place = np.arange(total) - np.repeat(self.first[:-1], sizes + 1)

        # Sort by ever longer endings: two neighbouring endings of known rank make one of doubled length.
        rank = np.concatenate([[0], self.letters[: total - 1]]).astype(np.uint64)
        rank[place == 0] = 0
        size, bits = 1, int(rank.max(initial=1)).bit_length()
        while size < int(sizes.max(initial=0)):
            if 2 * bits > 64:
                rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
                bits = max(1, int(rank.max()).bit_length())
            earlier = np.zeros_like(rank)
            earlier[size:] = rank[:-size]
            earlier[place < size] = 0
            rank = rank << np.uint64(bits) | earlier
            size, bits = 2 * size, 2 * bits
        order = np.argsort(rank, kind="stable")
        self.following = self.letters[order]
        self.width = total + 1
        places = np.argsort(self.following, kind="stable")
        self.steps = self.following[places] * self.width + places
        self.owner = np.searchsorted(self.first, order[places[:n]], "right") - 1
        self.n = n

    def extend(self, letter: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Where a bound of an interval lies after one more letter; letter 0 gives the place among ended words."""
        return np.searchsorted(self.steps, letter * self.width + bound)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every letter that goes on from the given intervals: interval number, letter and the new interval."""
        sizes = high - low
        number = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[number]
        letter = self.following[at]
        pairs = np.unique(number[letter > 0] * 0x200000 + letter[letter > 0])
        number, letter = pairs // 0x200000, pairs % 0x200000
        return number, letter, self.extend(letter, low[number]), self.extend(letter, high[number])


def one_error(index: PrefixIndex, asking: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an asking word and a word that differs by one edit behind the first ``exact`` letters."""
    begin, end = index.first[asking], index.first[asking + 1] - 1
    low, high = np.zeros(len(asking), np.int64), np.full(len(asking), index.n)
    for k in range(int(exact.max(initial=0))):
        on = np.flatnonzero(exact > k)
        letter = index.letters[begin[on] + k]
        low[on], high[on] = index.extend(letter, low[on]), index.extend(letter, high[on])

    def advance(state: np.ndarray) -> np.ndarray:
        """Follow the asking word by one letter; states are columns of word, place, low and high."""
        word, at, low, high = state[:, state[1] < end[state[0]]]
        letter = index.letters[at]
        state = np.stack([word, at + 1, index.extend(letter, low), index.extend(letter, high)])
        return state[:, state[2] < state[3]]

    whole = np.stack([np.arange(len(asking)), begin + exact, low, high])
    changed = np.zeros((4, 0), np.int64)
    found = []
    while whole.shape[1] or changed.shape[1]:
        word, at, low, high = changed[:, changed[1] == end[changed[0]]]
        low, high = index.extend(np.zeros_like(low), low), index.extend(np.zeros_like(high), high)
        found.append(np.stack([word[low < high], index.owner[low[low < high]]]))
        changed = advance(changed)
        if not whole.shape[1]:
            continue
        word, at, low, high = whole
        starts, one, which = np.unique(low, return_index=True, return_inverse=True)
        number, letter, below, above = index.branches(starts, high[one])
        sizes = np.bincount(number, minlength=len(starts))
        many = sizes[which]
        state = np.repeat(np.arange(len(word)), many)
        branch = np.arange(len(state)) - np.repeat(np.cumsum(many) - many, many) + (np.cumsum(sizes) - sizes)[which][state]
        own = index.letters[at]
        # An extra letter equal to the next one is the same as an extra letter behind it; so are missing ones.
        other = letter[branch] != own[state]
        state, branch = state[other], branch[other]
        extra = np.stack([word[state], at[state], below[branch], above[branch]])
        replaced = extra[:, at[state] < end[word[state]]] + np.array([[0], [1], [0], [0]])
        missing = whole[:, (at < end[word]) & (own != index.letters[np.minimum(at + 1, end[word])])] + np.array([[0], [1], [0], [0]])
        changed = np.concatenate([changed, extra, replaced, missing], axis=1)
        whole = advance(whole)
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return asking[pairs[0]], pairs[1]


def _search(rows: pa.Table, backward: bool) -> pa.RecordBatch:
    """Near words of the asking rows among all rows of one direction, which are whole groups with a common half."""
    rows = rows.filter(pc.equal(rows.column("backward"), backward))
    words = rows.column("word").to_pylist()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.unique(points, return_inverse=True)[1] + 1
    asks = np.flatnonzero(rows.column("asks").to_numpy())
    half = rows.column("half").to_numpy()
    word, near = one_error(PrefixIndex(letters, sizes), asks, half[asks])
    if backward:  # pairs that share the first half too are found there
        first = [word[-(len(word) // 2) :] for word in words]
        fresh = np.fromiter((not words[v].endswith(first[w]) for w, v in zip(word, near, strict=True)), bool, len(word))
        word, near = word[fresh], near[fresh]
        words = [word[::-1] for word in words]
    spelled = pa.array(words, pa.string())
    arrays = [spelled.take(pa.array(word)), spelled.take(pa.array(near)), pa.array(rows.column("n").to_numpy()[near])]
    return pa.RecordBatch.from_arrays(arrays, ["word", "near", "near_n"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches to tables of at least ``INDEXED_WORDS`` rows that end where a key ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < INDEXED_WORDS:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut >= INDEXED_WORDS:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
        else:
            held = [table.combine_chunks().to_batches()[0]]
    if held:
        yield pa.Table.from_batches(held)


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two of the distinct words ``(word, n)`` that are one edit apart."""
    size = F.length("word")

    def meeting(backward: bool) -> DataFrame:
        """A word with its own half, where it asks, and with the half of words that are longer or shorter by one."""
        half = (lambda m: F.floor((m + 1) / 2)) if backward else (lambda m: F.floor(m / 2))
        halves = F.array_distinct(F.array(half(size), half(size - 1), half(size + 1)))
        spelled = F.reverse("word") if backward else F.col("word")
        return counts.select(spelled.alias("word"), "n", half(size).alias("own"), F.explode(halves).alias("half")).select(
            F.xxhash64(F.lit(backward), F.expr("left(word, half)")).alias("key"),
            "word", "n", "half", (F.col("half") == F.col("own")).alias("asks"), F.lit(backward).alias("backward"),
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            yield _search(rows, backward=False)
            yield _search(rows, backward=True)

    rows = meeting(False).union(meeting(True)).repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(search, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``(word, form)`` ends up when forms are followed to the last one.

    Every turn doubles the steps taken.  A form is far more frequent than its
    word, so a few turns are enough for any corpus.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        links = joined.select("word", "root")
        if joined.where("next is not null").isEmpty():
            return links


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word with its count, its near words, the ``form`` it is a variant of and the ``root`` of that."""
    shared_dir(documents.sparkSession)
    counts = word_counts(documents).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= LEAST_RATIO * F.col("n")
    words = counts.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    words = words.checkpoint()
    roots = follow_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Regression trees over the distinct feature combinations of any number of price rows.

The seven features are small integers, and squared error needs only the count,
the sum and the sum of squares of the prices that share all of them.  Spark
therefore first reduces the rows to such cells.  Their number follows the
cities, fuels and days instead of the rows, and codes beyond ``MOST_BINS`` share
ranges.  With five fuels that is at most two million cells for each year of
prices, few enough to be sent to every task; rows of different folds share
cells.  Trees then grow side by side: each task grows some trees of a forest, or
one boosted model of a search.  The cells are laid out as a table of series by
dates (``Plane``), so a split is found from sums over its lines and columns.

* Forest: every tree sees a bootstrap sample, drawn cell by cell; rows of one
  cell count with their mean.  All features are tried at every split.  How a
  node splits doesn't depend on the depth or size at which splitting ends, so
  the trees of a search are grown once and cut to every smaller setting.
* Boosted trees: squared loss; each tree splits its most profitable leaf next,
  up to ``MOST_LEAVES`` leaves of at least ``LEAF_ROWS`` rows.  The model after
  fewer rounds is a prefix of the whole.

A fitted model is a table with one row per tree; a prediction is the sum of the
trees' values, so large forests stay distributed when they score.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import new_work_dir
from pricelake.modeling.features import FEATURE_COLUMNS

SEED = 42
MOST_BINS = 1024
MOST_LEAVES = 31
LEAF_ROWS = 20
PREDICTING_PARTS = 8
PIECE = 50_000  # cells whose predictions are added up at a time
MOST_SENT = 3_000_000  # predicted cells that are sent to every executor
SERIES_FEATURES = 2  # the first features tell series apart, the others depend on the date

_BINNED = [f"_bin{k}" for k in range(len(FEATURE_COLUMNS))]
TREES = (
    "tree int, lows array<long>, widths array<long>, "
    "feature array<int>, threshold array<int>, left array<int>, value array<double>, gain array<double>"
)


@dataclass(frozen=True)
class Cells:
    """Rows with equal features: their bins (one line per feature), and their number and sum of prices (one line per fold).

    ``squares`` is each fold's sum of squared prices.
    """

    bins: np.ndarray
    n: np.ndarray
    total: np.ndarray
    squares: list[float]
    folds: list[int]
    lows: list[int]
    widths: list[int]


@dataclass
class Tree:
    """Nodes with the root first; ``feature`` is -1 at leaves, and the right child follows the left one."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(bins.shape[1], np.int64)
        inner = np.arange(bins.shape[1])
        while len(inner := inner[self.feature[node[inner]] >= 0]):
            at = node[inner]
            node[inner] = self.left[at] + (bins[self.feature[at], inner] > self.threshold[at])
        return self.value[node]


def binned(lows: list[int], widths: list[int]) -> dict[str, Column]:
    """The bin of each feature; features outside the fitted range lie beyond the outer bins."""
    return {
        name: F.floor((F.col(feature) - low) / width).cast("int")
        for name, feature, low, width in zip(_BINNED, FEATURE_COLUMNS, lows, widths, strict=True)
    }


def cells_of(rows: DataFrame) -> Cells:
    """Reduce feature rows with a ``label`` (and a ``fold``, if there is one) to cells, in a fixed order."""
    fold = F.col("fold") if "fold" in rows.columns else F.lit(0)
    ends = [f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in FEATURE_COLUMNS]
    found = rows.groupBy(fold.alias("fold")).agg(F.sum(F.col("label") ** 2).alias("squares"), *ends).orderBy("fold").collect()
    folds = [r["fold"] for r in found]
    lows = [min((int(r[f"min_{c}"]) for r in found), default=0) for c in FEATURE_COLUMNS]
    highs = [max((int(r[f"max_{c}"]) for r in found), default=0) for c in FEATURE_COLUMNS]
    widths = [(high - low) // MOST_BINS + 1 for low, high in zip(lows, highs, strict=True)]
    sums = [
        amount.alias(f"{name}{k}")
        for k, f in enumerate(folds)
        for name, amount in (
            ("n", F.count(F.when(fold == f, 1)).cast("double")),
            ("total", F.coalesce(F.sum(F.when(fold == f, F.col("label"))), F.lit(0.0))),
        )
    ]
    table = rows.withColumns(binned(lows, widths)).groupBy(*_BINNED).agg(F.count("*").alias("rows"), *sums).toArrow()
    column = lambda name: table.column(name).to_numpy()
    order = np.lexsort([column(name) for name in _BINNED])
    bins = np.stack([column(name)[order] for name in _BINNED]).astype(np.int16)
    n, total = (np.array([column(f"{name}{k}")[order] for k in range(len(folds))]).reshape(len(folds), len(order)) for name in ("n", "total"))
    return Cells(bins, n, total, [r["squares"] for r in found], folds, lows, widths)


class Plane:
    """Cells laid out as a table with a line for each series (city and fuel) and a column for each date.

    Every split parts either lines or columns, so a node of a tree is the product
    of some lines and some columns.  The sums by series and by date therefore
    hold all that the splits of a node are judged by.
    """

    def __init__(self, bins: np.ndarray):
        self.sides, places = [], []
        for part in (bins[:SERIES_FEATURES], bins[SERIES_FEATURES:]):
            key = np.zeros(bins.shape[1], np.int64)
            for line in part[::-1].astype(np.int64):
                low = line.min(initial=0)
                key = key * (line.max(initial=0) - low + 1) + line - low
            _, first, place = np.unique(key, return_index=True, return_inverse=True)
            self.sides.append(part[:, first].astype(np.int64))
            places.append(place)
        self.shape = tuple(side.shape[1] for side in self.sides)
        self.place = places[0] * self.shape[1] + places[1]

    def table(self, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(self.place, amounts, self.shape[0] * self.shape[1]).reshape(self.shape)


def _runs(node: np.ndarray, length: int) -> np.ndarray:
    """Where runs of one node begin in a table, given line by line; no run crosses lines."""
    begins = np.append(True, node[1:] != node[:-1])
    begins[::length] = True
    return np.flatnonzero(begins)


def _descend(plane: Plane, side: int, node: np.ndarray, starts: np.ndarray, nodes: tuple[np.ndarray, ...]) -> np.ndarray:
    """Move every place from its node to the child it belongs to; leaves keep theirs.

    ``nodes`` holds feature, threshold and left child.  With ``side`` 1 the table is given column by column.
    """
    own, other = plane.sides[side], plane.sides[1 - side]
    at = node[starts]
    feature, threshold, left = (x[at] for x in nodes)
    low = side * SERIES_FEATURES
    decided = (feature >= low) & (feature < low + len(own))  # the whole run goes one way
    inner = (feature >= 0) & ~decided
    line = np.where(inner, feature - (1 - side) * SERIES_FEATURES, 0) * other.shape[1]
    right = own[np.where(decided, feature - low, 0), starts // other.shape[1]] > threshold
    limit = np.where(inner, threshold, np.where(decided & right, -2, MOST_BINS))
    lengths = np.diff(np.append(starts, len(node)))
    places = np.repeat(line.astype(np.int32), lengths).reshape(-1, other.shape[1])
    places += np.arange(other.shape[1], dtype=np.int32)
    goes = other.astype(np.int16).ravel().take(places.ravel()) > np.repeat(limit.astype(np.int16), lengths)
    child = np.repeat(np.where(feature >= 0, left, at).astype(np.int32), lengths)
    child += goes
    return child


def leaves_on(plane: Plane, nodes: list[np.ndarray]) -> np.ndarray:
    """The leaf of every place of the table in a tree of the given features, thresholds and left children."""
    node = np.zeros(plane.shape[0] * plane.shape[1], np.int32)
    while (nodes[0][node[starts := _runs(node, plane.shape[1])]] >= 0).any():
        node = _descend(plane, 0, node, starts, nodes)
    return node


def _by_bin(key: np.ndarray, rows: np.ndarray, total: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The distinct keys below ``size`` in order, with the sums of each."""
    if (key[1:] > key[:-1]).all():
        return key, rows.copy(), total.copy()
    if size <= 4 * len(key):
        held = np.bincount(key, rows, size)
        found = np.flatnonzero(held)
        return found, held[found], np.bincount(key, total, size)[found]
    order = np.argsort(key, kind="stable")
    key = key[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[begins], np.add.reduceat(rows[order], begins), np.add.reduceat(total[order], begins)


@dataclass
class Grown:
    """A deep tree, the rows of each node, where its levels begin, and the leaf of each place of the table."""

    tree: Tree
    rows: np.ndarray
    levels: list[int]
    leaf: np.ndarray

    def cut(self, depth: int, least: int) -> np.ndarray:
        """The values of all nodes if nodes split only above ``depth`` and with ``least`` rows; lower nodes take that of the node they end in."""
        value, ended = self.tree.value.copy(), self.rows < least
        for level, (low, high) in enumerate(itertools.pairwise(self.levels)):
            at = low + np.flatnonzero((ended[low:high] | (level >= depth)) & (self.tree.feature[low:high] >= 0))
            for child in (self.tree.left[at], self.tree.left[at] + 1):
                value[child], ended[child] = value[at], True
        return value


def _pairs(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each item with ``count`` entries from ``begin`` on: these entries, and where each item's pairs start."""
    ends = np.cumsum(count)
    entries = np.repeat(begin - ends + count, count)
    entries += np.arange(len(entries))
    return entries, ends - count


@dataclass
class Side:
    """The lines (or the columns) of all nodes of one level, node after node, with their sums of rows and prices in the node."""

    node: np.ndarray
    line: np.ndarray
    rows: np.ndarray
    total: np.ndarray

    def spans(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each node's entries begin, and their number."""
        count = np.bincount(self.node, minlength=size)
        return np.cumsum(count) - count, count


def _halved(plane: Plane, tables: list[np.ndarray], sides: list[Side], size: int, feature: np.ndarray, threshold: np.ndarray) -> list[Side]:
    """The sides of the children of all nodes that split; a node's children follow each other.

    A split parts the entries of one side and leaves their sums as they are.  On
    the other side only the smaller child is added up; the rest is the larger one's.
    """
    split = feature >= 0
    child = 2 * (np.cumsum(split) - 1)
    halves = []
    for cut, (parted, whole) in enumerate((sides, sides[::-1])):
        asked = split & ((feature >= SERIES_FEATURES) == bool(cut))
        begin, count = whole.spans(size)
        chosen = np.flatnonzero(asked[parted.node])
        node, line = parted.node[chosen], parted.line[chosen]
        goes = plane.sides[cut][feature[node] - cut * SERIES_FEATURES, line] > threshold[node]
        halves.append((cut, child[node] + goes, line, parted.rows[chosen], parted.total[chosen]))
        right = np.bincount(node, goes, size)
        small = right * 2 < np.bincount(node, minlength=size)  # whether the right child is the smaller one
        counted = np.flatnonzero(goes == small[node])
        strides = (plane.shape[1], 1) if cut == 0 else (1, plane.shape[1])
        lengths = count[node[counted]]
        entries, _ = _pairs(begin[node[counted]], lengths)
        places = np.repeat(line[counted] * strides[0], lengths)
        places += (whole.line * strides[1])[entries]
        held = np.flatnonzero(asked[whole.node])
        sums = [np.bincount(entries, table[places], len(whole.node))[held] for table in tables]
        node, line = whole.node[held], whole.line[held]
        halves.append((1 - cut, child[node] + small[node], line, *sums))
        halves.append((1 - cut, child[node] + ~small[node], line, whole.rows[held] - sums[0], whole.total[held] - sums[1]))
    found = []
    for side in (0, 1):
        parts = [np.concatenate(x) for x in zip(*(half[1:] for half in halves if half[0] == side), strict=True)]
        # The parts are mostly in order already, which a stable sort makes use of.
        order = np.argsort(parts[0] * plane.shape[side] + parts[1], kind="stable")
        found.append(Side(*(x[order] for x in parts)))
    return found


def grow_on(plane: Plane, n: np.ndarray, total: np.ndarray, depth: int, least: int) -> Grown:
    """Grow one tree level by level on tables of rows and prices; nodes of ``least`` rows or more split down to ``depth``."""
    tables = [np.ascontiguousarray(x).ravel() for x in (n, total)]
    sides = [Side(np.zeros(length, np.int64), np.arange(length), n.sum(1 - k), total.sum(1 - k)) for k, length in enumerate(plane.shape)]
    leaf = np.zeros(n.size, np.int32)
    levels, counts, nodes = [0], [], []
    width = [int(line.max(initial=0)) + 1 for side in plane.sides for line in side]
    size = 1
    for level in range(depth + 1):
        first = levels[-1]
        rows, summed = (np.bincount(sides[0].node, x, size) for x in (sides[0].rows, sides[0].total))
        value = summed / np.maximum(rows, 1e-300)
        before = summed**2 / np.maximum(rows, 1e-300)
        best, feature, threshold = np.zeros(size), np.full(size, -1), np.zeros(size, np.int64)
        for k in range(len(width) if level < depth else 0):
            side = int(k >= SERIES_FEATURES)
            if k in (0, SERIES_FEATURES):
                held = np.flatnonzero(sides[side].rows > 0)
                node, line = sides[side].node[held], sides[side].line[held]
                amounts = sides[side].rows[held], sides[side].total[held]
            if width[k] == 1:
                continue
            key, left, part = _by_bin(node * width[k] + plane.sides[side][k - side * SERIES_FEATURES][line], *amounts, size * width[k])
            owner = key // width[k]
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(begin, len(key)))
            for x in (left, part):
                ahead = np.cumsum(x)
                ahead -= np.repeat(ahead[begin] - x[begin], lengths)
                x[:] = ahead
            # A node's last bin leaves nothing on the right.
            rest = rows.take(owner)
            rest -= left
            part *= part
            part /= left
            other = summed.take(owner)
            other -= ahead
            other *= other
            other /= np.maximum(rest, 0.5)
            gain = np.where(rest > 0.5, part + other, -np.inf)
            most = np.maximum.reduceat(gain, begin)
            top = np.flatnonzero(gain == np.repeat(most, lengths))[::-1]
            place = np.zeros(size, np.int64)
            place[owner[top]] = key[top] % width[k]  # of equal gains the first
            asked = owner[begin]
            most -= before[asked]
            better = most > best[asked] + 1e-9 * np.abs(summed * value)[asked]
            chosen = asked[better]
            best[chosen], feature[chosen], threshold[chosen] = most[better], k, place[chosen]
        feature[rows < least] = -1
        split = feature >= 0
        left = np.where(split, first + size + 2 * (np.cumsum(split) - 1), 0)
        nodes.append((feature, threshold, left, value, np.where(split, best, 0.0)))
        counts.append(rows)
        levels.append(first + size)
        # The places of a node that has ended are all pairs of its lines and columns.
        ended = np.flatnonzero(~split[sides[0].node])
        node, (begin, count) = sides[0].node[ended], sides[1].spans(size)
        columns, _ = _pairs(begin[node], count[node])
        leaf[np.repeat(sides[0].line[ended] * plane.shape[1], count[node]) + sides[1].line[columns]] = np.repeat(first + node, count[node])
        if not split.any():
            break
        sides = _halved(plane, tables, sides, size, feature, threshold)
        size = 2 * int(split.sum())
    return Grown(Tree(*(np.concatenate(parts) for parts in zip(*nodes, strict=True))), np.concatenate(counts), levels, leaf)


def grow_deep(bins: np.ndarray, n: np.ndarray, total: np.ndarray, depth: int, least: int) -> Tree:
    """Grow one tree on cells; nodes of ``least`` rows or more split down to ``depth``."""
    plane = Plane(bins)
    return grow_on(plane, plane.table(n), plane.table(total), depth, least).tree


def _added_up(table: np.ndarray, sides: list[np.ndarray], axis: int) -> np.ndarray:
    """The sums over the given lines (``axis`` 0) for each given column, or the other way round."""
    if 5 * len(sides[0]) * len(sides[1]) < table.size:
        return table[np.ix_(*sides)].sum(axis)
    inside = np.zeros(table.shape[axis])
    inside[sides[axis]] = 1
    return (table @ inside if axis else inside @ table)[sides[1 - axis]]


class Boosting:
    """Boosted trees on cells; cells with ``n`` 0 are only predicted."""

    def __init__(self, bins: np.ndarray, n: np.ndarray, total: np.ndarray, depth: int, rate: float):
        widths = bins.max(1, initial=0).astype(np.int64) + 1
        self.first = np.cumsum(widths) - widths
        self.feature = np.repeat(np.arange(len(widths)), widths)
        self.last = np.zeros(widths.sum(), bool)
        self.last[self.first + widths - 1] = True
        self.plane, self.depth, self.rate = Plane(bins), depth, rate
        firsts = self.first[:SERIES_FEATURES], self.first[SERIES_FEATURES:]
        self.places = [side + first[:, None] for side, first in zip(self.plane.sides, firsts, strict=True)]
        self.n, self.total, self.cells = self.plane.table(n), self.plane.table(total), (n, total)
        self.rows = [self.n.sum(1), self.n.sum(0)]
        self.start = total.sum() / max(n.sum(), 1)
        self.predicted = np.full(self.plane.shape, self.start)

    @property
    def prediction(self) -> np.ndarray:
        """The prediction of each cell."""
        return self.predicted.ravel()[self.plane.place]

    @property
    def left_over(self) -> np.ndarray:
        """What the model leaves unexplained of each cell's sum of prices."""
        return self.cells[1] - self.cells[0] * self.prediction

    def _histogram(self, sides: list[np.ndarray], sums: list[np.ndarray]) -> np.ndarray:
        """Rows and unexplained prices by feature and bin, from their sums by line and by column."""
        places = [place[:, side] for place, side in zip(self.places, sides, strict=True)]
        amounts = [np.concatenate([np.tile(x[k], len(place)) for x, place in zip(sums, places, strict=True)]) for k in (0, 1)]
        places = np.concatenate([place.ravel() for place in places])
        return np.stack([np.bincount(places, x, len(self.last)) for x in amounts])

    def _best(self, histogram: np.ndarray) -> tuple[float, int]:
        """The gain and place of the best split of a node."""
        sums = np.cumsum(histogram, 1)
        rows, total = sums[:, self.first[1]] - histogram[:, self.first[1]]
        rows_left, left = sums - (sums[:, self.first] - histogram[:, self.first])[:, self.feature]
        right = rows - rows_left
        fits = (rows_left >= LEAF_ROWS) & (right >= LEAF_ROWS) & ~self.last
        if not fits.any():
            return 0.0, -1
        gain = np.where(fits, left**2 / np.maximum(rows_left, 1) + (total - left) ** 2 / np.maximum(right, 1), -np.inf)
        place = int(gain.argmax())
        return float(gain[place] - total**2 / rows), place

    def _add(self, leaves: list[tuple[np.ndarray, np.ndarray, float]]) -> None:
        """Add the value of each leaf to the predictions of its lines and columns."""
        member = np.zeros((self.plane.shape[0], len(leaves)), bool)
        for k, (lines, _, _) in enumerate(leaves):
            member[lines, k] = True
        # Lines in the same leaves get the same values.
        _, first, kind = np.unique(np.packbits(member, 1).view(f"V{-(-len(leaves) // 8)}").ravel(), return_index=True, return_inverse=True)
        values = np.zeros((len(first), self.plane.shape[1]))
        for k, (_, columns, value) in enumerate(leaves):
            values[np.ix_(member[first, k], columns)] = value
        self.predicted += values[kind]

    def grow(self) -> Tree:
        """Add one tree to the model."""
        everything = [np.arange(length) for length in self.plane.shape]
        left_over = self.total - self.n * self.predicted
        tables = self.n, left_over
        sums = [np.stack([rows, left_over.sum(1 - side)]) for side, rows in enumerate(self.rows)]
        nodes = [[-1, 0, 0, 0.0, 0.0]]
        histogram = self._histogram(everything, sums)
        gain, place = self._best(histogram)
        waiting = [(-gain, 0, 0, place, everything, sums, histogram)]
        leaves, ended = 1, []
        while waiting:
            gain, at, level, place, sides, sums, histogram = heapq.heappop(waiting)
            if -gain <= 1e-9 or leaves >= MOST_LEAVES or level >= self.depth:
                rows, unexplained = sums[0].sum(1)
                nodes[at][3] = value = self.rate * unexplained / max(rows, 1)
                ended.append((*sides, value))
                continue
            feature = int(self.feature[place])
            threshold = int(place - self.first[feature])
            cut = int(feature >= SERIES_FEATURES)
            goes = self.plane.sides[cut][feature - cut * SERIES_FEATURES, sides[cut]] > threshold
            halves = [[list(sides), list(sums)] for _ in range(2)]
            for half, chosen in zip(halves, (~goes, goes), strict=True):
                half[0][cut], half[1][cut] = sides[cut][chosen], sums[cut][:, chosen]
            # Only the smaller half is added up; the rest is the larger one's.
            small = int(2 * goes.sum() < len(goes))
            halves[small][1][1 - cut] = np.stack([_added_up(table, halves[small][0], cut) for table in tables])
            halves[1 - small][1][1 - cut] = sums[1 - cut] - halves[small][1][1 - cut]
            counted = self._histogram(*halves[small])
            histograms = [counted, histogram - counted] if small == 0 else [histogram - counted, counted]
            nodes[at] = [feature, threshold, len(nodes), 0.0, -gain]
            for half, summed in zip(halves, histograms, strict=True):
                best, where = self._best(summed)
                heapq.heappush(waiting, (-best, len(nodes), level + 1, where, *half, summed))
                nodes.append([-1, 0, 0, 0.0, 0.0])
            leaves += 1
        self._add(ended)
        columns = list(zip(*nodes, strict=True))
        return Tree(*(np.array(c) for c in columns))


def _bootstrap(n: np.ndarray, *seed: int) -> np.ndarray:
    """How often each cell is drawn when as many rows as the cells hold are drawn with replacement."""
    drawn = np.random.default_rng([SEED, *seed]).multinomial(int(n.sum()), n / max(n.sum(), 1)) if n.any() else n
    return drawn.astype(float)


def _in_tasks(spark: SparkSession, n: int, work: Callable[[int], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` for each number below ``n`` in a task of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column("id").to_pylist():
                yield from work(k)

    return spark.range(0, n, 1, n).mapInArrow(run, schema)


def _written(trees: DataFrame) -> DataFrame:
    path = f"{new_work_dir(trees.sparkSession, 'trees')}/model"
    trees.write.parquet(path)
    return trees.sparkSession.read.parquet(path)


def _row(k: int, tree: Tree, cells: Cells) -> dict:
    parts = {name: getattr(tree, name).tolist() for name in ("feature", "threshold", "left", "value", "gain")}
    return {"tree": k, "lows": cells.lows, "widths": cells.widths, **parts}


_ARROW = pa.schema(
    [("tree", pa.int32()), ("lows", pa.list_(pa.int64())), ("widths", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int32())) for name in ("feature", "threshold", "left")]
    + [(name, pa.list_(pa.float64())) for name in ("value", "gain")]
)


def fit_forest(
    rows: DataFrame, n_estimators: int = 100, max_depth: int = 10, min_samples_split: int = 2, cells: Cells | None = None
) -> DataFrame:
    """Fit a random forest on feature rows with a ``label``; every tree grows in a task of its own.

    ``cells`` are those of the rows, if they are known already.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(cells_of(rows) if cells is None else cells)

    def grow(k: int) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        n, total = cells.n.sum(0), cells.total.sum(0)
        drawn = _bootstrap(n, k)
        tree = grow_deep(cells.bins, drawn, drawn * total / n, max_depth, min_samples_split)
        tree.value = tree.value / n_estimators
        yield pa.RecordBatch.from_pylist([_row(k, tree, cells)], _ARROW)

    return _written(_in_tasks(spark, n_estimators, grow, TREES))


def fit_boosted(
    rows: DataFrame, n_estimators: int = 200, max_depth: int = 10, learning_rate: float = 0.1, cells: Cells | None = None
) -> DataFrame:
    """Fit boosted trees on feature rows with a ``label``; the first tree is the mean price.

    ``cells`` are those of the rows, if they are known already.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(cells_of(rows) if cells is None else cells)

    def grow(_: int) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        model = Boosting(cells.bins, cells.n.sum(0), cells.total.sum(0), max_depth, learning_rate)
        mean = Tree(np.array([-1]), np.zeros(1, int), np.zeros(1, int), np.array([model.start]), np.zeros(1))
        yield pa.RecordBatch.from_pylist([_row(0, mean, cells)], _ARROW)
        for k in range(n_estimators):
            yield pa.RecordBatch.from_pylist([_row(k + 1, model.grow(), cells)], _ARROW)

    return _written(_in_tasks(spark, 1, grow, TREES))


def predict(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` to feature rows; rows with equal features get equal predictions."""
    limits = model.select("lows", "widths").first()
    columns = binned(limits["lows"], limits["widths"])
    # Bins beyond the fitted ones are cut to the next one, which bounds the number of cells.
    columns = {name: F.greatest(F.lit(-1), F.least(F.lit(MOST_BINS), column)) for name, column in columns.items()}
    marked = rows.withColumns(columns)
    wanted = marked.select(*_BINNED).distinct().toArrow()
    bins = np.stack([wanted.column(name).to_numpy() for name in _BINNED]).astype(np.int16)
    shared = rows.sparkSession.sparkContext.broadcast(bins)
    # One number tells the cells apart; bins begin at -1.
    steps = list(itertools.accumulate((int(line.max(initial=0)) + 2 for line in bins[:-1]), lambda x, y: x * y, initial=1))
    cell = sum((F.col(name).cast("long") + 1) * F.lit(step).cast("long") for name, step in zip(_BINNED, steps, strict=True))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plane = None
        for batch in batches:
            for k in range(batch.num_rows):
                if plane is None:
                    plane = Plane(shared.value)
                    total = np.zeros(plane.shape[0] * plane.shape[1])
                *nodes, value = (batch.column(name)[k].values.to_numpy() for name in ("feature", "threshold", "left", "value"))
                total += value[leaves_on(plane, nodes)]
        if plane is not None:
            cells = sum((line.astype(np.int64) + 1) * step for line, step in zip(shared.value, steps, strict=True))
            yield from pa.table({"_cell": cells, "part": total[plane.place]}).to_batches(100_000)

    # Each part predicts all cells with some of the trees.
    parts = model.select("feature", "threshold", "left", "value").repartition(PREDICTING_PARTS).mapInArrow(add_up, "_cell long, part double")
    predicted = parts.groupBy("_cell").agg(F.sum("part").alias("prediction"))
    if bins.shape[1] <= MOST_SENT:
        predicted = F.broadcast(predicted)  # the rows, which may be many more, then stay where they are
    return marked.withColumn("_cell", cell).join(predicted, "_cell").drop("_cell", *_BINNED)


def forest_fold_errors(spark: SparkSession, cells: Cells, grid: dict[str, list], block: int = 25) -> DataFrame:
    """``(fold, n_estimators, max_depth, min_samples_split, sse)`` of every setting on every fold.

    Only the largest forest of the deepest trees is grown for each fold.  Every
    task grows a few of its trees and predicts the fold with all cuts of them.
    The predictions are then added up over the tasks, a piece of the fold at a time.
    """
    sizes = sorted(grid["n_estimators"])
    cuts = list(itertools.product(grid["max_depth"], grid["min_samples_split"]))
    blocks = [
        (k, range(start, min(start + block, high)))
        for k in range(len(cells.folds))
        for low, high in itertools.pairwise([0, *sizes])
        for start in range(low, high, block)
    ]
    shared = spark.sparkContext.broadcast(cells)

    def grow(task: int) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        k, trees = blocks[task]
        n, total = cells.n.sum(0) - cells.n[k], cells.total.sum(0) - cells.total[k]
        plane, mean, asked = Plane(cells.bins), total / np.maximum(n, 1), np.flatnonzero(cells.n[k])
        sums = np.zeros((len(cuts), len(asked)))
        for tree in trees:
            drawn = _bootstrap(n, cells.folds[k], tree)
            grown = grow_on(plane, plane.table(drawn), plane.table(drawn * mean), max(grid["max_depth"]), min(grid["min_samples_split"]))
            leaf = grown.leaf[plane.place[asked]]
            for line, cut in zip(sums, cuts, strict=True):
                line += grown.cut(*cut)[leaf]
        for piece, low in enumerate(range(0, len(asked), PIECE)):
            found = pa.array([sums[:, low : low + PIECE].ravel()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(pa.array([x]) for x in (k, piece, trees[0])), found], ["k", "piece", "first", "sums"])

    def score(parts: pa.Table) -> pa.Table:
        cells, parts = shared.value, parts.sort_by("first")
        k, piece = parts.column("k")[0].as_py(), parts.column("piece")[0].as_py()
        asked = np.flatnonzero(cells.n[k])[piece * PIECE : (piece + 1) * PIECE]
        n, total, found = cells.n[k][asked], cells.total[k][asked], []
        summed = np.zeros((len(cuts), len(asked)))
        for low, size in itertools.pairwise([0, *sizes]):
            for first, sums in zip(parts.column("first").to_pylist(), parts.column("sums"), strict=True):
                if low <= first < size:
                    summed += sums.values.to_numpy().reshape(summed.shape)
            mean = summed / size
            errors = (n * mean**2 - 2 * mean * total).sum(1) + (cells.squares[k] if piece == 0 else 0)
            found += [(cells.folds[k], size, *cut, error) for cut, error in zip(cuts, errors.tolist(), strict=True)]
        return pa.Table.from_pylist([dict(zip(["fold", *settings, "e"], row, strict=True)) for row in found])

    settings = ["n_estimators", "max_depth", "min_samples_split"]
    parts = _in_tasks(spark, len(blocks), grow, "k long, piece long, first long, sums array<double>")
    errors = parts.groupBy("k", "piece").applyInArrow(score, ", ".join(f"{c} long" for c in ("fold", *settings)) + ", e double")
    return errors.groupBy("fold", *settings).agg(F.sum("e").alias("sse"))


def boosted_fold_errors(spark: SparkSession, cells: Cells, grid: dict[str, list]) -> DataFrame:
    """``(fold, n_estimators, max_depth, learning_rate, sse)``; each task boosts one setting on one fold."""
    tasks = list(itertools.product(range(len(cells.folds)), grid["max_depth"], grid["learning_rate"]))
    shared = spark.sparkContext.broadcast(cells)

    def boost(task: int) -> Iterator[pa.RecordBatch]:
        cells = shared.value
        k, depth, rate = tasks[task]
        model = Boosting(cells.bins, cells.n.sum(0) - cells.n[k], cells.total.sum(0) - cells.total[k], depth, rate)
        found = []
        for rounds in range(1, max(grid["n_estimators"]) + 1):
            model.grow()
            if rounds in grid["n_estimators"]:
                mean = model.prediction
                error = cells.squares[k] + (cells.n[k] * mean**2 - 2 * mean * cells.total[k]).sum()
                setting = {"n_estimators": rounds, "max_depth": depth, "learning_rate": rate}
                found.append({"fold": cells.folds[k], **setting, "sse": float(error)})
        yield pa.RecordBatch.from_pylist(found)

    return _in_tasks(spark, len(tasks), boost, "fold long, n_estimators long, max_depth long, learning_rate double, sse double")

"""Many boosted-tree regressions grown side by side over the same rows.

Boosting adds one tree after another, and every level of a tree is a pass over
the rows.  Fits that differ in settings or training rows do not depend on each
other, so one pass serves the next level of all of them.  The rows stay in
binned blocks on the executors.  A pass brings back sums by node and bin, whose
number does not grow with the rows.

Rows that fit into a single block need no passes: nothing has to be added up
across tasks, so each task takes the same steps for its share of the fits where
the rows are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldflow.session import checkpoint_root

# Values of a number are told apart by at most this many ranges.
BINS = 64
# Rows that one task holds, about as many bytes as any other partition.
ROWS_PER_BLOCK = 2_000_000
# Trees after which the rows' state is written to the shared folder, which ends its lineage.
TREES_PER_CHECKPOINT = 50
# Cells up to which two features are summed as one.
PAIR_CELLS = 4_096
# What is left to explain is summed in whole steps, of which up to so many rows with up to so many
# steps each fit beside their number into one double: adding a row up once gives count and sum.
ROWS_AT_ONCE = 2 ** 14
# Rows looked at together; those of one node are summed at once while they are few enough.
ROWS_PER_PART = 2 ** 16
MOST_STEPS = 2 ** 24
ONE_ROW = 2.0 * ROWS_AT_ONCE * MOST_STEPS


@dataclass(frozen=True)
class Fit:
    """Settings of one regression; rows of fold ``without`` are kept out and measured.

    A ``logistic`` one learns labels 0 and 1 and adds up the log-odds of 1.
    """

    learning_rate: float
    depth: int
    subsample: float = 1.0
    without: int | None = None
    logistic: bool = False


@dataclass(frozen=True)
class Cells:
    """Where the bins of each feature lie in a node's sums.

    A split of a number parts low bins from high ones; that of a category parts one
    bin from all others, as a split of its dummy column would.  The last bin of a
    category has no dummy column.
    """

    first: np.ndarray  # by feature, and the end of the last
    is_category: np.ndarray


def _goes_right(columns: Sequence[np.ndarray], feature: list[int], cut: list, is_category: Sequence[bool],
                place: np.ndarray) -> np.ndarray:
    """Whether each row goes right from its node of one level."""
    right = np.zeros(len(place), bool)
    for node, (own, limit) in enumerate(zip(feature, cut)):
        if own >= 0:
            beyond = columns[own] == limit if is_category[own] else columns[own] > limit
            right |= beyond & (place == node)
    return right


def _places(columns: Sequence[np.ndarray], feature: list[int], cut: list, is_category: Sequence[bool],
            levels: int) -> np.ndarray:
    """The place among its level's nodes that each row reaches in one tree."""
    place = np.zeros(len(columns[0]), "uint8" if levels <= 8 else "uint32")
    for level in range(levels):
        here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        place = 2 * place + _goes_right(columns, feature[here], cut[here], is_category, place)
    return place


@dataclass
class Trees:
    """One tree per fit as complete trees of equal depth: node i leads to 2 i + 1 and 2 i + 2.

    A row goes right when its bin of ``feature`` is above ``cut``, or is ``cut`` for a
    category; a node that is not split has feature -1 and sends all rows left.
    """

    feature: np.ndarray  # fits x inner nodes
    cut: np.ndarray
    value: np.ndarray  # fits x leaves, learning rate included
    # While a tree grows, the nodes of its last level whose rows are summed: the smaller one of
    # two, since their parent's sums less its own are those of the other.
    summed: np.ndarray | None = None

    def put(self, fits: np.ndarray, part: Trees) -> None:
        """Take in the trees of some fits, which may be less deep."""
        self.feature[fits, :part.feature.shape[1]] = part.feature
        self.cut[fits, :part.cut.shape[1]] = part.cut
        self.value[fits] = np.repeat(part.value, self.value.shape[1] // part.value.shape[1], axis=1)


@dataclass
class Block:
    """Binned rows, sorted by fold, with the current predictions of some of the fits."""

    number: int
    fits: np.ndarray
    cells: Cells
    step: float
    bins: np.ndarray  # features x rows
    label: np.ndarray
    fold: np.ndarray
    guess: np.ndarray  # fits x rows

    @cached_property
    def parts(self) -> list[tuple[int, slice]]:
        """Runs of rows of one fold, short enough for a core's cache."""
        folds, starts = np.unique(self.fold, return_index=True)
        return [(fold, slice(first, min(first + ROWS_PER_PART, end)))
                for fold, start, end in zip(folds, starts, [*starts[1:], len(self.fold)])
                for first in range(start, end, ROWS_PER_PART)]

    @cached_property
    def pairs(self) -> list[tuple[int, np.ndarray]]:
        """Neighbouring features with few bins as one: the first one's place and the joint bins."""
        width, out, feature = np.diff(self.cells.first), [], 0
        while feature + 1 < len(width):
            if width[feature] * width[feature + 1] <= PAIR_CELLS:
                out.append((feature, self.bins[feature].astype("uint16") * width[feature + 1].astype("uint16")
                            + self.bins[feature + 1]))
                feature += 1
            feature += 1
        return out

    def descend(self, trees: Trees, level: int, place: np.ndarray) -> None:
        """Move every row from its node of a level to one of the next; ``place`` has a row per fit of the block."""
        here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        widest, flat = int(np.diff(self.cells.first).max()), self.bins.reshape(-1)
        for fit, own in zip(self.fits, place):
            feature, cut = trees.feature[fit, here], trees.cut[fit, here]
            if level > 2:
                values = np.arange(widest)
                goes_right = (np.where(self.cells.is_category[feature][:, None], values == cut[:, None],
                                       values > cut[:, None]) & (feature >= 0)[:, None]).reshape(-1)
                offset, first = np.maximum(feature, 0) * len(own), np.arange(2 ** level) * widest
            for _, part in self.parts:
                if level > 2:
                    node = own[part].astype("int64")
                    found = flat.take(offset.take(node) + np.arange(part.start, part.stop))
                    own[part] = 2 * own[part] + goes_right.take(first.take(node) + found)
                else:
                    own[part] = 2 * own[part] + _goes_right(self.bins[:, part], feature.tolist(), cut.tolist(),
                                                            self.cells.is_category, own[part])

    def places(self, trees: Trees, levels: int) -> np.ndarray:
        """The node of a level that each row is in, by fit."""
        place = np.zeros(self.guess.shape, "uint8" if levels <= 8 else "uint32")
        for level in range(levels):
            self.descend(trees, level, place)
        return place

    def add(self, trees: Trees, place: np.ndarray) -> Block:
        """The block after one more tree per fit, whose leaves are the rows' places."""
        return replace(self, guess=np.stack([own + trees.value[fit].take(leaf) for fit, own, leaf in
                                             zip(self.fits, self.guess, place)]))

    def errors(self, settings: list[Fit]) -> np.ndarray:
        """Number of rows that each fit left out and the sum of its squared errors on them."""
        out = np.zeros((2, len(settings)))
        for i, fit in enumerate(self.fits):
            left_out = self.fold == (-1 if settings[fit].without is None else settings[fit].without)
            out[:, fit] = left_out.sum(), ((self.label - self.guess[i])[left_out] ** 2).sum()
        return out


def _steps_left(label: np.ndarray, guess: np.ndarray, logistic: bool, step: float) -> np.ndarray:
    """What is left to explain, in whole steps; for log-odds, the gradient over its greatest slope."""
    rest = 4 * (label - 1 / (1 + np.exp(-guess))) if logistic else label - guess
    return np.clip(np.rint(rest / step), -MOST_STEPS, MOST_STEPS)


def _sums(block: Block, trees: Trees, level: int, settings: list[Fit], tree: int, seed: int, place: np.ndarray,
          pairs: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Count and sum of what is left to explain, by fit, parent of a summed node (or the root) and cell."""
    nodes, first = 2 ** max(level - 1, 0), block.cells.first.tolist()
    width = np.diff(first).tolist()
    out = np.zeros((2, len(block.fits), nodes, first[-1]))
    draw = (np.random.default_rng([seed, tree, block.number]).random(len(block.label), "float32")
            if any(settings[fit].subsample < 1 for fit in block.fits) else None)
    for fold, part in block.parts:
        for i, fit in enumerate(block.fits):
            own = settings[fit]
            if own.depth <= level or own.without == fold or not trees.summed[fit].any():
                continue
            used = trees.summed[fit].take(place[i, part])
            if own.subsample < 1:
                used &= draw[part] < own.subsample
            used = None if used.all() else np.flatnonzero(used)

            def pick(values: np.ndarray) -> np.ndarray:
                return values[part] if used is None else values[part].take(used)

            node = pick(place[i]).astype("int64") // 2
            weight = ONE_ROW + _steps_left(pick(block.label), pick(block.guess[i]), own.logistic, block.step)
            most = len(node) if np.bincount(node, minlength=1).max() <= ROWS_AT_ONCE else ROWS_AT_ONCE
            runs = [slice(start, start + most) for start in range(0, len(node), most or 1)]
            joint = pairs if nodes * PAIR_CELLS <= most else []
            alone = set(range(len(width))) - {own for feature, _ in joint for own in (feature, feature + 1)}
            found = np.empty((len(runs), nodes, first[-1]))

            def tally(bins: np.ndarray, cells: int) -> Iterator[np.ndarray]:
                slots = pick(bins) if nodes == 1 else node * cells + pick(bins)
                return (np.bincount(slots[run], weight[run], nodes * cells) for run in runs)

            for feature, bins in joint:
                one, other = width[feature:feature + 2]
                for sums, both in zip(found, tally(bins, one * other)):
                    both = both.reshape(nodes, one, other)
                    sums[:, first[feature]:first[feature + 1]] = both.sum(2)
                    sums[:, first[feature + 1]:first[feature + 2]] = both.sum(1)
            for feature in alone:
                for sums, both in zip(found, tally(block.bins[feature], width[feature])):
                    sums[:, first[feature]:first[feature + 1]] = both.reshape(nodes, -1)
            for sums in found:
                count = np.rint(sums / ONE_ROW)
                out[0, i] += count
                out[1, i] += sums - count * ONE_ROW
    out[1] *= block.step
    return out


def _best_splits(sums: np.ndarray, cells: Cells, least_rows: int) -> np.ndarray:
    """Fits x nodes x (gain, feature, cut, left and right mean, left and right count) of every node's best split."""
    whole = sums[..., :cells.first[1]].sum(-1, keepdims=True)
    right = sums.copy()
    for start, end, is_category in zip(cells.first, cells.first[1:], cells.is_category):
        if is_category:
            right[..., end - 1] = 0
        else:
            right[..., start:end] = whole - np.cumsum(sums[..., start:end], axis=-1)
    left = whole - right
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
        sides = np.stack([left[1] / left[0], right[1] / right[0], left[0], right[0]])
    gain = np.where((left[0] >= least_rows) & (right[0] >= least_rows), gain, 0.0)
    best = gain.argmax(-1)
    chosen = np.take_along_axis(sides, best[None, ..., None], -1)[..., 0]
    feature = np.searchsorted(cells.first, best, "right") - 1
    return np.stack([np.take_along_axis(gain, best[..., None], -1)[..., 0], feature,
                     best - cells.first[feature], *np.nan_to_num(chosen)], axis=-1)


def _bin_edges(rows: DataFrame, features: list[str], categories: dict[str, int]) -> list[np.ndarray]:
    """The greatest value of each bin but the last; for a category, the codes."""
    shares = [i / BINS for i in range(1, BINS)]
    numbers = [name for name in features if name not in categories]
    found = dict(zip(numbers, rows.approxQuantile(numbers, shares, 0.001)))
    return [np.arange(categories[name], dtype="float64") if name in categories else np.unique(found[name])
            for name in features]


def _blocks(rows: DataFrame, features: list[str], label: str, fold: str, edges: list[np.ndarray], cells: Cells,
            step: float, starts: np.ndarray, order: list[int], rows_per_block: int) -> tuple[RDD, int]:
    """One block per partition, and how many hold different rows.

    A single block is copied for each fit, in the given order, so that all cores
    have work; more are at least as many as there are cores.
    """
    context, size = rows.sparkSession.sparkContext, rows.count()
    count = 1 if size <= rows_per_block else max(context.defaultParallelism, -(-size // rows_per_block))
    groups = len(starts) if count == 1 else 1
    kind = np.min_scalar_type(int(np.diff(cells.first).max()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.stack([np.searchsorted(own, batch.column(name).to_numpy()) for own, name in
                             zip(edges, features)], axis=1).astype(kind)
            yield pa.RecordBatch.from_pydict({
                "bins": [bins.tobytes()], "label": [batch.column(label).to_numpy().tobytes()],
                "fold": [batch.column(fold).to_numpy().astype("int32").tobytes()]})

    def build(number: int, parts: Iterator) -> Iterator[tuple[int, Block]]:
        raw = [b"".join(bytes(part[i]) for part in found) for found in [list(parts)] for i in range(3)]
        bins, labels, folds = (np.frombuffer(one, sort) for one, sort in zip(raw, (kind, "float64", "int32")))
        by_fold = np.argsort(folds, kind="stable")
        bins = np.ascontiguousarray(bins.reshape(-1, len(features))[by_fold].T)
        for group in range(groups):
            fits = np.array(order[group:group + 1] if groups > 1 else range(len(starts)))
            yield number * groups + group, Block(number, fits, cells, step, bins, labels[by_fold], folds[by_fold],
                                                 np.repeat(starts[fits, None], len(labels), axis=1))

    packed = (rows.select(*features, label, fold).repartition(count)
              .mapInArrow(pack, "bins binary, label binary, fold binary").rdd)
    blocks = packed.mapPartitionsWithIndex(build)
    return (blocks.partitionBy(groups, int) if groups > 1 else blocks).values(), count


def _grow_tree(settings: list[Fit], cells: Cells, least_rows: int,
               sum_up: Callable[[Trees, int], np.ndarray]) -> Trees:
    """One tree per fit, level by level; ``sum_up`` looks at the rows."""
    deepest, count = max(fit.depth for fit in settings), len(settings)
    trees = Trees(np.full((count, 2 ** deepest - 1), -1), np.zeros((count, 2 ** deepest - 1), "int64"),
                  np.zeros((count, 1)), np.ones((count, 1), bool))
    depth = np.array([fit.depth for fit in settings])[:, None]
    rate = np.array([fit.learning_rate for fit in settings])[:, None, None]
    is_open = np.ones((count, 1), bool)
    sums = None
    for level in range(deepest):
        above, sums = sums, sum_up(trees, level)
        if level:
            left = np.where(trees.summed[:, ::2, None], sums, above - sums)
            sums = np.stack([left, above - left], axis=3).reshape(2, count, 2 ** level, -1)
        best = _best_splits(sums, cells, least_rows)
        is_open = is_open & (depth > level) & (best[..., 0] > 1e-9)
        here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        trees.feature[:, here] = np.where(is_open, best[..., 1], -1)
        trees.cut[:, here] = np.where(is_open, best[..., 2], 0)
        trees.value = np.where(is_open[..., None], best[..., 3:5] * rate, trees.value[..., None]).reshape(count, -1)
        left_is_smaller = best[..., 5] <= best[..., 6]
        trees.summed = (np.stack([left_is_smaller, ~left_is_smaller], axis=-1) & is_open[..., None]).reshape(count, -1)
        is_open = np.repeat(is_open, 2, axis=1)
    trees.summed = None
    return trees


def _grow_in_place(block: Block, settings: list[Fit], count: int, measure_at: list[int], least_rows: int,
                   seed: int) -> tuple[np.ndarray, list[Trees], dict[int, np.ndarray]]:
    """All trees of a block's own fits, from a block that holds all rows."""
    own = [settings[i] for i in block.fits]
    levels = max(fit.depth for fit in own)
    fits, block = block.fits, replace(block, fits=np.arange(len(own)))
    grown, errors, pairs = [], {}, block.pairs
    for number in range(count):
        place = np.zeros(block.guess.shape, "uint8" if levels <= 8 else "uint32")

        def sum_up(trees: Trees, level: int) -> np.ndarray:
            if level:
                block.descend(trees, level - 1, place)
            return _sums(block, trees, level, own, number, seed, place, pairs)

        grown.append(_grow_tree(own, block.cells, least_rows, sum_up))
        block.descend(grown[-1], levels - 1, place)
        block = block.add(grown[-1], place)
        if number + 1 in measure_at:
            errors[number + 1] = block.errors(own)
    return fits, grown, errors


def _grow_by_passes(state: RDD, cells: Cells, settings: list[Fit], count: int, measure_at: list[int],
                    least_rows: int, seed: int) -> tuple[list[Trees], dict[int, np.ndarray]]:
    """All trees of all fits over many blocks, one pass per level."""
    levels = max(fit.depth for fit in settings)
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    state.checkpoint()
    grown, errors, old = [], {}, None
    for number in range(count):
        def sum_up(trees: Trees, level: int) -> np.ndarray:
            growing = [i for i, fit in enumerate(settings) if fit.depth > level and trees.summed[i].any()]
            out = np.zeros((2, len(settings), 2 ** max(level - 1, 0), cells.first[-1]))
            for fit, own in state.flatMap(lambda block: zip(growing, np.moveaxis(_sums(
                    block, trees, level, settings, number, seed, block.places(trees, level), []), 1, 0)[growing])
                    ).reduceByKey(np.add, max(1, min(len(growing), state.getNumPartitions()))).collect():
                out[:, fit] = own
            return out

        grown.append(_grow_tree(settings, cells, least_rows, sum_up))
        if old is not None:
            old.unpersist()
        old, trees = state, grown[-1]
        state = state.map(lambda block, trees=trees: block.add(trees, block.places(trees, levels))).persist(
            StorageLevel.MEMORY_AND_DISK)
        if (number + 1) % TREES_PER_CHECKPOINT == 0:
            state.checkpoint()
        if number + 1 in measure_at:
            errors[number + 1] = state.map(lambda block: block.errors(settings)).treeReduce(np.add)
    for one in (old, state):
        one.unpersist()
    return grown, errors


def grow_together(rows: DataFrame, features: list[str], label: str, fold: str, settings: list[Fit],
                  count: int, measure_at: list[int], least_rows: int = 1, seed: int = 42,
                  rows_per_block: int = ROWS_PER_BLOCK, categories: dict[str, int] | None = None
                  ) -> tuple[list[np.ndarray], list[Trees], np.ndarray, dict[int, np.ndarray]]:
    """``count`` trees for every fit: the features' bin edges, the trees, the values they start from,
    and the mean squared error on the rows each fit left out, after each number of trees in
    ``measure_at``.

    ``features`` and ``label`` are columns of doubles without nulls, ``fold`` whole numbers from 0 on.
    ``categories`` gives, for features that are codes from 0 on, the number of codes; the last
    stands for none of the others.
    """
    categories = categories or {}
    edges = _bin_edges(rows, features, categories)
    is_category = np.array([name in categories for name in features])
    cells = Cells(np.cumsum([0, *(len(own) + (not one) for own, one in zip(edges, is_category))]), is_category)
    folds = {r[0]: r[1:] for r in rows.groupBy(fold).agg(
        F.count(label), F.sum(label), F.min(label), F.max(label)).collect()}
    starts = np.array([sum(s for f, (_, s, *_) in folds.items() if f != fit.without)
                       / max(1, sum(n for f, (n, *_) in folds.items() if f != fit.without)) for fit in settings])
    odds = np.clip(starts, 1e-6, 1 - 1e-6)
    starts = np.where([fit.logistic for fit in settings], np.log(odds / (1 - odds)), starts)
    spread = max((r[3] for r in folds.values()), default=0.0) - min((r[2] for r in folds.values()), default=0.0)
    # A power of two, so that sums are exact and do not depend on how rows are dealt out.
    step = 2.0 ** np.ceil(np.log2(4 * (spread or 1.0) / MOST_STEPS))
    checkpoint_root(rows.sparkSession)
    # Deep trees take longest, so they are begun first.
    order = sorted(range(len(settings)), key=lambda fit: -settings[fit].depth)
    state, blocks = _blocks(rows, features, label, fold, edges, cells, step, starts, order, rows_per_block)
    if blocks > 1:
        grown, errors = _grow_by_passes(state, cells, settings, count, measure_at, least_rows, seed)
    else:
        nodes = 2 ** max(fit.depth for fit in settings)
        grown = [Trees(np.full((len(settings), nodes - 1), -1), np.zeros((len(settings), nodes - 1), "int64"),
                       np.zeros((len(settings), nodes))) for _ in range(count)]
        errors = {trees: np.zeros((2, len(settings))) for trees in measure_at}
        for fits, own, measured in state.map(lambda block: _grow_in_place(
                block, settings, count, measure_at, least_rows, seed)).collect():
            for whole, part in zip(grown, own):
                whole.put(fits, part)
            for trees, found in measured.items():
                errors[trees][:, fits] = found
    with np.errstate(invalid="ignore"):
        return edges, grown, starts, {trees: total / number for trees, (number, total) in errors.items()}


class BoostedTrees(Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A grown regression as a pipeline stage over columns of doubles; saved and loaded like any other."""

    start = Param(Params._dummy(), "start", "value before the first tree", TypeConverters.toFloat)
    features = Param(Params._dummy(), "features", "per tree and inner node, the place of its input column; "
                                                  "-1 where all rows go left")
    edges = Param(Params._dummy(), "edges", "per tree and inner node, the greatest value that goes left, or "
                                            "the one code of a category that goes right")
    values = Param(Params._dummy(), "values", "per tree and leaf, what it adds")
    categories = Param(Params._dummy(), "categories", "input columns that are codes", TypeConverters.toListString)
    logistic = Param(Params._dummy(), "logistic", "whether the sum is the log-odds of the chance to give",
                     TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, start=None, features=None, edges=None, values=None,
                 categories=None, logistic=None):
        super().__init__()
        self._setDefault(categories=[], logistic=False)
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, fit: int, count: int, edges: list[np.ndarray], grown: list[Trees], starts: np.ndarray,
           inputs: list[str], output: str, **other) -> BoostedTrees:
        """The first ``count`` trees of one fit of ``grow_together``."""
        own = grown[:count]
        return cls(inputCols=inputs, outputCol=output, start=float(starts[fit]),
                   features=[tree.feature[fit].tolist() for tree in own],
                   edges=[[float(edges[feature][cut]) if feature >= 0 else 0.0
                           for feature, cut in zip(tree.feature[fit].tolist(), tree.cut[fit].tolist())]
                          for tree in own],
                   values=[tree.value[fit].tolist() for tree in own], **other)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, edges, values = self.getOrDefault("features"), self.getOrDefault("edges"), [
            np.array(own) for own in self.getOrDefault("values")]
        start, logistic = self.getOrDefault("start"), self.getOrDefault("logistic")
        is_category = [name in self.getOrDefault("categories") for name in self.getInputCols()]

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            x = [column.to_numpy(zero_copy_only=False) for column in columns]
            total = np.full(len(x[0]), start)
            for feature, edge, value in zip(features, edges, values):
                total += value[_places(x, feature, edge, is_category, len(value).bit_length() - 1)]
            return pa.array(1 / (1 + np.exp(-total)) if logistic else total)

        return dataset.withColumn(self.getOutputCol(), predict(*self.getInputCols()))

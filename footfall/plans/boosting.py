"""Gradient boosting under squared error, from sums that Spark tasks take over packed rows.

The model starts from the mean label. Each round draws a share of the rows and
a share of the inputs once, fits one tree to what is left to explain and adds
its prediction times the learning rate. The result is an ordinary MLlib model
of all trees, with its own ``transform``, ``save`` and importances.

Every input is cut into at most ``BINS`` ranges once, before the first round.
Rows are then packed into blocks of small numbers that stay in the executors'
memory, or on their disks. One level of a tree takes one pass over the blocks:
each task sums its rows by node and range, and only these sums, whose size does
not depend on the number of rows, reach the driver, which chooses the splits.
Of two nodes with one parent only the smaller is summed; the other has the rest
of the parent's sums.
The blocks are an RDD, since planning a query for each of several hundred short
passes would take longer than the passes.

MLlib's own estimators are not used: its boosting takes the first tree at full
weight, fits the later ones to twice the residual and draws inputs anew at
every node, and a single tree of it reads all rows several times before its
first split.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

FEW_ROWS = 30  # so few rows are all used in every round: a draw might be empty
KEEP_EVERY = 5  # rounds after which the rows are packed anew with their predictions
# Residuals are rounded to this fraction. Sums of them are then exact in any order,
# so that two equally good splits do not change places with the partitions.
FINENESS = 4096
BINS = 256  # ranges of an input
DIGITS = 14  # binary digits that tell two values of an input apart when its ranges are chosen
CELLS = 4096  # inputs of few ranges are counted together, up to so many combinations
BLOCK_ROWS = 65_536
TASK_ROWS = 2_000_000
DRAWS = 2**31 - 1  # a prime, so that multiplying by a round's number deals the rows anew

PACKED = "codes binary, label binary, known binary, place binary"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Arrays of equal length as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (input, value, n): the values in each batch, rounded to ``DIGITS`` binary digits."""
    for batch in batches:
        if not batch.num_rows:
            continue
        fraction, power = np.frexp(_matrix(batch.column("x")))
        inputs, values, counts = [], [], []
        for i, column in enumerate(np.ldexp(np.rint(fraction * 2**DIGITS), power - DIGITS).T):
            found, n = np.unique(column, return_counts=True)
            inputs.append(np.full(len(found), i, np.int32))
            values.append(found)
            counts.append(n)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (inputs, values, counts)], ["input", "value", "n"])


def _cuts(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where an input is cut: between any two values if they are few, else so that each range has about as many rows."""
    order = np.argsort(values)
    values, before = values[order], np.cumsum(counts[order])
    last = np.arange(len(values) - 1)
    if len(values) > BINS:
        last = np.unique(np.searchsorted(before, before[-1] * np.arange(1, BINS) / BINS))
        last = last[last < len(values) - 1]
    return (values[last] + values[last + 1]) / 2


@dataclass(frozen=True)
class Ranges:
    """The ranges of all inputs, and which inputs are counted together."""

    cuts: list[np.ndarray]
    groups: list[list[int]] = field(default_factory=list)

    @classmethod
    def of(cls, rows: DataFrame) -> Ranges:
        """Ranges for the arrays in the column ``x``."""
        found = rows.select("x").mapInArrow(_value_counts, "input int, value double, n long").groupBy("input", "value").agg(F.sum("n").alias("n"))
        inputs, values, counts = (column.to_numpy() for column in found.toArrow().columns)
        ranges = cls([_cuts(values[inputs == i], counts[inputs == i]) for i in range(inputs.max() + 1)])
        for i in sorted(range(len(ranges.cuts)), key=ranges.size):
            if not ranges.groups or ranges.cells(ranges.groups[-1]) * ranges.size(i) > CELLS:
                ranges.groups.append([])
            ranges.groups[-1].append(i)
        return ranges

    def size(self, i: int) -> int:
        return len(self.cuts[i]) + 1

    def shape(self, group: list[int]) -> tuple[int, ...]:
        return tuple(map(self.size, group))

    def cells(self, group: list[int]) -> int:
        return int(np.prod(self.shape(group)))

    def codes(self, x: np.ndarray) -> np.ndarray:
        """One row of numbers per group: which combination of ranges each row of ``x`` is in."""
        return np.stack([np.ravel_multi_index([np.searchsorted(self.cuts[i], x[:, i]) for i in group], self.shape(group))
                         for group in self.groups]).astype(np.uint16)

    def above(self, i: int, cut: int) -> tuple[int, np.ndarray]:
        """The group of an input, and for each of its combinations whether the input lies above a cut."""
        at = next(g for g, group in enumerate(self.groups) if i in group)
        group = self.groups[at]
        return at, np.unravel_index(np.arange(self.cells(group)), self.shape(group))[group.index(i)] > cut

    def by_input(self, sums: list[np.ndarray]) -> list[np.ndarray]:
        """Sums (node, range) of each input from the sums (node, combination) of the groups."""
        out = [np.zeros(0)] * len(self.cuts)
        for group, cells in zip(self.groups, sums):
            every = cells.reshape(-1, *self.shape(group))
            for axis, i in enumerate(group, start=1):
                out[i] = every.sum(axis=tuple(a for a in range(1, every.ndim) if a != axis))
        return out


@dataclass
class Tree:
    """A regression tree by levels. A node without a split passes its rows on to its left child."""

    levels: list[list[tuple | None]] = field(default_factory=list)  # per node: input, cut, rows, share of the squares explained
    tests: list[list[tuple | None]] = field(default_factory=list)  # the same splits for coded rows
    means: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1)])  # of each level's nodes, and of the leaves
    counts: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1)])

    def nodes(self, codes: np.ndarray) -> np.ndarray:
        """The node of the lowest level that each coded row comes to."""
        node = np.zeros(codes.shape[1], np.uint8)
        for tests in self.tests:
            right = np.zeros(len(node), bool)
            for number, test in enumerate(tests):
                if test:
                    right |= test[1].take(codes[test[0]], mode="clip") & (node == number)
            node = 2 * node + right
        return node

    def counted(self) -> np.ndarray:
        """For each node of the lowest level, its parent's number if it is the smaller child, else -1. The root counts as one."""
        if len(self.means) == 1:
            return np.zeros(1, np.int64)
        smaller = self.counts[-1].reshape(-1, 2).argmin(axis=1)
        parents = np.arange(len(smaller))
        out = np.full(2 * len(smaller), -1)
        out[2 * parents + smaller] = parents
        return out

    def completed(self, few: list[np.ndarray], before: list[np.ndarray]) -> list[np.ndarray]:
        """Sums (node, range) of the lowest level from those of the counted nodes and of the level before."""
        if len(self.means) == 1:
            return few
        mine = np.flatnonzero(self.counted() >= 0)
        out = []
        for some, every in zip(few, before):
            both = np.empty((2 * len(some), some.shape[1]), some.dtype)
            both[mine], both[mine ^ 1] = some, every - some
            out.append(both)
        return out

    def grow(self, ranges: Ranges, inputs: list[int], sums: list[np.ndarray], counts: list[np.ndarray], least: int = 1) -> None:
        """Split each node of the lowest level where it explains most and leaves ``least`` rows on both sides."""
        total, n = sums[0].sum(axis=1), counts[0].sum(axis=1)
        nodes, alone = np.arange(len(n)), total**2 / np.maximum(n, 1)
        self.means[-1], self.counts[-1] = total / np.maximum(n, 1), n
        splits, means, sizes = [None] * len(n), np.zeros(2 * len(n)), np.zeros(2 * len(n))
        means[::2], sizes[::2] = self.means[-1], n
        best = np.zeros(len(n))
        for i in inputs:
            left, left_n = np.cumsum(sums[i], axis=1)[:, :-1], np.cumsum(counts[i], axis=1)[:, :-1]
            right, right_n = total[:, None] - left, n[:, None] - left_n
            fine = (left_n >= least) & (right_n >= least)
            if not fine.any():
                continue
            explained = left**2 / np.maximum(left_n, 1) + right**2 / np.maximum(right_n, 1)
            gains = np.where(fine, explained - alone[:, None], -np.inf)
            at = gains.argmax(axis=1)
            gain = gains[nodes, at]
            for node in np.flatnonzero(gain > np.maximum(best, 1e-12 * explained[nodes, at])):
                k, both = at[node], slice(2 * node, 2 * node + 2)
                best[node], splits[node] = gain[node], (i, int(k), n[node], float(gain[node] / n[node]))
                sizes[both] = left_n[node, k], right_n[node, k]
                means[both] = np.array([left[node, k], right[node, k]]) / sizes[both]
        self.levels.append(splits)
        self.tests.append([split and ranges.above(*split[:2]) for split in splits])
        self.means.append(means)
        self.counts.append(sizes)


def mllib_trees(trees: list[Tree], cuts: list[np.ndarray]) -> JavaObject:
    """The trees as a Java array of MLlib's. Their nodes do not tell their impurity."""
    gateway = SparkContext.getOrCreate()._gateway
    ml, unknown = gateway.jvm.org.apache.spark.ml, float("nan")

    def statistics(n: float, value: float):
        numbers = gateway.new_array(gateway.jvm.double, 3)
        numbers[0], numbers[1], numbers[2] = float(n), float(n * value), unknown
        return gateway.jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(numbers, int(n))

    def node(tree: Tree, level: int, number: int):
        value, n = float(tree.means[level][number]), tree.counts[level][number]
        split = tree.levels[level][number] if level < len(tree.levels) else None
        if not split:
            return ml.tree.LeafNode(value, unknown, statistics(n, value))
        test = ml.tree.ContinuousSplit(split[0], float(cuts[split[0]][split[1]]))
        left, right = (node(tree, level + 1, 2 * number + side) for side in (0, 1))
        return ml.tree.InternalNode(value, unknown, split[3], left, right, test, statistics(n, value))

    out = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        out[i] = ml.regression.DecisionTreeRegressionModel(f"tree_{uuid.uuid4().hex[:12]}", node(tree, 0, 0), len(cuts))
    return out


def _mllib_model(mean: float, rows: int, trees: list[Tree], rate: float, cuts: list[np.ndarray]) -> GBTRegressionModel:
    """The MLlib model that predicts the mean and the trees' sum times the rate."""
    gateway = SparkContext.getOrCreate()._gateway
    java_trees = mllib_trees([Tree(means=[np.array([mean])], counts=[np.array([rows])]), *trees], cuts)
    java_weights = gateway.new_array(gateway.jvm.double, len(java_trees))
    for i in range(len(java_trees)):
        java_weights[i] = rate if i else 1.0
    model = gateway.jvm.org.apache.spark.ml.regression.GBTRegressionModel
    return GBTRegressionModel(model(f"boosted_{uuid.uuid4().hex[:12]}", java_trees, java_weights))


def _packed(codes: np.ndarray, label: np.ndarray, known: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    parts = [np.ascontiguousarray(part).tobytes() for part in (codes, label, known, place)]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.binary()) for part in parts], ["codes", "label", "known", "place"])


def _unpacked(block: Row) -> tuple[np.ndarray, ...]:
    """Codes, labels, predictions so far and places of a block."""
    codes, label, known, place = (np.frombuffer(part, kind) for part, kind in zip(block, (np.uint16, np.float64, np.float64, np.int64)))
    return codes.reshape(-1, len(label)), label, known, place


def place(key: tuple[str, ...], seed: int) -> Column:
    """A number below ``DRAWS`` that a row's key and the seed decide."""
    return F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(DRAWS))


def pack_rows(rows: DataFrame, ranges: Ranges, count: int, known: float) -> RDD:
    """The rows (x, label, place) in blocks, each with the same prediction so far."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append((ranges.codes(_matrix(batch.column("x"))), batch.column("label").to_numpy(), batch.column("place").to_numpy()))
                size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield block(waiting, size)
                waiting, size = [], 0
        if waiting:
            yield block(waiting, size)

    def block(parts: list[tuple], size: int) -> pa.RecordBatch:
        codes, label, place = (np.concatenate(part, axis=-1) for part in zip(*parts))
        return _packed(codes, label, np.full(size, known), place)

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, count // TASK_ROWS + 1)
    return rows.coalesce(tasks).mapInArrow(pack, PACKED).rdd.map(_unpacked)


class Sums:
    """Sums of values and weights by node and range of each input, for rows in blocks."""

    def __init__(self, ranges: Ranges, nodes: int):
        self.ranges, self.nodes = ranges, nodes
        self.cells = [ranges.cells(group) for group in ranges.groups]
        self.sums, self.counts = ([np.zeros(nodes * n) for n in self.cells] for _ in range(2))

    def add(self, codes: np.ndarray, node: np.ndarray, values: np.ndarray, weights: np.ndarray | None = None) -> None:
        for code, n, total, count in zip(codes, self.cells, self.sums, self.counts):
            cell = node * n + code
            total += np.bincount(cell, values, len(total))
            count += np.bincount(cell, weights, len(count))

    def flat(self) -> np.ndarray:
        """Both in one array, which tasks can add up."""
        return np.stack([np.concatenate([x.ravel() for x in self.ranges.by_input([x.reshape(self.nodes, -1) for x in each])])
                         for each in (self.sums, self.counts)])

    @staticmethod
    def by_input(ranges: Ranges, nodes: int, flat: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Sums and counts (node, range) of each input."""
        ends = np.cumsum([nodes * ranges.size(i) for i in range(len(ranges.cuts))])[:-1]
        return tuple([part.reshape(nodes, -1) for part in np.split(each, ends)] for each in flat)


@dataclass(frozen=True)
class Boosting:
    """Settings of a boosted model. ``fit`` reads the columns ``features``, ``label`` and the key."""

    key: tuple[str, ...]
    rounds: int = 100
    depth: int = 3
    rate: float = 0.05
    row_share: float = 0.8
    input_share: float = 0.8
    seed: int = 42

    def _drawn(self, place, turn: int):
        """Whether rows at these places (a column or an array) take part in a round."""
        return place * random.Random(f"rows {self.seed} {turn}").randrange(1, DRAWS) % DRAWS < int(self.row_share * DRAWS)

    def drawn_rows(self, turn: int) -> Column:
        """Whether a row takes part in a round; its key alone decides."""
        return self._drawn(place(self.key, self.seed), turn)

    def drawn_inputs(self, turn: int, inputs: int) -> list[int]:
        """The numbers of the inputs that a round's tree may use."""
        return sorted(random.Random(f"{self.seed} {turn}").sample(range(inputs), max(1, int(self.input_share * inputs))))

    def _explained(self, codes: np.ndarray, known: np.ndarray, trees: list[Tree]) -> np.ndarray:
        for tree in trees:
            known = known + self.rate * tree.means[-1].take(tree.nodes(codes))
        return known

    def _repack(self, blocks: RDD, trees: list[Tree]) -> RDD:
        """The same blocks with what the trees add to the predictions."""
        def repack(block: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
            codes, label, known, place = block
            return codes, label, self._explained(codes, known, trees), place

        return blocks.map(repack)

    def _sums(self, blocks: RDD, ranges: Ranges, trees: list[Tree], tree: Tree, turn: int | None) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """What is left to explain in the drawn rows, and their number, by counted node and range of each input."""
        counted = tree.counted()
        nodes = int(counted.max()) + 1

        def add(part: Iterator[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
            sums = Sums(ranges, nodes)
            for codes, label, known, place in part:
                node = counted.take(tree.nodes(codes))
                taken = np.flatnonzero(node >= 0 if turn is None else (node >= 0) & self._drawn(place, turn))
                codes = codes.take(taken, axis=1)
                left = np.rint((label[taken] - self._explained(codes, known[taken], trees)) * FINENESS) / FINENESS
                sums.add(codes, node[taken], left)
            yield sums.flat()

        return Sums.by_input(ranges, nodes, sum(blocks.mapPartitions(add).collect()))

    def fit(self, rows: DataFrame) -> GBTRegressionModel:
        """The model of the mean and one tree a round."""
        rows = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"), place(self.key, self.seed).alias("place"))
        size, mean = rows.agg(F.count("*"), F.avg("label")).first()
        ranges = Ranges.of(rows)
        blocks = pack_rows(rows, ranges, size, mean).persist(StorageLevel.MEMORY_AND_DISK)
        trees, kept = [], 0
        for turn in range(self.rounds):
            tree, inputs, sums = Tree(), self.drawn_inputs(turn, len(ranges.cuts)), ([], [])
            for _ in range(self.depth):
                few = self._sums(blocks, ranges, trees[kept:], tree, None if size < FEW_ROWS else turn)
                sums = [tree.completed(*both) for both in zip(few, sums)]
                tree.grow(ranges, inputs, *sums)
            trees.append(tree)
            if len(trees) % KEEP_EVERY == 0 and len(trees) < self.rounds:
                before, blocks = blocks, self._repack(blocks, trees[kept:]).persist(StorageLevel.MEMORY_AND_DISK)
                blocks.count()
                before.unpersist()
                kept = len(trees)
        blocks.unpersist()
        return _mllib_model(mean, size, trees, self.rate, ranges.cuts)

"""Gradient boosting of regression trees over rows kept as small bin numbers.

A feature has at most 32 bins, so the bins of several features fit into one small number. For each level
of a tree, every task sums its own rows by node and packed number, and from that by feature and bin; the sums,
whose size doesn't depend on the number of rows, are added up, and the best splits go out with the next level. Targets are summed as whole
multiples of a small unit. Such sums are exact, so the trees don't depend on how rows are spread.

The result is Spark ML's own model of boosted trees.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import storage_root

BINS = 32
#: Rows from which the borders between bins are taken.
BORDER_ROWS = 10_000
#: A column with a hash of the whole row. It chooses these rows, so they don't depend on how rows are spread.
ROW_HASH = "row_hash"
#: Targets are summed in multiples of this.
UNIT = 2.0 ** -20
#: Rounds after which residuals are written to the checkpoint folder, which keeps the lineage short.
CHECKPOINT = 50
#: Bits of a packed number.
PACKED_BITS = 12
#: Rows handled at once.
BLOCK_ROWS = 65_536


@dataclass
class Packing:
    """Which packed number holds a feature's bin, and where. Rows are summed once for each packed number."""

    number: np.ndarray
    shift: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, borders: list[np.ndarray]) -> Packing:
        bits = np.array([len(b).bit_length() for b in borders])
        number, shift, last, used = np.zeros_like(bits), np.zeros_like(bits), 0, 0
        for f in np.argsort(bits, kind="stable"):
            if used + bits[f] > PACKED_BITS:
                last, used = last + 1, 0
            number[f], shift[f] = last, used
            used += bits[f]
        return cls(number, shift, bits)

    def pack(self, bins: list[np.ndarray]) -> np.ndarray:
        packed = np.zeros((self.number.max() + 1, len(bins[0])), np.uint16)
        for f, values in enumerate(bins):
            packed[self.number[f]] |= (values << self.shift[f]).astype(np.uint16)
        return packed

    def by_feature(self, sums: np.ndarray, nodes: int) -> np.ndarray:
        """Sums by packed number, node and value -> by feature, node and bin."""
        found = np.zeros((len(self.bits), nodes, BINS))
        for f, (number, shift, bits) in enumerate(zip(self.number, self.shift, self.bits)):
            split = sums[number].reshape(nodes, -1, 1 << bits, 1 << shift)
            found[f, :, :1 << bits] = split.sum(axis=(1, 3))
        return found.reshape(len(self.bits), -1)


@dataclass
class Tree:
    """A complete binary tree, level by level. A node that isn't split sends all rows left."""

    packing: Packing
    features: list[np.ndarray]
    bins: list[np.ndarray]
    values: np.ndarray | None = None
    weight: float = 1.0

    @cached_property
    def turns(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level: the packed number that a node looks at, and by node and value whether a row goes right."""
        value, how = np.arange(1 << PACKED_BITS), self.packing
        return [(how.number[f], (value >> how.shift[f][:, None] & (1 << how.bits[f][:, None]) - 1) > border[:, None])
                for f, border in zip(self.features, self.bins)]

    def nodes(self, packed: np.ndarray) -> np.ndarray:
        """The node of each row below the last level."""
        n = packed.shape[1]
        node, row, flat = np.zeros(n, np.int64), np.arange(n), packed.reshape(-1)
        for number, right in self.turns:
            value = flat.take((number * n).take(node) + row)
            node = 2 * node + right.reshape(-1).take((node << PACKED_BITS) + value)
        return node


@dataclass
class Block:
    """Some rows: their packed bin numbers, and what the trees so far leave unexplained."""

    number: int
    packed: np.ndarray
    residual: np.ndarray

    def after(self, tree: Tree) -> Block:
        return Block(self.number, self.packed, self.residual - tree.weight * tree.values[tree.nodes(self.packed)])


def borders_of(values: np.ndarray) -> np.ndarray:
    """Borders between bins of about equal counts, each midway between neighbouring values."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) < BINS:
        return middles
    seen, stride, found = np.cumsum(counts), len(values) / BINS, []
    for i, middle in enumerate(middles):
        target = stride * (len(found) + 1)
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            found.append(middle)
    return np.array(found)


def binned_blocks(rows: DataFrame, borders: list[np.ndarray], packing: Packing):
    """The rows (``x`` and ``y``) as an RDD of blocks, in no more partitions than there are cores."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, parts = 0, []

        def block() -> pa.RecordBatch:
            packed, y = (np.concatenate(part, axis=-1) for part in zip(*parts))
            number = (TaskContext.get().partitionId() << 32) + made
            return pa.RecordBatch.from_pydict({"number": [number], "packed": [packed.tobytes()], "y": [y.tobytes()]})

        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(borders))
            parts.append((packing.pack([np.searchsorted(b, x[:, f]) for f, b in enumerate(borders)]), batch.column("y").to_numpy()))
            if sum(len(y) for _, y in parts) >= BLOCK_ROWS:
                yield block()
                made, parts = made + 1, []
        if parts:
            yield block()

    def unpack(row) -> Block:
        y = np.frombuffer(row.y, np.float64)
        return Block(row.number, np.frombuffer(row.packed, np.uint16).reshape(-1, len(y)), y)

    packed = rows.mapInArrow(pack, "number bigint, packed binary, y binary").rdd
    return packed.coalesce(rows.sparkSession.sparkContext.defaultParallelism).map(unpack)


def level_sums(blocks: Iterator[Block], tree: Tree, scale: float, fraction: float, seed: tuple[int, int]) -> Iterator[np.ndarray]:
    """Number of rows and sum of targets by node, feature and bin."""
    nodes, sums = 2 ** len(tree.features), None
    for block in blocks:
        packed, target = block.packed, np.rint(block.residual * (scale / UNIT))
        if fraction < 1:
            chosen = np.random.default_rng((*seed, block.number)).random(len(target)) < fraction
            packed, target = packed[:, chosen], target[chosen]
        if sums is None:
            sums = np.zeros((2, len(packed), nodes << PACKED_BITS))
        first = tree.nodes(packed) << PACKED_BITS
        for i, values in enumerate(packed):
            at = first + values
            sums[0, i] += np.bincount(at, minlength=nodes << PACKED_BITS)
            sums[1, i] += np.bincount(at, target, nodes << PACKED_BITS)
    if sums is not None:
        yield np.stack([tree.packing.by_feature(part, nodes) for part in sums])


def best_splits(sums: np.ndarray, allowed: np.ndarray, min_instances: int) -> tuple[np.ndarray, ...]:
    """For each node: feature, bin and gain of its best split, and rows and targets left of it."""
    count, total = sums.reshape(2, len(sums[0]), -1, BINS).transpose(0, 2, 1, 3).cumsum(axis=3)
    n, s = count[:, :, -1:], total[:, :, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (total ** 2 / count + (s - total) ** 2 / (n - count) - s ** 2 / n) / n
    gain[~allowed[:, :, None] | (count < min_instances) | (n - count < min_instances)] = -np.inf
    flat = gain.reshape(len(gain), -1)
    best, node = flat.argmax(axis=1), np.arange(len(flat))
    return best // BINS, best % BINS, flat[node, best], count.reshape(flat.shape)[node, best], total.reshape(flat.shape)[node, best]


class _SparkTrees:
    """Makes Spark ML's trees."""

    def __init__(self, spark, borders: list[np.ndarray]):
        jvm, self.borders = spark.sparkContext._jvm, borders
        nodes, self.models, self.double = jvm.org.apache.spark.ml.tree, jvm.org.apache.spark.ml.regression, jvm.double
        # Looking up a class takes longer than making an object of it.
        self.leaf, self.inner, self.border = nodes.LeafNode, nodes.InternalNode, nodes.ContinuousSplit
        self.variance, self.tree_model = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator, self.models.DecisionTreeRegressionModel

    def node(self, count: float, total: float, split: tuple | None = None):
        """A leaf, or with ``split`` (feature, bin, gain, left, right) an inner node. Squares aren't summed, so the impurity is unknown."""
        mean = float(total / count) if count else 0.0
        stats = self.variance(JavaWrapper._new_java_array([float(count), float(total), math.nan], self.double), int(count))
        if split is None:
            return self.leaf(mean, math.nan, stats)
        feature, border, gain, left, right = split
        at = self.border(int(feature), float(self.borders[feature][border]))
        return self.inner(mean, math.nan, float(gain), left, right, at, stats)

    def tree(self, uid: str, root):
        return self.tree_model(uid, root, len(self.borders))

    def model(self, uid: str, trees: list, weights: list[float]) -> GBTRegressionModel:
        return GBTRegressionModel(self.models.GBTRegressionModel(
            uid, JavaWrapper._new_java_array(trees, self.tree_model),
            JavaWrapper._new_java_array(weights, self.double), len(self.borders)))


def grow_tree(rows, how: GBTRegressor, number: int, packing: Packing, make: _SparkTrees) -> tuple[Tree, object]:
    """One tree on the residuals of ``rows``, also as Spark ML's node."""
    # The gradient of the squared error is twice the residual; the first tree fits the label itself.
    scale, weight = (2.0, how.getStepSize()) if number else (1.0, 1.0)
    features = len(packing.bits)
    seed, fraction, strategy = (how.getSeed(), number), how.getSubsamplingRate(), how.getFeatureSubsetStrategy()
    tried = features if strategy in ("all", "auto") else math.ceil(float(strategy) * features)
    random = np.random.default_rng(seed)
    tree, levels, stats = Tree(packing, [], [], weight=weight), [], None
    depth = 2 if rows.getNumPartitions() > 64 else 1
    for level in range(how.getMaxDepth()):
        sums = rows.mapPartitions(lambda blocks: level_sums(blocks, tree, scale, fraction, seed)).treeReduce(np.add, depth)
        sums[1] *= UNIT
        if stats is None:
            stats = sums[:, 0].sum(axis=1, keepdims=True)
        order = random.random((2 ** level, features)).argsort(axis=1)
        feature, border, gain, count, total = best_splits(sums, order < tried, how.getMinInstancesPerNode())
        split = gain > 0
        levels.append((stats, split, feature, border, gain))
        tree.features.append(np.where(split, feature, 0))
        tree.bins.append(np.where(split, border, BINS))
        left = np.where(split, [count, total], stats)
        stats = np.stack([left, stats - left], axis=2).reshape(2, -1)
        if not split.any():
            break
    tree.values = np.divide(stats[1], stats[0], out=np.zeros(len(stats[0])), where=stats[0] > 0)

    def spark_node(level: int, i: int, count: float, total: float):
        if level == len(levels) or not levels[level][1][i]:
            return make.node(count, total)
        _, _, feature, border, gain = levels[level]
        below = levels[level + 1][0] if level + 1 < len(levels) else stats
        left, right = (spark_node(level + 1, j, *below[:, j]) for j in (2 * i, 2 * i + 1))
        return make.node(count, total, (feature[i], border[i], gain[i], left, right))

    return tree, spark_node(0, 0, *levels[0][0][:, 0])


def fit_boosted_trees(how: GBTRegressor, vectors: DataFrame, begun: GBTRegressionModel | None = None) -> GBTRegressionModel:
    """What ``how.fit(vectors)`` gives for the squared error, faster on many rows.

    The share of features tried at a node is a fraction or "all". With ``begun``, a shorter fit on the
    same rows, only the rounds that it lacks are added."""
    label = vectors[how.getLabelCol()].cast("double")
    if begun:
        vectors, label = begun.transform(vectors), label - F.col(begun.getPredictionCol())
    n, x = vectors.count(), vector_to_array(how.getFeaturesCol()).alias("x")
    rows = vectors.select(x, label.alias("y"))
    if n <= BORDER_ROWS:
        few = vectors
    elif ROW_HASH in vectors.columns:
        few = vectors.filter(F.pmod(F.xxhash64(ROW_HASH, F.lit(how.getSeed())), F.lit(n)) < BORDER_ROWS)
    else:
        few = vectors.sample(BORDER_ROWS / n, how.getSeed())
    borders = [borders_of(values) for values in np.array([r.x for r in few.select(x).collect()]).T]
    packing, make = Packing.of(borders), _SparkTrees(vectors.sparkSession, borders)
    made = list(begun._java_obj.trees()) if begun else []
    weights = list(begun.treeWeights) if begun else []
    storage_root(vectors.sparkSession)
    current, last = binned_blocks(rows, borders, packing).persist(StorageLevel.MEMORY_AND_DISK), None
    for number in range(len(made), how.getMaxIter()):
        tree, root = grow_tree(current, how, number, packing, make)
        if last:
            last.unpersist()
        made.append(make.tree(f"tree_{number}", root))
        weights.append(tree.weight)
        last, current = current, current.mapPartitions(
            lambda blocks, tree=tree: (block.after(tree) for block in blocks)).persist(StorageLevel.MEMORY_AND_DISK)
        if len(made) % CHECKPOINT == 0:
            current.checkpoint()
    for cached in (last, current):
        if cached:
            cached.unpersist()
    model = make.model(f"boosted_trees_{uuid.uuid4().hex}", made, weights)
    return model.setFeaturesCol(how.getFeaturesCol()).setPredictionCol(how.getPredictionCol())

"""Boosted decision trees for log loss, grown on rows spread over the cluster.

Each feature is cut into at most ``RANGES`` ranges. One Spark job grows one level of a tree:
tasks add up the gradients per node, feature and range over their blocks of rows, the sums
meet by model, and the driver picks the best split of each node. Below the root only the
lighter side of every split is summed; the other follows from it. Models that learn from
parts of the same rows grow side by side in the same jobs. Small ones take a task each.

Gradients are rounded to multiples of 2^-20, so their sums are exact in any order, and rows
are sampled by a hash of their values. A fit therefore gives the same trees however its rows
are ordered and partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Ranges of values that a feature is cut into, at most.
RANGES = 32
#: Rows per model whose quantiles bound the ranges, about. All rows are learned from.
BOUND_ROWS = 10_000
#: Rows per block. A task works on one block at a time.
BLOCK_ROWS = 1 << 16
#: A model of at most so many rows is grown in one task, as jobs for its levels would take longer. The trees are the same.
TASK_ROWS = 1 << 18
#: Trees after which their outputs are added to the stored ones; until then every job adds them anew.
SETTLE = 8
#: Least sum of second derivatives on either side of a split, and what is added to it in a leaf's output.
LEAST_WEIGHT, SHRINK = 1.0, 1.0
#: Gradients are multiples of 1 / UNIT.
UNIT = float(1 << 20)
#: A range that no value lies above: the node isn't split.
NO_SPLIT = 255


@dataclass(frozen=True)
class TreeParams:
    rounds: int = 250
    depth: int = 4
    learning_rate: float = 0.04
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    #: Training rows per partition at least. There are no more partitions than the cluster has
    #: cores, as every job runs over all of them.
    partition_rows: int = 50_000


class Tree(NamedTuple):
    """A full binary tree. Its inner nodes are listed level by level, its leaves from left to right.

    Values in ranges above ``cut`` go right.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    output: np.ndarray


class Block(NamedTuple):
    """Some of a model's training rows: ranges by feature and row, labels, numbers drawn, and scores so far."""

    model: int
    ranges: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    score: np.ndarray


class Round(NamedTuple):
    """What is drawn for one tree: an odd factor that picks its rows, and its features."""

    factor: int
    features: np.ndarray


def to_ranges(values: Sequence[np.ndarray], bounds: Sequence[np.ndarray]) -> np.ndarray:
    """The range of every value, by feature and row. A missing value is in the last one."""
    return np.stack([np.searchsorted(b, v).astype(np.uint8) for v, b in zip(values, bounds)])


def places(tree: Tree, ranges: np.ndarray, depth: int) -> np.ndarray:
    """Where each row stands among the 2^depth nodes of one level, from the left."""
    at = np.zeros(ranges.shape[1], np.uint8)
    for level in range(depth):
        first = (1 << level) - 1
        right = np.zeros(len(at), bool)
        for i in range(1 << level):
            # With a plain int, single bytes are compared.
            right |= (at == i) & (ranges[tree.feature[first + i]] > int(tree.cut[first + i]))
        at = 2 * at + right
    return at


def tree_scores(trees: Iterable[Tree], ranges: np.ndarray, score: np.ndarray, depth: int) -> np.ndarray:
    """``score`` plus the trees' outputs, which are log odds."""
    for tree in trees:
        score = score + tree.output[places(tree, ranges, depth)]
    return score


def probability(score: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-score))


def gradient_sums(
    block: Block, grown: list[list[Tree]], growing: list[Tree], sides: list[np.ndarray], level: int, drawn: Round, params: TreeParams
) -> tuple[int, np.ndarray]:
    """First and second derivatives of the loss, summed by drawn feature, node and range.

    The nodes are those of the level above. Of each, only the rows on one of its ``sides`` are
    summed (0: left, 1: right), as the other side is the difference to the node's own sums.
    Rows are gone through once for every two features, by the pairs of their ranges.
    """
    taken = block.draw * np.uint32(drawn.factor) < params.row_sample * 2.0**32
    node = places(growing[block.model], block.ranges, level)
    if level:
        taken &= (node & 1) == sides[block.model][node >> 1]
        node >>= 1
    rows = np.flatnonzero(taken)
    ranges = block.ranges.take(rows, axis=1)
    trees = [t[block.model] for t in grown]
    p = probability(tree_scores(trees, ranges, block.score[rows], params.depth))
    derivatives = np.rint((p - block.label[rows]) * UNIT), np.rint(p * (1 - p) * UNIT)
    nodes, features = (1 << level) + 1 >> 1, drawn.features
    node = node[rows].astype(np.uint32) * RANGES
    sums = np.empty((len(features), 2, nodes, RANGES))
    for i in range(0, len(features) - 1, 2):
        cell = ((node + ranges[features[i]]) * RANGES + ranges[features[i + 1]]).astype(np.intp)
        for k, values in enumerate(derivatives):
            both = np.bincount(cell, values, nodes * RANGES**2).reshape(nodes, RANGES, RANGES)
            sums[i, k], sums[i + 1, k] = both.sum(2), both.sum(1)
    if len(features) % 2:
        cell = (node + ranges[features[-1]]).astype(np.intp)
        sums[-1] = [np.bincount(cell, values, nodes * RANGES).reshape(nodes, RANGES) for values in derivatives]
    return block.model, sums


def both_sides(above: np.ndarray, sums: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """The sums of all nodes of a level, from those of the level above and of one side of each."""
    nodes = np.empty((*above.shape[:2], 2 * len(sides), RANGES))
    at = 2 * np.arange(len(sides)) + sides
    nodes[:, :, at], nodes[:, :, at ^ 1] = sums, above - sums
    return nodes


def best_splits(sums: np.ndarray, features: np.ndarray, rate: float) -> list[tuple]:
    """Per node its best split: feature, cut, gain, the side of less weight, and the outputs of both sides."""
    found = []
    for g, h in sums.transpose(2, 1, 0, 3) / UNIT:
        left_g, left_h = g.cumsum(1), h.cumsum(1)
        all_g, all_h = left_g[:, -1:], left_h[:, -1:]
        right_g, right_h = all_g - left_g, all_h - left_h
        gain = left_g**2 / (left_h + SHRINK) + right_g**2 / (right_h + SHRINK) - all_g**2 / (all_h + SHRINK)
        gain[(left_h < LEAST_WEIGHT) | (right_h < LEAST_WEIGHT)] = 0
        i, cut = np.unravel_index(gain.argmax(), gain.shape)
        if gain[i, cut] > 1e-6:
            outputs = [-rate * x[i, cut] / (y[i, cut] + SHRINK) for x, y in ((left_g, left_h), (right_g, right_h))]
            found.append((features[i], cut, gain[i, cut], right_h[i, cut] < left_h[i, cut], *outputs))
        else:
            found.append((0, NO_SPLIT, 0.0, True, -rate * all_g[0, 0] / (all_h[0, 0] + SHRINK), 0.0))
    return found


def settled(block: Block, grown: list[list[Tree]], depth: int) -> Block:
    """``block`` with the outputs of ``grown`` added to its scores."""
    return block._replace(score=tree_scores([t[block.model] for t in grown], block.ranges, block.score, depth))


def range_bounds(values: np.ndarray) -> np.ndarray:
    """Increasing upper bounds of all ranges but the last: between neighbouring values if few differ, else quantiles."""
    different = np.unique(values[~np.isnan(values)])
    if len(different) <= RANGES:
        return (different[:-1] + different[1:]) / 2
    return np.unique(np.quantile(values[~np.isnan(values)], np.arange(1, RANGES) / RANGES, method="lower"))


def row_blocks(batches: Iterator[pa.RecordBatch], bounds: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Blocks of each model's rows from batches of features, label, number drawn and, per model, whether it learns the row."""

    def blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [c.to_numpy() for c in table.columns]
        for model, of_model in enumerate(bounds):
            mine = columns[len(of_model) + 2 + model].astype(bool)
            if mine.any():
                values = [c[mine] for c in columns[: len(of_model) + 2]]
                label, draw = values[-2].astype(np.uint8), values[-1].astype(np.uint32)
                row = [model], [to_ranges(values[:-2], of_model).tobytes()], [label.tobytes()], [draw.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *map(pa.array, row[1:])], ["model", "ranges", "label", "draw"])

    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield from blocks(pa.Table.from_batches(waiting))
            waiting, rows = [], 0
    if rows:
        yield from blocks(pa.Table.from_batches(waiting))


def as_block(row) -> Block:
    label = np.frombuffer(row.label, np.uint8)
    ranges = np.frombuffer(row.ranges, np.uint8).reshape(-1, len(label))
    return Block(row.model, ranges, label, np.frombuffer(row.draw, np.uint32), np.zeros(len(label)))


@dataclass
class BoostedTrees:
    """Fitted trees with the ordered features they use and the bounds of each feature's ranges."""

    features: list[str]
    bounds: list[np.ndarray]
    trees: list[Tree]

    def probability(self, rows: DataFrame) -> Column:
        """The probability of label 1, from the features that ``rows`` hold as doubles."""
        bounds, trees = self.bounds, self.trees
        depth = len(trees[0].output).bit_length() - 1 if trees else 0

        @F.arrow_udf("double")
        def of(*columns: pa.Array) -> pa.Array:
            ranges = to_ranges([c.to_numpy(zero_copy_only=False).astype(float) for c in columns], bounds)
            return pa.array(probability(tree_scores(trees, ranges, np.zeros(ranges.shape[1]), depth)))

        return of(*[rows[f] for f in self.features])

    def importances(self) -> list[tuple[str, float]]:
        """(feature, share of the gain of all splits), in order of the features."""
        gains = np.zeros(len(self.features))
        for tree in self.trees:
            np.add.at(gains, tree.feature, tree.gain)
        return list(zip(self.features, (gains / (gains.sum() or 1.0)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of one row."""
        row = self.features, [b.tolist() for b in self.bounds], [tuple(x.tolist() for x in t) for t in self.trees]
        tree = "struct<feature: array<int>, cut: array<int>, gain: array<double>, output: array<double>>"
        schema = f"features array<string>, bounds array<array<double>>, trees array<{tree}>"
        spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        row = spark.read.parquet(path).first()
        return cls(list(row.features), [np.array(b, float) for b in row.bounds], [Tree(*map(np.array, t)) for t in row.trees])


def grow(
    train: DataFrame, features: Sequence[str], params: TreeParams, label: str = "WIN", learns: Sequence[Column] | None = None
) -> list[BoostedTrees]:
    """One model per condition of ``learns``, each fitted on the rows that meet it; by default one on all rows."""
    learns = [F.lit(True)] if learns is None else learns
    inputs = [F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)]
    uses = [f"m{k}" for k in range(len(learns))]
    rows = train.select(
        *inputs,
        F.col(label).cast("int").alias("label"),
        F.xxhash64(*train.columns).bitwiseAND(0xFFFFFFFF).alias("draw"),
        *[F.coalesce(c, F.lit(False)).alias(m) for c, m in zip(learns, uses)],
    ).where(F.col("label").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    counts = rows.agg(F.count(F.lit(1)), *[F.count_if(m) for m in uses]).first()
    limits = [2**32 * min(1.0, BOUND_ROWS / max(1, n)) for n in counts[1:]]
    chosen = reduce(Column.__or__, [F.col(m) & (F.col("draw") < limit) for m, limit in zip(uses, limits)])
    some = rows.where(chosen).toPandas()
    bounds = []
    for m, limit in zip(uses, limits):
        mine = some[some[m] & (some["draw"] < limit)]
        bounds.append([range_bounds(mine[f"f{i}"].to_numpy(float)) for i in range(len(features))])

    context = train.sparkSession.sparkContext
    partitions = max(1, min(context.defaultParallelism, -(-counts[0] // params.partition_rows)))
    spread = rows.repartition(partitions, "draw").mapInArrow(
        partial(row_blocks, bounds=bounds), "model int, ranges binary, label binary, draw binary"
    )
    blocks = spread.rdd.map(as_block).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.count()
    rows.unpersist()
    try:
        if max(counts[1:]) <= TASK_ROWS:
            of_model = blocks.map(lambda b: (b.model, b)).groupByKey(len(learns))
            trees = dict(of_model.mapValues(partial(_grow_in_task, features=len(features), params=params)).collect())
        else:
            trees = dict(enumerate(zip(*_grow_trees(SpreadRows(blocks, params), len(learns), len(features), params))))
    finally:
        blocks.unpersist()
    return [BoostedTrees(list(features), b, list(trees.get(k, []))) for k, b in enumerate(bounds)]


class SpreadRows:
    """Training rows in blocks over the cluster. Every tree level is a Spark job."""

    def __init__(self, blocks: RDD, params: TreeParams):
        self.blocks, self.params = blocks, params
        self.grown: list[list[Tree]] = []
        self.before: RDD | None = None

    def sums(self, growing: list[Tree], sides: list[np.ndarray], level: int, drawn: Round) -> list[tuple[int, np.ndarray]]:
        """gradient_sums() over all rows, for each model. Their size doesn't depend on the number of rows."""
        of_block = partial(
            gradient_sums, grown=self.grown, growing=growing, sides=sides, level=level, drawn=drawn, params=self.params
        )
        found = self.blocks.map(of_block).reduceByKey(np.add, len(growing)).collect()
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return found

    def add(self, trees: list[Tree]) -> None:
        """Take in a finished tree of each model."""
        self.grown = [*self.grown, trees]
        if len(self.grown) == SETTLE:
            self.before = self.blocks
            settle = partial(settled, grown=self.grown, depth=self.params.depth)
            self.blocks = self.blocks.map(settle).persist(StorageLevel.MEMORY_AND_DISK)
            self.grown = []

    def close(self) -> None:
        self.blocks.unpersist()


class TaskRows:
    """One model's training rows, few enough for one task."""

    def __init__(self, blocks: Iterable[Block], params: TreeParams):
        self.blocks, self.params = [b._replace(model=0) for b in blocks], params

    def sums(self, growing: list[Tree], sides: list[np.ndarray], level: int, drawn: Round) -> list[tuple[int, np.ndarray]]:
        return [(0, reduce(np.add, [gradient_sums(b, [], growing, sides, level, drawn, self.params)[1] for b in self.blocks]))]

    def add(self, trees: list[Tree]) -> None:
        self.blocks = [settled(b, [trees], self.params.depth) for b in self.blocks]

    def close(self) -> None:
        self.blocks = []


def _grow_in_task(blocks: Iterable[Block], features: int, params: TreeParams) -> list[Tree]:
    return [trees[0] for trees in _grow_trees(TaskRows(blocks, params), 1, features, params)]


def _grow_trees(rows: SpreadRows | TaskRows, models: int, features: int, params: TreeParams) -> list[list[Tree]]:
    """The trees of every round, one per model."""
    inner, last = (1 << params.depth) - 1, params.depth - 1
    trees = []
    for number in range(params.rounds):
        random = np.random.default_rng([params.seed, number])
        some = np.sort(random.permutation(features)[: ceil(params.feature_sample * features)])
        drawn = Round(int(random.integers(1 << 31)) * 2 + 1, some)
        growing = [
            Tree(np.zeros(inner, int), np.full(inner, NO_SPLIT), np.zeros(inner), np.zeros(inner + 1)) for _ in range(models)
        ]
        above: list[np.ndarray | None] = [None] * models
        sides = [np.empty(0, np.uint8)] * models
        for level in range(params.depth):
            for model, sums in rows.sums(growing, sides, level, drawn):
                above[model] = both_sides(above[model], sums, sides[model]) if level else sums
                nodes = best_splits(above[model], drawn.features, params.learning_rate)
                sides[model] = np.array([node[3] for node in nodes], np.uint8)
                tree, first = growing[model], (1 << level) - 1
                for i, (feature, cut, gain, _, *outputs) in enumerate(nodes):
                    tree.feature[first + i], tree.cut[first + i], tree.gain[first + i] = feature, cut, gain
                    if level == last:
                        tree.output[2 * i : 2 * i + 2] = outputs
        trees.append(growing)
        rows.add(growing)
    rows.close()
    return trees

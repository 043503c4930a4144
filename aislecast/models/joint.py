"""Joint gradient boosting of multiple models over a single cached copy of the binned data.

Each Spark job adds one level to the current tree of every model in a group: tasks build per-partition gradient
histograms, and Spark merges them. Only the smaller of two sibling nodes is aggregated; the other is derived by
histogram subtraction from the parent. Every split is thus chosen from all sampled rows, and every tree is fitted to
the residuals of the previous trees.
"""

import gc
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields
from functools import cache
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislecast.models import blocks, histograms
from aislecast.models.binning import NUM_CODES, Bins, Splits, Values
from aislecast.models.histograms import Block, HistogramRequest
from aislecast.session import ship_package
from aislecast.sources import files

# Task overhead dominates below _LEAST_ROWS rows per partition. Above _FEW_PARTITIONS, partitions are sized by bytes.
_LEAST_ROWS = 16_000
_FEW_PARTITIONS = 12
_BYTES_PER_PARTITION = 64_000_000


@dataclass(frozen=True)
class Trees:
    """A tree ensemble stored as arrays: feature index, threshold and gain per node, and a value per leaf.

    All trees have the same depth; a node without a split routes every row to the left. ``losses`` holds the label
    variance followed by the training loss after each boosting round, including discarded rounds.
    """

    positions: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray
    losses: np.ndarray
    classify: bool

    def predict(self, values: Values) -> np.ndarray:
        used_features, inverse = np.unique(self.positions, return_inverse=True)
        inputs = np.concatenate([values.input(position) for position in used_features])
        n_rows = values.features.shape[1]
        row_indices = np.arange(n_rows)
        scores = np.zeros(n_rows)
        n_leaves = self.leaves.shape[1]
        for offsets, thresholds, leaves in zip(
            inverse * n_rows, self.thresholds, self.leaves, strict=True
        ):
            nodes = 1
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    inputs.take(offsets.take(nodes) + row_indices)
                    > thresholds.take(nodes)
                )
            scores += leaves.take(nodes - n_leaves)
        return (1 + np.tanh(scores)) / 2 if self.classify else scores

    def removed(self, width: int) -> np.ndarray:
        """Attribute each round's training loss reduction by split gain; return totals for the first ``width`` features."""
        tree_gains = self.gains.sum(axis=1, keepdims=True)
        scale = -np.diff(self.losses)[: len(tree_gains), None].clip(max=0) / np.where(
            tree_gains > 0, tree_gains, 1
        )
        return np.bincount(self.positions.ravel(), (scale * self.gains).ravel(), width)[
            :width
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        np.savez_compressed(buffer := BytesIO(), **vars(self))
        files.write_bytes(spark, f"{folder}/trees.npz", buffer.getvalue())

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Trees":
        arrays = np.load(BytesIO(files.read_bytes(spark, f"{folder}/trees.npz")))
        return Trees(*(arrays[field.name] for field in fields(Trees)))


@contextmanager
def coded(
    rows: DataFrame, count: int, bins: Bins, classify: bool
) -> Iterator[RDD[Block]]:
    """Yield a materialized table as cached, binned blocks in deterministic order. Binning precedes the shuffle."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = blocks.as_matrix(batch["labels"])
            result = batch.select(["key", "weight", "fold"])
            matrices = {
                "codes": bins.encode(Values.of(batch)).T,
                "labels": 2 * labels - 1 if classify else labels,
            }
            for name, matrix in matrices.items():
                result = result.append_column(
                    name, pa.array(map(bytes, matrix.copy()), pa.binary())
                )
            yield result

    def deserialize_blocks(partition_id: int, packed_rows: Iterator) -> Iterator[Block]:
        return histograms.to_blocks(
            partition_id, (pickle.loads(row.block) for row in packed_rows)
        )

    ship_package(spark := rows.sparkSession)
    row_bytes = bins.columns + 8 * (
        rows.select(F.size("labels")).filter("labels IS NOT NULL").first()[0] + 1
    )
    partition_multiplier = ceil(
        count * row_bytes / _BYTES_PER_PARTITION / _FEW_PARTITIONS
    )
    n_partitions = min(
        ceil(count / _LEAST_ROWS), partition_multiplier * _FEW_PARTITIONS
    )
    key = F.xxhash64(*blocks.get_key_columns(rows), "features").alias("key")
    array_columns = [
        name for name in ("features", "categories", "labels") if name in rows.columns
    ]
    inputs = rows.select(
        key, F.col("weight").cast("float"), F.col("fold").cast("float"), *array_columns
    )
    schema = "key long, weight float, fold float, codes binary, labels binary"
    shuffled = (
        inputs.dropna(subset="labels")
        .mapInArrow(encode_batches, schema)
        .repartition(n_partitions, "key")
    )
    packed = shuffled.sortWithinPartitions("key", "labels", "weight").mapInArrow(
        blocks.pack, "block binary"
    )
    data = blocks.checkpoint_blocks(
        _cache_unbatched(packed.rdd.mapPartitionsWithIndex(deserialize_blocks))
    )
    try:
        data.count()
        yield data
    finally:
        files.release_rdd(spark, data)


class TreeState:
    """Training state of one tree. ``sums`` is indexed by column, last-level node, (gradient, weight, count) and bin."""

    def __init__(self, depth: int):
        self.positions = np.zeros(2**depth, np.int32)
        self.gains = np.zeros(2**depth)
        self.thresholds = np.full(2**depth, np.inf, np.float32)
        self.branches, self.values = {}, {1: 0.0}
        self.wanted, self.sums = [1], None

    def leaves(self) -> np.ndarray:
        leaves = np.zeros(n_leaves := len(self.gains))
        for node, value in self.values.items():
            leaves[(node << n_leaves.bit_length() - node.bit_length()) - n_leaves] = (
                value
            )
        return leaves


class Learner:
    """Training state of one model. ``first_rate`` is the learning rate of its first tree.

    ``request`` selects its rows, and ``inputs`` lists the indices of the features it may split on.
    """

    def __init__(
        self,
        request: HistogramRequest,
        inputs: Sequence[int],
        splits: Splits,
        base: float,
        first_rate: float,
    ):
        is_splittable = np.isin(splits.positions, inputs).any(axis=1)
        # Even a tree without splits needs one column to compute its root totals.
        columns = np.flatnonzero(is_splittable) if is_splittable.any() else np.arange(1)
        self.question = request._replace(columns=columns)
        self.base = base
        self.first_rate = first_rate
        self.inputs = np.array(inputs)
        self.splits = Splits(*(table[columns] for table in splits))
        self.to_right = self.splits.above.transpose(0, 2, 1).astype(
            np.float64, order="C"
        )
        self.random = np.random.default_rng(request.seed % 2**64)
        self.grown: list[TreeState] = []
        self.training_losses: list[float] = []
        self.holdout_losses: list[float] = []

    def note(self, losses: np.ndarray) -> None:
        training_loss, holdout_loss = (
            float(total / weight) if weight else None for total, weight in losses
        )
        self.training_losses.append(training_loss)
        if self.grown and holdout_loss is not None:
            self.holdout_losses.append(holdout_loss)

    def split(
        self,
        tree: TreeState,
        sums: np.ndarray,
        learning_rate: float,
        min_leaf_rows: int,
        feature_share: float,
    ) -> None:
        """Split each node of the last level on the sampled feature that most reduces the squared error."""
        nodes, sums = tree.wanted, sums.astype(np.float64)
        if tree.branches:
            nodes, sums = [*nodes, *(node ^ 1 for node in nodes)], np.concatenate(
                [sums, tree.sums - sums], axis=1
            )
        node_totals = sums[0].sum(axis=-1)
        if not tree.branches and node_totals[0, 1]:
            tree.values[1] = learning_rate * node_totals[0, 0] / node_totals[0, 1]
        right = (sums.reshape(len(sums), -1, NUM_CODES) @ self.to_right).reshape(
            *sums.shape[:3], -1
        )
        right = right.transpose(2, 1, 0, 3).reshape(3, len(nodes), -1)
        left = node_totals.T[..., None] - right
        positions = self.splits.positions.ravel()
        is_sampled = np.zeros(
            (len(nodes), max(positions.max(), self.inputs.max()) + 2), bool
        )
        permutations = self.random.permuted(
            np.tile(self.inputs, (len(nodes), 1)), axis=1
        )
        np.put_along_axis(
            is_sampled,
            permutations[:, : ceil(feature_share * len(self.inputs))],
            True,
            axis=1,
        )
        denominator = left[1] * right[1] * node_totals[:, 1:2]
        is_valid = (
            is_sampled[:, positions]
            & (np.minimum(left[2], right[2]) >= min_leaf_rows)
            & (denominator > 0)
        )
        gains = (
            is_valid
            * (left[0] * right[1] - right[0] * left[1]) ** 2
            / (denominator + (denominator == 0))
        )
        tree.wanted, parent_indices = [], []
        for i, (node, best_split) in enumerate(
            zip(nodes, gains.argmax(axis=1), strict=True)
        ):
            if gains[i, best_split] > 0:
                split_index = divmod(best_split, NUM_CODES - 1)
                tree.positions[node], tree.gains[node] = (
                    positions[best_split],
                    gains[i, best_split],
                )
                tree.thresholds[node] = self.splits.thresholds[split_index]
                tree.branches[node] = (
                    int(self.question.columns[split_index[0]]),
                    self.splits.above[split_index],
                )
                del tree.values[node]
                for child, side in enumerate((left, right), start=2 * node):
                    tree.values[child] = float(
                        learning_rate * side[0, i, best_split] / side[1, i, best_split]
                    )
                tree.wanted.append(
                    2 * node + int(right[2, i, best_split] < left[2, i, best_split])
                )
                parent_indices.append(i)
        tree.sums = sums[:, parent_indices]

    def trees(self, rounds: int, mean: float, classify: bool) -> Trees:
        """Return the ensemble of the first ``rounds`` trees. ``mean`` is the mean of the training labels."""
        tree_arrays = [
            (tree.positions, tree.thresholds, tree.gains, tree.leaves())
            for tree in self.grown[:rounds]
        ]
        losses = [
            self.training_losses[0] - (mean - self.base) ** 2,
            *self.training_losses[1:],
        ]
        return Trees(
            *map(np.stack, zip(*tree_arrays, strict=True)), np.array(losses), classify
        )


class ScoreCache:
    """Per-row scores of each model, cached alongside the binned data."""

    # Every task includes the score RDD's lineage, which grows with each round until a checkpoint truncates it.
    ROUNDS_PER_CHECKPOINT = 16

    def __init__(
        self, spark: SparkSession, data: RDD[Block], bases: Mapping[int, float]
    ):
        def init_scores(block: Block) -> histograms.Scores:
            return {
                model_id: np.full(len(block.weights), base, np.float32)
                for model_id, base in bases.items()
            }

        self.spark = spark
        self.data = data
        self.rounds = 0
        self.current = _cache_unbatched(data.map(init_scores))
        self.earlier = []

    def ask(
        self, requests: Mapping[int, HistogramRequest], row_share: float, classify: bool
    ) -> dict[int, tuple]:
        """Aggregate histograms and losses over all rows, per model. A classifier's first tree is fitted to the labels."""
        args = requests, self.rounds, row_share, classify and self.rounds > 0
        partials = self._by_block(histograms.answers, *args)
        totals = (
            partials.reduce(_merge_histograms)
            if partials.getNumPartitions() <= _FEW_PARTITIONS
            else partials.treeReduce(_merge_histograms)
        )
        if self.earlier and self.earlier[-1].is_cached:
            self.earlier[-1].unpersist()
            if self.current.isCheckpointed():
                self._release_earlier()
        return dict(
            zip(requests, zip(totals[::2], totals[1::2], strict=True), strict=True)
        )

    def add(self, trees: Mapping[int, TreeState]) -> None:
        """Update each given model's scores with its new tree, and drop the scores of all other models."""
        updates = {
            model_id: (tree.branches, tree.values) for model_id, tree in trees.items()
        }
        self.earlier.append(self.current)
        self.current = _cache_unbatched(self._by_block(histograms.moved, updates))
        self.rounds += 1
        if self.rounds % self.ROUNDS_PER_CHECKPOINT == 0:
            blocks.checkpoint_blocks(self.current)

    def close(self) -> None:
        self.earlier.append(self.current)
        self._release_earlier()

    def _by_block[R](self, func: Callable[..., R], *args) -> RDD[R]:
        def apply(block_and_scores: tuple[Block, histograms.Scores]) -> R:
            _freeze_gc()
            return func(*block_and_scores, *args)

        return self.data.zip(self.current).map(apply)

    def _release_earlier(self) -> None:
        while self.earlier:
            files.release_rdd(self.spark, self.earlier.pop())


@cache
def _freeze_gc() -> None:
    """Exclude already loaded objects from garbage collection, once per worker.

    Workers run GC after every task, and scanning their modules takes longer than one tree level on a small block.
    """
    gc.collect()
    gc.freeze()


def _merge_histograms(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Sum float32 task results in float64, so that merge order has a negligible effect."""
    return [np.add(a, b, dtype=np.float64) for a, b in zip(left, right, strict=True)]


def _cache_unbatched[B](rdd: RDD[B]) -> RDD[B]:
    """Cache an RDD with batch size 1. ``zip`` reserializes through Python unless both sides' batch sizes match."""
    return blocks.cache_blocks(
        rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    )

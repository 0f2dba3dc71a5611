"""Gradient-boosted trees with logistic loss (Friedman, 2001), following MLlib's formulation.

The margin is half the log-odds. The first tree is fitted to the labels encoded as -1 and 1. Each
later tree is fitted to the pseudo-residuals (the negative gradient of the loss) and scaled by the
learning rate. Each tree level takes one pass, in which tasks aggregate their rows into a histogram
whose size is independent of the row count. The sums are exact, which allows histogram subtraction:
the larger sibling's histogram is the parent's minus the smaller sibling's.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import add
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from tabscore.functions.barriers import with_pushdown_barrier
from tabscore.models.blocks import BLOCK_STORAGE, Block
from tabscore.models.classifier import Examples, with_predictions_from_probability
from tabscore.models.forest import Forest
from tabscore.models.histograms import (
    N_BINS,
    Tree,
    find_best_splits,
    bin_examples,
    build_node_table,
    batch_nodes_by_memory,
)
from tabscore.models.leaf_masks import LeafMasks
from tabscore.operators.arrays import map_rows
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import read_table

BOOSTED_TREES_TABLE = "saved_boosted_trees"

_HISTOGRAM_MB = 4
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 4_000_000

# Cached margins are refreshed after this many trees. In between, each pass applies the newer trees
# on the fly.
_TREES_PER_UPDATE = 8

# A block of rows and their margins.
_ScoredBlock = tuple[Block, np.ndarray]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree classifier.

    The leaf values in ``steps`` are additive contributions to the margin, not class 1 fractions.
    """

    steps: Forest

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Self:
        nodes_df = read_table(spark, folder, BOOSTED_TREES_TABLE).withColumnRenamed(
            "step_sum", "n_positive"
        )
        return cls(Forest(features, nodes_df.toArrow()))

    def save(self, spark: SparkSession, folder: str) -> None:
        nodes_df = spark.createDataFrame(self.steps.nodes())
        OutputFolder(folder).parquet(
            BOOSTED_TREES_TABLE, nodes_df.withColumnRenamed("n_positive", "step_sum")
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        forest = self.steps
        predict_mean = (
            LeafMasks(forest).probabilities if LeafMasks.suit(forest) else forest.walk
        )
        margin = forest.n_trees * map_rows(predict_mean, forest.features, "double")
        return with_predictions_from_probability(
            rows, with_pushdown_barrier(1 / (1 + exp(-2 * margin)))
        )


def fit_boosted_trees(
    examples: Examples,
    n_trees: int,
    learning_rate: float,
    max_depth: int,
    min_leaf_rows: int,
    seed: int,
) -> BoostedTrees:
    """Fit the trees sequentially, each on the full training set."""
    n_rows = examples.n_rows
    n_features = len(examples.features)
    n_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK))
    n_tasks = min(n_cores * n_waves, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    # Residuals quantised to multiples of this step sum exactly, however the rows are partitioned.
    quantization_step = 2.0 ** (n_rows.bit_length() - 51)

    def aggregate_histogram(tree: Tree, nodes: np.ndarray) -> np.ndarray:
        histogram_fn = partial(
            _histogram, trees[n_applied:], tree, nodes, n_features, quantization_step
        )
        return scored_rdd.mapPartitions(histogram_fn).reduce(add)

    def aggregate_with_subtraction(
        tree: Tree, nodes: np.ndarray, parent_hist: np.ndarray
    ) -> np.ndarray:
        smaller_idx = np.arange(0, len(nodes), 2) + tree.sums[nodes, 0].reshape(
            -1, 2
        ).argmin(axis=1)
        hist = np.empty((2, n_features, len(nodes), N_BINS))
        hist[:, :, smaller_idx] = aggregate_histogram(tree, nodes[smaller_idx])
        hist[:, :, smaller_idx ^ 1] = parent_hist - hist[:, :, smaller_idx]
        return hist

    def fit_next_tree() -> Tree:
        tree, parent_hist = Tree.root(), None
        for depth in range(max(max_depth, 1)):
            node_batches = batch_nodes_by_memory(
                tree.level(depth), n_features, _HISTOGRAM_MB
            )
            splits = []
            for nodes in node_batches:
                can_subtract = parent_hist is not None and len(node_batches) == 1
                hist = (
                    aggregate_with_subtraction(tree, nodes, parent_hist)
                    if can_subtract
                    else aggregate_histogram(tree, nodes)
                )
                columns = np.indices((n_features, len(nodes)))[0]
                min_rows = min_leaf_rows if max_depth else n_rows
                splits.append(find_best_splits(nodes, columns, hist, min_rows))
            parent_hist = (
                hist[:, :, splits[0].helps] if len(node_batches) == 1 else None
            )
            if splits:
                tree = tree.grown(splits)
        # At zero margin the residual is twice the -1/1 label, so the first tree is scaled by 0.5.
        return replace(tree, sums=tree.sums * [1, learning_rate if trees else 0.5])

    edges, blocks = bin_examples(examples, seed)
    scored_rdd = blocks.coalesce(n_tasks).map(
        lambda block: (block, np.zeros(len(block.actual)))
    )
    trees, n_applied = [], 0
    try:
        scored_rdd.persist(BLOCK_STORAGE)
        while len(trees) < n_trees:
            if len(trees) - n_applied == _TREES_PER_UPDATE:
                updated_rdd = scored_rdd.map(
                    partial(_update_margins, trees[n_applied:])
                )
                updated_rdd.persist(BLOCK_STORAGE).count()
                scored_rdd.unpersist()
                scored_rdd, n_applied = updated_rdd, len(trees)
            trees.append(fit_next_tree())
    finally:
        scored_rdd.unpersist()
    nodes = build_node_table(trees, examples.features, edges, np.float64)
    return BoostedTrees(Forest(examples.features, nodes))


def _update_margins(trees: Sequence[Tree], scored: _ScoredBlock) -> _ScoredBlock:
    block, margin = scored
    for tree in trees:
        n_rows, step_sums = tree.sums.T
        margin = margin + (step_sums / n_rows).take(tree.leaf_of(block.values))
    return block, margin


def _histogram(
    newest: Sequence[Tree],
    tree: Tree,
    nodes: np.ndarray,
    n_features: int,
    grain: float,
    share: Iterable[_ScoredBlock],
) -> Iterator[np.ndarray]:
    """Yield one partition's row counts and residual sums for ``nodes``, by feature, node and bin.

    ``share`` is the partition's blocks, ``newest`` the trees not yet applied to their margins, and
    ``grain`` the quantisation step for the residuals.
    """
    # Each pair of features shares a joint histogram, which halves the additions per row.
    joint_hists = np.zeros(
        (math.ceil(n_features / 2), len(nodes), N_BINS, N_BINS), complex
    )
    node_positions = tree.places_in(nodes)
    node_offsets = (node_positions * N_BINS**2).astype(
        np.min_scalar_type(joint_hists[0].size)
    )
    for block, margin in share:
        base_offsets = node_offsets[0]
        if tree.depth:
            leaf_idx = tree.leaf_of(block.values)
            row_idx = np.flatnonzero((node_positions < len(nodes)).take(leaf_idx))
            block = Block(
                block.seed,
                block.values.take(row_idx, axis=1),
                block.actual.take(row_idx),
            )
            margin = margin.take(row_idx)
            base_offsets = node_offsets.take(leaf_idx.take(row_idx))
        _, margin = _update_margins(newest, (block, margin))
        residuals = 2 * (2.0 * block.actual - 1 - np.tanh(margin))
        # Pack the count (real) and residual (imaginary) together to accumulate both in one step.
        increments = np.ones(len(residuals), complex)
        increments.imag = grain * np.rint(residuals / grain)
        flat_indices = base_offsets + block.values[::2] * np.uint16(N_BINS)
        flat_indices[: n_features // 2] += block.values[1::2]
        for joint_hist, indices in zip(joint_hists, flat_indices):
            np.add.at(joint_hist.ravel(), indices.astype(np.intp), increments)
    marginal_hists = np.stack(
        [joint_hists.sum(axis=3), joint_hists.sum(axis=2)], axis=1
    )
    hist = marginal_hists.reshape(-1, len(nodes), N_BINS)[:n_features]
    yield np.stack([hist.real, hist.imag])

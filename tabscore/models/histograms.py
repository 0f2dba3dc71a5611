"""Level-wise decision tree growth from histograms aggregated by node, feature and bin.

Each feature is discretised into at most ``N_BINS`` bins, so a row takes one byte per feature.
Splits maximise variance reduction, which for a 0/1 target is equivalent to using Gini impurity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD

from tabscore.functions.sql_text import quoted
from tabscore.models.blocks import build_blocks
from tabscore.models.classifier import Examples
from tabscore.models.forest import NODE_COLUMNS
from tabscore.operators.arrays import to_matrix

N_BINS = 32

# As in MLlib, bin edges come from a sample of about this size. All rows are still binned and counted.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_ROWS_PER_BLOCK = 40_000

# In a tree's top levels, comparing whole columns is faster than looking up each row's split.
_TOP_LEVELS = 4


def bin_examples(examples: Examples, seed: int) -> tuple[np.ndarray, RDD]:
    """Return the upper bin edges (by feature and bin) and binned blocks (by feature and row)."""
    features_df = examples.rows.select(*map(quoted, examples.features))
    sample_df = features_df.sample(
        min(_BIN_EDGE_SAMPLE_ROWS / examples.n_rows, 1.0), seed
    )
    edges = np.array(
        [
            _compute_bin_edges(column)
            for column in to_matrix(sample_df.toArrow().columns).T
        ]
    )
    return edges, build_blocks(
        examples, partial(_assign_bins, edges), _ROWS_PER_BLOCK, seed
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute roughly equal-frequency bin edges at midpoints between values, padded with infinity."""
    values, counts = np.unique(column, return_counts=True)
    edge_idx = np.arange(N_BINS - 1)
    if len(values) > N_BINS:
        mid_ranks = (np.cumsum(counts) - counts / 2)[1:]
        quantile_idx = mid_ranks.searchsorted(
            (edge_idx + 1) * len(column) / N_BINS, "right"
        )
        edge_idx = np.maximum.accumulate(quantile_idx - edge_idx) + edge_idx
    edge_idx = edge_idx[edge_idx < len(values) - 1]
    edges = (values[edge_idx] + values[edge_idx + 1]) / 2
    return np.append(edges, np.full(N_BINS - len(edges), np.inf))


def _assign_bins(edges: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.array(
        [e[:-1].searchsorted(values) for e, values in zip(edges, matrix.T)], np.uint8
    )


def batch_nodes_by_memory(
    nodes: np.ndarray, n_features: int, max_mb: int
) -> list[np.ndarray]:
    """Split the nodes into batches whose histograms over ``n_features`` features fit in ``max_mb``."""
    batch_size = max((max_mb << 20) // (n_features * N_BINS * 16), 1)
    return [
        nodes[start : start + batch_size] for start in range(0, len(nodes), batch_size)
    ]


class Splits(NamedTuple):
    """The best split for each node.

    ``sums`` holds the node's row count and target sum, and ``left_sums`` those of its left child.
    ``helps`` is true where the split has positive gain.
    """

    node: np.ndarray
    sums: np.ndarray
    helps: np.ndarray
    column: np.ndarray
    last_bin: np.ndarray
    left_sums: np.ndarray


def find_best_splits(
    nodes: np.ndarray, columns: np.ndarray, histogram: np.ndarray, min_leaf_rows: float
) -> Splits:
    """Find the highest-gain split for each node.

    ``histogram`` stacks row counts and target sums, each by candidate in ``columns``, node and bin.
    """
    cumulative = histogram.cumsum(axis=-1, dtype=np.float64)
    (n_left, sum_left), (n_right, sum_right) = (
        cumulative,
        cumulative[..., -1:] - cumulative,
    )
    gain = (sum_left * n_right - sum_right * n_left) ** 2 / np.maximum(
        n_left * n_right, 1
    )
    gain *= np.minimum(n_left, n_right) >= min_leaf_rows
    node_idx = np.arange(len(nodes))
    best_idx = gain.max(axis=-1).argmax(axis=0)
    last_bin = gain[best_idx, node_idx].argmax(axis=-1)
    has_gain = gain[best_idx, node_idx, last_bin] > 0
    left_sums = cumulative[:, best_idx, node_idx, last_bin].T
    return Splits(
        nodes,
        cumulative[:, 0, :, -1].T,
        has_gain,
        columns[best_idx, node_idx],
        last_bin,
        left_sums,
    )


@dataclass(frozen=True)
class Tree:
    """A tree as arrays sorted by node number. A leaf routes every bin to itself through ``left``."""

    node_no: np.ndarray
    sums: np.ndarray
    left: np.ndarray
    column: np.ndarray
    last_bin: np.ndarray

    @classmethod
    def root(cls) -> "Tree":
        return cls(
            np.int64([1]),
            np.zeros((1, 2)),
            np.intp([0]),
            np.intp([0]),
            np.uint8([N_BINS]),
        )

    @property
    def depth(self) -> int:
        return int(self.node_no[-1]).bit_length() - 1

    def level(self, depth: int) -> np.ndarray:
        return np.flatnonzero(self.node_no >> depth == 1)

    def grown(self, split_batches: Sequence[Splits]) -> "Tree":
        """Return the tree extended by one level, given its last level's split batches in node order."""
        splits = Splits(*map(np.concatenate, zip(*split_batches)))
        parent, sums, _, column, last_bin, left_sums = (
            field[splits.helps] for field in splits
        )
        children = len(self.left) + np.arange(2 * len(parent))
        tree = Tree(
            np.append(self.node_no, 2 * self.node_no[parent, None] + [0, 1]),
            np.vstack(
                [self.sums, np.hstack([left_sums, sums - left_sums]).reshape(-1, 2)]
            ),
            np.append(self.left, children),
            np.append(self.column, np.zeros_like(children)),
            np.append(self.last_bin, np.full(len(children), N_BINS, np.uint8)),
        )
        tree.sums[splits.node], tree.left[parent] = splits.sums, children[::2]
        tree.column[parent], tree.last_bin[parent] = column, last_bin
        return tree

    def leaf_of(
        self, bins: np.ndarray, row_idx: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index for the given rows of a block, or for all rows by default."""
        top_node = np.zeros(bins.shape[1], np.uint8)
        for parent, left in enumerate(
            self.left[self.node_no < 1 << _TOP_LEVELS].tolist()
        ):
            if left != parent:
                goes_right = bins[self.column[parent]] > self.last_bin[parent]
                top_node += (top_node == parent).view(np.uint8) * (
                    goes_right.view(np.uint8) + left - parent
                )
        node = (top_node if row_idx is None else top_node.take(row_idx)).astype(np.intp)
        if self.depth > _TOP_LEVELS:
            row_idx = np.arange(len(top_node)) if row_idx is None else row_idx
            feature_offsets = self.column * len(top_node)
            for _ in range(_TOP_LEVELS, self.depth):
                goes_right = bins.take(
                    feature_offsets.take(node) + row_idx
                ) > self.last_bin.take(node)
                node = self.left.take(node) + goes_right
        return node

    def places_in(self, nodes: np.ndarray) -> np.ndarray:
        """Map each tree node to its position in ``nodes``, or to ``len(nodes)`` if it is absent."""
        positions = np.full(len(self.left), len(nodes))
        positions[nodes] = np.arange(len(nodes))
        return positions


def build_node_table(
    trees: Sequence[Tree], features: Sequence[str], edges: np.ndarray, target_type: type
) -> pa.Table:
    """Convert the trees to a ``Forest`` node table, with each node's target sum as ``n_positive``."""
    tree_arrays = (
        (tree.node_no, tree.sums, tree.column, tree.last_bin) for tree in trees
    )
    node_no, sums, column, last_bin = map(np.concatenate, zip(*tree_arrays))
    is_leaf = last_bin == N_BINS
    feature = pa.array([*features, ""]).take(np.where(is_leaf, len(features), column))
    threshold = np.where(is_leaf, 0.0, edges[column, last_bin % N_BINS])
    split_columns = [np.cumsum(node_no == 1), node_no, is_leaf, feature, threshold]
    n_rows, target_sums = sums.T
    return pa.table(
        [*split_columns, n_rows.astype(np.int64), target_sums.astype(target_type)],
        NODE_COLUMNS,
    )

"""Score shallow forests by feature instead of by tree (QuickScorer; Lucchese et al., 2015).

Each tree's leaves are represented as the bits of one word. Every split whose threshold a value
exceeds rules out the leaves of its left subtree, so a single lookup per feature gives one bitmask
per tree. The exit leaf is the lowest set bit in the bitwise AND of a row's masks.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np

MAX_DEPTH = 6
MAX_TABLE_WORDS = 4_000_000

_ROWS_PER_CHUNK = 256


def iter_chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, n_rows, _ROWS_PER_CHUNK)
    )


class LeafMasks:
    """Per-feature sorted thresholds and lookup tables of leaf bitmasks for the intervals they define."""

    @staticmethod
    def suit(forest) -> bool:
        n_words = np.count_nonzero(~forest.is_leaf) * len(forest.roots)
        return forest.depth <= MAX_DEPTH and n_words <= MAX_TABLE_WORDS

    def __init__(self, forest):
        mask_dtype = np.uint32 if forest.depth <= 5 else np.uint64
        n_trees = len(forest.roots)
        tree_idx = np.cumsum(forest.node_no == 1) - 1
        n_bits = 1 << (forest.depth - forest.level.astype(np.int64))
        first_bit = forest.node_no * n_bits - (1 << forest.depth)
        clear_left_masks = (~(((1 << n_bits // 2) - 1) << first_bit)).astype(mask_dtype)

        self.tree_starts = np.arange(n_trees) << forest.depth
        self.votes = np.zeros(n_trees << forest.depth)
        vote_idx = self.tree_starts[tree_idx] + first_bit
        self.votes[vote_idx[forest.is_leaf]] = forest.value[forest.is_leaf]
        self.thresholds, self.tables = [], []
        for feature_idx in range(len(forest.features)):
            split_nodes = np.flatnonzero(
                ~forest.is_leaf & (forest.column == feature_idx)
            )
            split_nodes = split_nodes[np.argsort(forest.threshold[split_nodes])]
            table = np.full(
                (len(split_nodes) + 1, n_trees),
                np.iinfo(mask_dtype).max,
                dtype=mask_dtype,
            )
            table[np.arange(len(split_nodes)) + 1, tree_idx[split_nodes]] = (
                clear_left_masks[split_nodes]
            )
            self.thresholds.append(forest.threshold[split_nodes])
            self.tables.append(np.bitwise_and.accumulate(table))

    def of(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Look up each feature's leaf bitmasks, indexed by row and tree."""
        lookups = zip(self.tables, self.thresholds, matrix.T)
        return [
            table.take(thresholds.searchsorted(values), axis=0)
            for table, thresholds, values in lookups
        ]

    def mean_vote(self, combined_masks: np.ndarray) -> np.ndarray:
        """Return each row's probability from combined bitmasks indexed by row and tree."""
        lowest_bit = np.bitwise_count(~combined_masks & (combined_masks - 1))
        return self.votes.take(self.tree_starts + lowest_bit, mode="wrap").mean(axis=1)

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        result = np.empty(len(matrix))
        for chunk in iter_chunk_slices(len(matrix)):
            result[chunk] = self.mean_vote(
                reduce(np.bitwise_and, self.of(matrix[chunk]))
            )
        return result

"""Level-wise random forest training that grows all trees in one pass over the data per level.

Each task builds histograms for one shard of rows and a subset of the trees. A shuffle aggregates
each tree's histograms and selects the best splits, so only the splits are collected to the driver.
Bootstrap weights are regenerated from their seed on every pass, so no state is stored per row and
tree.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tabscore.models.blocks import Block, cached
from tabscore.models.classifier import Examples
from tabscore.models.forest import NODES_IN_MEMORY, AnyForest, Forest, LargeForest
from tabscore.models.histograms import (
    N_BINS,
    Splits,
    Tree,
    find_best_splits,
    bin_examples,
    build_node_table,
    batch_nodes_by_memory,
)
from tabscore.sources.workspace import stage

# Each shard shuffles one histogram per tree, so use few shards until they reach the maximum size.
_MIN_ROWS_PER_SHARD = 50_000
_MAX_ROWS_PER_SHARD = 1_000_000
_COUNTS_WORTH_A_TASK = 5_000_000

# Lookup table from 16 random bits to a row's bootstrap sample count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNT_TABLE = _POISSON_CDF.searchsorted(
    (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_FIRST_NONZERO_INDEX = int(np.argmax(_BOOTSTRAP_COUNT_TABLE > 0))


class _SplitSearch(NamedTuple):
    """Splittable leaves of one tree and their feature ``columns``, indexed by (candidate, leaf)."""

    tree_no: int
    tree: Tree
    nodes: np.ndarray
    columns: np.ndarray


def fit_forest(
    examples: Examples,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    features_per_split: int,
    bootstrap: bool,
    histogram_mb: int,
    seed: int,
) -> AnyForest:
    """Fit a random forest on all examples. Integer counts keep it reproducible across clusters."""
    trees = [Tree.root()] * n_trees
    n_features = len(examples.features)

    def generate_searches(depth: int) -> Iterator[_SplitSearch]:
        for tree_idx, tree in enumerate(trees):
            nodes = tree.level(depth)
            rng = np.random.default_rng([seed % 2**64, tree_idx, depth])
            if depth:
                n_rows, n_positive = tree.sums[nodes].T
                is_impure = (0 < n_positive) & (n_positive < n_rows)
                nodes = nodes[is_impure & (n_rows >= 2 * min_leaf_rows)]
            for node_batch in batch_nodes_by_memory(
                nodes, features_per_split, histogram_mb
            ):
                permutations = rng.random((len(node_batch), n_features)).argsort()
                yield _SplitSearch(
                    tree_idx,
                    tree,
                    node_batch,
                    permutations[:, :features_per_split].T.copy(),
                )

    n_shards = max(
        math.ceil(examples.n_rows / _MAX_ROWS_PER_SHARD),
        math.isqrt(examples.n_rows // _MIN_ROWS_PER_SHARD),
    )
    # Depth-0 trees still need one pass to compute root counts, but must not split.
    effective_min_rows = min_leaf_rows if max_depth else math.inf
    bin_edges, blocks = bin_examples(examples, seed)
    with cached(blocks.coalesce(n_shards).glom()) as shards:
        shards.count()
        for depth in range(max(max_depth, 1)):
            if not (searches := list(generate_searches(depth))):
                break
            splits_by_tree = defaultdict(list)
            results = _find_splits(
                shards, searches, examples.n_rows, bootstrap, effective_min_rows
            )
            for search, splits in zip(searches, results):
                splits_by_tree[search.tree_no].append(splits)
            for tree_idx, splits in splits_by_tree.items():
                trees[tree_idx] = trees[tree_idx].grown(splits)

    for tree in trees:
        # A tiny dataset can yield an empty bootstrap sample; fall back to the overall positive rate.
        if not tree.sums[0, 0]:
            tree.sums[0] = examples.n_rows, examples.n_positive
    nodes = build_node_table(trees, examples.features, bin_edges, np.int64)
    if len(nodes) <= NODES_IN_MEMORY:
        return Forest(examples.features, nodes)
    return LargeForest(
        examples.features, stage(examples.rows.sparkSession.createDataFrame(nodes))
    )


def _find_splits(
    shards: RDD,
    searches: Sequence[_SplitSearch],
    n_rows: int,
    bootstrap: bool,
    min_leaf_rows: int,
) -> list[Splits]:
    """Return the best splits for each search, in input order, using one pass over the data."""
    sc = shards.context
    indexed_searches = list(enumerate(searches))
    estimated_cost = sum(
        len(s.columns) * (n_rows + 10 * N_BINS * len(s.nodes)) for s in searches
    )
    n_tasks = min(
        math.ceil(estimated_cost / _COUNTS_WORTH_A_TASK), 2 * sc.defaultParallelism
    )
    n_groups = min(math.ceil(n_tasks / shards.getNumPartitions()), len(searches))
    groups = sc.parallelize(
        [indexed_searches[i::n_groups] for i in range(n_groups)], n_groups
    )
    n_cells = (
        sum(2 * N_BINS * s.columns.size for s in searches) * shards.getNumPartitions()
    )
    n_reducers = min(math.ceil(n_cells / _COUNTS_WORTH_A_TASK), n_tasks)

    def build_histograms(
        pair: tuple[list[Block], list[tuple[int, _SplitSearch]]],
    ) -> Iterator[tuple]:
        blocks, group = pair
        for search_idx, search in group:
            histogram = _histogram(blocks, search, bootstrap)
            yield search_idx, (search.nodes, search.columns, _pack_counts(histogram))

    def select_splits(partials: Iterable[tuple]) -> tuple[np.ndarray, ...]:
        nodes, columns, _ = next(iter(partials))
        counts = sum(_unpack_counts(*packed) for _, _, packed in partials).reshape(
            *columns.shape, 2, -1
        )
        histogram = np.stack([counts.sum(axis=2), counts[:, :, 1]])
        return tuple(find_best_splits(nodes, columns, histogram, min_leaf_rows))

    splits_rdd = (
        shards.cartesian(groups)
        .flatMap(build_histograms)
        .groupByKey(n_reducers)
        .mapValues(select_splits)
    )
    splits = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies()
    return [Splits(*splits[search_idx]) for search_idx in range(len(searches))]


def _histogram(
    blocks: Sequence[Block], search: _SplitSearch, bootstrap: bool
) -> np.ndarray:
    """Count a tree's sampled rows by candidate feature, node, class and bin."""
    tree_idx, tree, nodes, columns = search
    node_positions = tree.places_in(nodes)
    cells_per_node = 2 * N_BINS
    candidate_columns = columns.take(node_positions, axis=1, mode="clip")
    counts = np.zeros((len(columns), (len(nodes) + 1) * cells_per_node), np.int32)
    for block in blocks:
        n_rows = len(block.actual)
        if bootstrap:
            draws = (
                block.random(tree_idx)
                .bit_generator.random_raw(n_rows // 4 + 1)
                .view(np.uint16)
            )
            rows = np.flatnonzero(draws[:n_rows] >= _FIRST_NONZERO_INDEX)
            weights = _BOOTSTRAP_COUNT_TABLE.take(draws.take(rows)).astype(np.int32)
        else:
            rows = np.arange(n_rows)
            weights = np.ones(n_rows, np.int32)
        leaf_ids = tree.leaf_of(block.values, rows)
        cell_offsets = (node_positions * cells_per_node).take(
            leaf_ids
        ) + block.actual.take(rows) * N_BINS
        for totals, column_offsets in zip(counts, candidate_columns * n_rows):
            np.add.at(
                totals,
                cell_offsets + block.values.take(column_offsets.take(leaf_ids) + rows),
                weights,
            )
    return counts[:, :-cells_per_node]


def _pack_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack counts as a bitmap plus nonzero values, since histograms of deep nodes are sparse."""
    is_nonzero = counts > 0
    return np.packbits(is_nonzero), counts[is_nonzero].astype(
        np.min_scalar_type(counts.max())
    )


def _unpack_counts(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    counts = np.zeros(8 * len(bitmap), np.int64)
    counts[np.flatnonzero(np.unpackbits(bitmap).view(bool))] = values
    return counts

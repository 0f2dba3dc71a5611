"""Decision forests stored as a node table, which any engine can read, score and explain.

Node 1 is a tree's root. From internal node n a row goes to node 2n if its ``feature`` is at most
``threshold``, otherwise to node 2n + 1. The probability of class 1 is the mean, over the trees, of
``n_positive / n_rows`` at the leaves reached.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode_outer, zip_with

from tabscore.functions.barriers import with_pushdown_barrier
from tabscore.models.classifier import with_predictions_from_probability
from tabscore.models.leaf_masks import LeafMasks
from tabscore.operators.arrays import map_rows
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import checkpoint, stage

TREES_TABLE = "saved_trees"
NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "is_leaf",
    "feature",
    "threshold",
    "n_rows",
    "n_positive",
)

# Approximate number of nodes that a task holds in memory at once, at 64 bytes each.
NODES_IN_MEMORY = 1_000_000


class PruningSpec(NamedTuple):
    """Pruning limits: the first ``n_trees`` trees, a maximum depth and a minimum split size.

    Trees are grown greedily and independently, so the pruned forest is one that training with
    these stricter hyperparameters could have produced.
    """

    n_trees: int
    max_depth: int
    min_split_rows: int = 2


class ForestStats(NamedTuple):
    """The maximum depth, and the minimum training row counts of leaves and of internal nodes."""

    depth: int | None = None
    smallest_leaf: int | None = None
    smallest_split: int | None = None


class Forest:
    """An in-memory forest as flat arrays, sorted by tree and node number so siblings are adjacent.

    A leaf is its own ``left`` child and has an infinite threshold, so traversal stays at the leaf.
    """

    def __init__(self, features: Sequence[str], nodes: pa.Table):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        self.features = tuple(features)
        self.tree_no = nodes["tree_no"].to_numpy()
        self.node_no = nodes["node_no"].to_numpy()
        self.n_rows = nodes["n_rows"].to_numpy()
        self.n_positive = nodes["n_positive"].to_numpy()
        self.is_leaf = nodes["is_leaf"].to_numpy()
        self.value = self.n_positive / self.n_rows
        self.threshold = np.where(self.is_leaf, np.inf, nodes["threshold"].to_numpy())
        self.level = (np.frexp(self.node_no)[1] - 1).astype(np.int8)
        self.depth = int(self.level.max(initial=0))
        self.roots = np.flatnonzero(self.node_no == 1)
        self.n_trees = len(self.roots)

        feature_idx = (
            pc.index_in(nodes["feature"], pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        self.column = np.where(self.is_leaf, 0, feature_idx).astype(np.int64)
        left_children = np.flatnonzero(self.node_no % 2 == 0)
        if not np.array_equal(
            self.node_no[left_children], 2 * self.node_no[~self.is_leaf]
        ):
            raise ValueError("The forest has an inner node without children")
        if not len(self.roots) or (self.column < 0).any():
            raise ValueError(
                "The forest is empty, or splits on a feature that the list lacks"
            )
        self.left = np.arange(len(nodes))
        self.left[~self.is_leaf] = left_children

    @classmethod
    def constant(
        cls, features: Sequence[str], n_rows: int, n_positive: int
    ) -> "Forest":
        """Build a single-leaf forest, for training data that is empty or has only one class."""
        leaf = (1, 1, True, "", 0.0, max(n_rows, 1), n_positive)
        return cls(features, pa.table([[value] for value in leaf], NODE_COLUMNS))

    def save(self, spark: SparkSession, folder: str) -> None:
        OutputFolder(folder).parquet(TREES_TABLE, spark.createDataFrame(self.nodes()))

    def nodes(self) -> pa.Table:
        feature = pa.array([*self.features, ""]).take(
            np.where(self.is_leaf, len(self.features), self.column)
        )
        threshold = np.where(self.is_leaf, 0.0, self.threshold)
        split_columns = [self.tree_no, self.node_no, self.is_leaf, feature, threshold]
        return pa.table([*split_columns, self.n_rows, self.n_positive], NODE_COLUMNS)

    def parts(self) -> Iterator["Forest"]:
        yield self

    @property
    def shape(self) -> ForestStats:
        leaf_sizes = self.n_rows[self.is_leaf]
        split_sizes = self.n_rows[~self.is_leaf]
        return ForestStats(
            self.depth,
            int(leaf_sizes.min()),
            int(split_sizes.min()) if len(split_sizes) else None,
        )

    def pruned(self, spec: PruningSpec) -> "Forest":
        is_split = (
            ~self.is_leaf
            & (self.level < spec.max_depth)
            & (self.n_rows >= spec.min_split_rows)
        )
        keep_mask = self.node_no == 1
        keep_mask[self.left[is_split]] = keep_mask[self.left[is_split] + 1] = True
        nodes = (
            self.nodes()
            .drop_columns("is_leaf")
            .append_column("is_leaf", pa.array(~is_split))
        )
        return Forest(
            self.features, nodes.filter(keep_mask & (self.tree_no <= spec.n_trees))
        )

    def _paths(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's decision paths for a feature matrix, as node indices by level and row."""
        flat_values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        for root in self.roots:
            path = np.full((self.depth + 1, len(matrix)), root)
            for level, node in enumerate(path[:-1]):
                values = flat_values.take(row_offsets + self.column.take(node))
                path[level + 1] = self.left.take(node) + (
                    values > self.threshold.take(node)
                )
            yield path

    def walk(self, matrix: np.ndarray) -> np.ndarray:
        """Predict probabilities for a feature matrix by vectorised traversal of each tree."""
        return (
            sum(self.value.take(path[-1]) for path in self._paths(matrix))
            / self.n_trees
        )

    def votes_by_cut(
        self, specs: Sequence[PruningSpec], matrix: np.ndarray
    ) -> np.ndarray:
        """Sum the votes of the retained trees by row and pruning spec, in a single traversal."""
        votes = np.zeros((len(specs), len(matrix)))
        row_idx = np.arange(len(matrix))
        for tree_no, path in zip(self.tree_no[self.roots], self._paths(matrix)):
            values = self.value.take(path)
            for total, spec in zip(votes, specs):
                if tree_no <= spec.n_trees:
                    level = min(spec.max_depth, self.depth)
                    if spec.min_split_rows > 2:
                        level = (
                            self.n_rows.take(path[:level]) >= spec.min_split_rows
                        ).sum(axis=0)
                    total += values[level, row_idx]
        return votes.T

    def transform(self, df: DataFrame) -> DataFrame:
        predict = LeafMasks(self).probabilities if LeafMasks.suit(self) else self.walk
        return with_predictions_from_probability(
            df, with_pushdown_barrier(map_rows(predict, self.features, "double"))
        )


@dataclass(frozen=True)
class LargeForest:
    """A DataFrame-backed forest that is scored one batch of trees at a time."""

    features: tuple[str, ...]
    table: DataFrame

    @cached_property
    def _tree_sizes(self) -> dict[int, int]:
        return dict(sorted(self.table.groupBy("tree_no").count().collect()))

    @property
    def n_trees(self) -> int:
        return len(self._tree_sizes)

    @cached_property
    def depth(self) -> int:
        return self.table.agg(F.max("node_no")).first()[0].bit_length() - 1

    def parts(self) -> Iterator[Forest]:
        tree_offsets = dict(
            zip(self._tree_sizes, accumulate(self._tree_sizes.values(), initial=0))
        )
        for _, tree_nos in groupby(
            tree_offsets, lambda tree_no: tree_offsets[tree_no] // NODES_IN_MEMORY
        ):
            nodes_df = self.table.where(col("tree_no").isin(list(tree_nos)))
            yield Forest(self.features, nodes_df.toArrow())

    def pruned(self, spec: PruningSpec) -> "LargeForest":
        parent_rows = F.sum("n_rows").over(
            Window.partitionBy("tree_no", expr("node_no DIV 2"))
        )
        is_leaf_sql = f"is_leaf OR node_no >= {1 << spec.max_depth} OR n_rows < {spec.min_split_rows}"
        nodes_df = (
            self.table.where(
                f"tree_no <= {spec.n_trees} AND node_no < {2 << spec.max_depth}"
            )
            .withColumns({"parent_rows": parent_rows, "is_leaf": expr(is_leaf_sql)})
            .where(f"node_no = 1 OR parent_rows >= {spec.min_split_rows}")
        )
        return LargeForest(self.features, stage(nodes_df.select(*NODE_COLUMNS)))

    def save(self, spark: SparkSession, folder: str) -> None:
        # Stage first, because the DataFrame may read from the table being overwritten.
        OutputFolder(folder).parquet(TREES_TABLE, stage(self.table))

    def transform(self, df: DataFrame) -> DataFrame:
        votes = (
            array(map_rows(subforest.walk, self.features, "double") * subforest.n_trees)
            for subforest in self.parts()
        )
        votes_df = sum_array_columns(df, votes, "_votes")
        return with_predictions_from_probability(
            votes_df, col("_votes")[0] / self.n_trees
        ).drop("_votes")


AnyForest = Forest | LargeForest


def load_forest(spark: SparkSession, folder: str, features: Sequence[str]) -> AnyForest:
    """Load a saved forest, collecting it into memory if it is small enough."""
    nodes_df = read_table(spark, folder, TREES_TABLE)
    if nodes_df.count() > NODES_IN_MEMORY:
        return LargeForest(tuple(features), nodes_df)
    return Forest(features, nodes_df.toArrow())


def sum_array_columns(
    df: DataFrame, terms: Iterable[Column], output_col: str
) -> DataFrame:
    """Add a column with the element-wise sum of array columns that each embed part of a model.

    The running sum is checkpointed between terms so that no query plan holds more than one part.
    A streaming DataFrame cannot be checkpointed, so its plan holds them all.
    """
    terms = iter(terms)
    df = df.withColumn(output_col, next(terms))
    for term in terms:
        df = (df if df.isStreaming else checkpoint(df)).withColumn("_term", term)
        df = df.withColumn(
            output_col, zip_with(output_col, "_term", lambda a, b: a + b)
        ).drop("_term")
    return df


def score_pruned_forests(
    df: DataFrame, forest: AnyForest, specs: Sequence[PruningSpec], index_col: str
) -> DataFrame:
    """Score each row once per pruning spec, recording the spec's index in ``index_col``."""
    votes = (
        map_rows(
            partial(subforest.votes_by_cut, specs), forest.features, "array<double>"
        )
        for subforest in forest.parts()
    )
    exploded_votes = posexplode_outer("_votes").alias(index_col, "_sum")
    exploded_df = sum_array_columns(df, votes, "_votes").select("*", exploded_votes)
    n_trees = lit([min(spec.n_trees, forest.n_trees) for spec in specs])[col(index_col)]
    return with_predictions_from_probability(exploded_df, col("_sum") / n_trees).drop(
        "_votes", "_sum"
    )

"""Builders for small synthetic test datasets."""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame

from tabscore.models.forest import NODE_COLUMNS
from tabscore.spec import TableSpec

SHOP_SPEC = TableSpec(
    keys=("id",),
    measures=("stock", "staff", "noise", "daily_sales"),
    categories=("kind",),
    withheld=(),
    notes=(),
)
SHOP_SCHEMA = "id bigint, stock double, staff double, noise double, daily_sales double, kind string"


def make_shop_rows(n_rows: int, seed: int = 0) -> list[tuple]:
    """Generate shops whose sales depend on stock, staff and kind.

    Some rows contain missing values or padded strings.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for row_id in range(n_rows):
        stock, staff, noise, residual = rng.normal(size=4).tolist()
        kind = ("kiosk", " mall ", "mall", None)[rng.integers(4)]
        sales = (
            4500
            + 2000 * stock
            + 1000 * staff
            + 1000 * (kind == "kiosk")
            + 300 * residual
        )
        missing_value = (None, float("nan"))[row_id % 2]
        rows.append(
            (
                row_id,
                stock,
                staff,
                missing_value if row_id % 17 == 0 else noise,
                sales,
                kind,
            )
        )
    return rows


def make_random_forest_nodes(
    features: list[str], n_trees: int, depth: int, seed: int = 0
) -> list[dict]:
    """Generate unbalanced trees with repeated split features. The first tree is a single leaf."""
    rng, nodes = np.random.default_rng(seed), []

    def build_subtree(tree_no: int, node_no: int, level: int) -> tuple[int, int]:
        is_leftmost = node_no == 1 << level
        is_leaf = (
            tree_no == 1 or level == depth or (not is_leftmost and rng.random() < 0.45)
        )
        if is_leaf:
            n_rows = int(rng.integers(1, 30))
            split = ("", 0.0)
            counts = (n_rows, int(rng.integers(0, n_rows + 1)))
        else:
            child_counts = [
                build_subtree(tree_no, 2 * node_no + side, level + 1) for side in (0, 1)
            ]
            split = (str(rng.choice(features)), float(rng.integers(-2, 3)) / 2)
            counts = tuple(map(sum, zip(*child_counts)))
        nodes.append(
            dict(zip(NODE_COLUMNS, (tree_no, node_no, is_leaf, *split, *counts)))
        )
        return counts

    for tree_no in range(1, n_trees + 1):
        build_subtree(tree_no, 1, 0)
    return nodes


def make_forest_value_function(
    nodes: list[dict],
) -> Callable[[Mapping[str, float]], float]:
    """Return a function that computes the forest's expected probability given a feature subset.

    At a split on any other feature, the branches are averaged, weighted by row count.
    """
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}

    def evaluate_node(
        tree_no: int, node_no: int, known_features: Mapping[str, float]
    ) -> float:
        node = nodes_by_id[tree_no, node_no]
        if node["is_leaf"]:
            return node["n_positive"] / node["n_rows"]
        if node["feature"] in known_features:
            goes_right = known_features[node["feature"]] > node["threshold"]
            return evaluate_node(tree_no, 2 * node_no + goes_right, known_features)
        return sum(
            evaluate_node(tree_no, child, known_features)
            * nodes_by_id[tree_no, child]["n_rows"]
            / node["n_rows"]
            for child in (2 * node_no, 2 * node_no + 1)
        )

    trees = {tree_no for tree_no, _ in nodes_by_id}
    return lambda known_features: sum(
        evaluate_node(tree_no, 1, known_features) for tree_no in trees
    ) / len(trees)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by the first column."""
    return sorted(map(tuple, df.collect()), key=lambda row: row[0])

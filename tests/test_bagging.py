import numpy as np
import pytest

from tabscore.models import bagging
from tabscore.models.forest import LargeForest
from tabscore.models.histograms import bin_examples
from tabscore.models.learners import DecisionTree, RandomForest
from tabscore.models.model import prepare_examples
from tests.builders import SHOP_SCHEMA, SHOP_SPEC, make_shop_rows


@pytest.fixture(scope="module")
def examples(table):
    labeled_df = SHOP_SPEC.label.apply(table(SHOP_SCHEMA, make_shop_rows(2000)))
    return prepare_examples(labeled_df, SHOP_SPEC)[1].arranged()


def test_binning_uses_one_byte_per_feature_value(examples):
    blocks = bin_examples(examples, seed=1)[1]
    assert blocks.map(lambda block: block.values.nbytes).sum() == 2000 * len(
        examples.features
    )


def test_single_tree_without_sampling_matches_mllib(examples, monkeypatch):
    monkeypatch.setattr("tabscore.models.histograms._ROWS_PER_BLOCK", 300)
    tree = RandomForest(1, 7, 12, "all", bootstrap=False).fit(examples)
    matrix = np.array(examples.rows.select(*examples.features).collect())
    assert tree.depth == 7 and tree.n_rows[0] == 2000
    # Compare sorted scores because MLlib breaks ties between symmetric splits by rounding error.
    expected = np.sort(DecisionTree(7, 12).fit(examples).walk(matrix))
    assert np.sort(tree.walk(matrix)) == pytest.approx(expected)


def test_bootstrap_sample_varies_by_tree_and_is_consistent_across_levels(examples):
    forest = RandomForest(n_trees=30, max_depth=6).fit(examples)
    sample_sizes = forest.n_rows[forest.roots]
    is_internal = ~forest.is_leaf
    assert (
        sample_sizes.mean() == pytest.approx(2000, rel=0.02)
        and 25 < sample_sizes.std() < 70
    )
    for counts in (forest.n_rows, forest.n_positive):
        assert (
            counts[is_internal]
            == counts[forest.left[is_internal]] + counts[forest.left[is_internal] + 1]
        ).all()


def test_forest_is_independent_of_memory_limit_and_task_count(examples, monkeypatch):
    expected = RandomForest(n_trees=5).fit(examples).nodes()
    monkeypatch.setattr(bagging, "NODES_IN_MEMORY", 50)
    monkeypatch.setattr(bagging, "_COUNTS_WORTH_A_TASK", 5000)
    forest = RandomForest(n_trees=5, histogram_mb=0).fit(examples)
    assert isinstance(forest, LargeForest) and next(forest.parts()).nodes() == expected


def test_forest_without_splits_predicts_positive_rate(examples):
    forest = RandomForest(n_trees=2, max_depth=0, bootstrap=False).fit(examples)
    assert forest.value.tolist() == [examples.n_positive / 2000] * 2

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from tabscore.models import boosting
from tabscore.models.learners import GradientBoosting
from tabscore.models.mllib import BoostedTreesModel
from tabscore.models.model import Model, prepare_examples
from tabscore.plans.training import save_and_reload_model
from tests.builders import SHOP_SCHEMA, SHOP_SPEC, make_shop_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def prepared(table):
    labeled_df = SHOP_SPEC.label.apply(table(SHOP_SCHEMA, make_shop_rows(1500)))
    features, examples = prepare_examples(labeled_df, SHOP_SPEC)
    return features, examples.arranged()


def test_boosting_scores_match_saved_mllib_model(spark, prepared, tmp_path):
    features, examples = prepared
    gbt_model = GBTClassifier(maxIter=12, stepSize=0.1, maxDepth=3).fit(
        examples.vectors()
    )
    reference_model = Model(features, BoostedTreesModel(gbt_model, examples.features))
    reference_model = save_and_reload_model(
        spark, reference_model, str(tmp_path)
    ).classifier
    actual, expected = (
        np.array(
            collect_sorted_tuples(
                model.transform(examples.rows).select("id", "probability")
            )
        )
        for model in (GradientBoosting(n_trees=12).fit(examples), reference_model)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_trees_are_independent_of_block_size_and_margin_update_interval(
    prepared, monkeypatch
):
    expected = GradientBoosting(n_trees=5).fit(prepared[1]).steps.nodes()
    monkeypatch.setattr("tabscore.models.histograms._ROWS_PER_BLOCK", 200)
    monkeypatch.setattr("tabscore.models.boosting._TREES_PER_UPDATE", 2)
    assert GradientBoosting(n_trees=5).fit(prepared[1]).steps.nodes() == expected


def test_histograms_below_root_aggregate_at_most_half_the_rows(
    spark, prepared, monkeypatch
):
    n_aggregated = spark.sparkContext.accumulator(0)
    original_histogram = boosting._histogram

    def histogram_spy(*args):
        for sums in original_histogram(*args):
            n_aggregated.add(int(sums[0, 0].sum()))
            yield sums

    monkeypatch.setattr(boosting, "_histogram", histogram_spy)
    trees = GradientBoosting(n_trees=1, max_depth=3).fit(prepared[1]).steps
    assert trees.depth == 3 and trees.n_rows[trees.is_leaf].sum() == 1500
    assert 1500 < n_aggregated.value <= 1500 + 750 + 750


@pytest.mark.parametrize("n_features", [1, 4, 5])
def test_histogram_subtraction_matches_direct_aggregation(
    prepared, monkeypatch, n_features
):
    examples = replace(prepared[1], features=prepared[1].features[:n_features])
    learner = GradientBoosting(n_trees=2, max_depth=4, min_leaf_rows=100)
    expected = learner.fit(examples).steps.nodes()
    monkeypatch.setattr(boosting, "_HISTOGRAM_MB", 0)
    assert learner.fit(examples).steps.nodes() == expected

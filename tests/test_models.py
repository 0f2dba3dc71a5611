import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, expr, lit

from tabscore.models import learners
from tabscore.models.classifier import Examples, with_feature_vector
from tabscore.models.forest import PruningSpec, Forest, score_pruned_forests
from tabscore.models.mllib import export_forest
from tabscore.models.model import Model, prepare_examples, train
from tabscore.operators.ordering import add_row_index
from tabscore.plans import training
from tabscore.plans.evaluation import with_actual_label
from tabscore.sources.feature_store import save_features
from tests import optimisers
from tests.builders import (
    SHOP_SCHEMA,
    SHOP_SPEC,
    make_forest_value_function,
    make_random_forest_nodes,
    make_shop_rows,
)

FAST_LEARNERS = [
    learners.RandomForest(n_trees=15),
    learners.DecisionTree(),
    learners.GradientBoosting(n_trees=6),
    learners.LogisticRegression(),
    learners.LinearSvm(max_iterations=10),
    learners.NaiveBayes(),
    learners.NeuralNetwork(hidden_layers=(4,), max_iterations=15),
]


@pytest.fixture(scope="module")
def shops(table):
    return table(SHOP_SCHEMA, make_shop_rows(600))


@pytest.fixture(scope="module")
def prepared(shops):
    features, examples = prepare_examples(SHOP_SPEC.label.apply(shops), SHOP_SPEC)
    return features, examples.arranged()


def as_arrays(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix with a leading intercept column, and the labels as -1 and 1."""
    values = np.array(
        examples.rows.select(lit(1), *examples.features, "actual").collect()
    )
    return values[:, :-1], 2 * values[:, -1] - 1


@pytest.mark.parametrize("learner", FAST_LEARNERS, ids=lambda learner: learner.name)
def test_model_predicts_new_rows_and_round_trips_through_save(
    spark, table, prepared, tmp_path, learner
):
    features, examples = prepared
    assert "daily_sales" not in features.names
    model = Model(features, learner.fit(examples), learner)
    edge_case_rows = [
        (-1, None, None, None, None, "never seen"),
        (-2, 1e12, -1e12, 0.0, 0.0, ""),
    ]
    test_df = with_actual_label(
        table(SHOP_SCHEMA, make_shop_rows(300, seed=1) + edge_case_rows), SHOP_SPEC
    )
    scored_rows = sorted(model.score(test_df).collect())
    assert np.mean([row.prediction == row.actual for row in scored_rows]) > 0.85
    assert all(math.isfinite(row.score) for row in scored_rows)

    reloaded = training.save_and_reload_model(spark, model, str(tmp_path))
    assert sorted(reloaded.score(test_df).collect()) == scored_rows
    assert reloaded.learner == learner


def test_naive_bayes_score_is_finite_for_outliers_and_null_for_unseen_categories(
    table, prepared
):
    model = Model(prepared[0], learners.NaiveBayes().fit(prepared[1]))
    rows = [(1, 1e300, -1e300, 0.0, 0.0, "mall"), (2, 0.0, 0.0, 0.0, 0.0, "never seen")]
    scored_df = model.classifier.transform(
        model.features.apply(table(SHOP_SCHEMA, rows))
    )
    outlier_row, unseen_row = sorted(scored_df.collect())
    assert (
        math.isfinite(outlier_row.score)
        and unseen_row.score is None
        and unseen_row.prediction is None
    )


def test_loading_partially_saved_model_raises(spark, prepared, tmp_path):
    features, examples = prepared
    Model(features, learners.NaiveBayes().fit(examples)).save(spark, str(tmp_path))
    save_features(spark, features, str(tmp_path))
    with pytest.raises(ValueError, match="only partly saved"):
        Model.load(spark, str(tmp_path))


def test_single_class_training_data_yields_constant_model(prepared):
    positives = prepared[1].where(col("actual") == 1)
    scored_df = learners.NeuralNetwork().fit(positives).transform(positives.rows)
    assert scored_df.select("probability", "prediction").distinct().collect() == [
        (1.0, 1)
    ]


def test_logistic_regression_converges_to_minimum_objective(prepared):
    x, y = as_arrays(prepared[1])
    minimum = optimisers.logistic_objective(
        x, y, optimisers.solve_logistic_weights(x, y, 10), 10
    )
    model = learners.LogisticRegression(c=10).fit(prepared[1])
    assert model.objective(prepared[1].rows, 10) == pytest.approx(minimum, rel=1e-6)


def test_linear_svm_converges_within_one_percent_of_minimum_objective(prepared):
    x, y = as_arrays(prepared[1])
    minimum = optimisers.hinge_objective(x, y, optimisers.solve_hinge_weights(x, y))
    model = learners.LinearSvm().fit(prepared[1])
    assert model.objective(prepared[1].rows, 1) == pytest.approx(minimum, rel=0.01)


def test_decision_tree_predicts_leaf_positive_rate(prepared):
    scored_df = learners.DecisionTree().fit(prepared[1]).transform(prepared[1].rows)
    leaves = scored_df.groupBy("probability").avg("actual").collect()
    assert 2 < len(leaves) <= 32
    assert all(
        probability == pytest.approx(positive_rate)
        for probability, positive_rate in leaves
    )


@pytest.mark.parametrize("nodes_in_memory", [10**6, 200])
def test_exported_forest_scores_match_mllib(
    spark, prepared, monkeypatch, nodes_in_memory
):
    for module in ("forest", "mllib"):
        monkeypatch.setattr(
            f"tabscore.models.{module}.NODES_IN_MEMORY", nodes_in_memory
        )
    examples = prepared[1]
    mllib_model = RandomForestRegressor(numTrees=5, maxDepth=8, seed=1).fit(
        examples.vectors()
    )
    reference_df = mllib_model.transform(
        with_feature_vector(examples.rows, examples.features)
    ).selectExpr(*examples.features, "prediction AS expected")
    scored_df = export_forest(spark, mllib_model, examples.features).transform(
        reference_df
    )
    assert scored_df.selectExpr("max(abs(probability - expected))").first()[0] < 1e-12


def test_pruning_limits_tree_count_and_depth():
    nodes = make_random_forest_nodes(["a", "b"], n_trees=6, depth=7)
    truncated_nodes = [
        n | {"is_leaf": n["is_leaf"] or n["node_no"] >= 8}
        for n in nodes
        if n["tree_no"] <= 4
    ]
    matrix = np.random.default_rng(0).normal(size=(40, 2))
    pruned = Forest(["a", "b"], pa.Table.from_pylist(nodes)).pruned(
        PruningSpec(n_trees=4, max_depth=3)
    )
    expected = [
        make_forest_value_function(truncated_nodes)({"a": a, "b": b})
        for a, b in matrix.tolist()
    ]
    assert pruned.walk(matrix) == pytest.approx(expected)


def test_score_pruned_forests_matches_individually_pruned_forests(table):
    forest = Forest(
        ["a", "b"],
        pa.Table.from_pylist(make_random_forest_nodes(["a", "b"], n_trees=6, depth=7)),
    )
    pruning_specs = [PruningSpec(2, 0), PruningSpec(4, 3), PruningSpec(9, 9, 80)]
    matrix = np.random.default_rng(0).normal(size=(30, 2))
    df = table("id int, a double, b double", zip(range(30), *matrix.T))
    scored_rows = (
        score_pruned_forests(df, forest, pruning_specs, "cut")
        .orderBy("cut", "id")
        .collect()
    )
    expected = np.hstack([forest.pruned(spec).walk(matrix) for spec in pruning_specs])
    assert [row.probability for row in scored_rows] == pytest.approx(expected)
    pruned_by_size = forest.pruned(pruning_specs[-1])
    assert (
        pruned_by_size.n_rows[~pruned_by_size.is_leaf].min()
        >= 80
        > forest.n_rows[~forest.is_leaf].min()
    )


def test_forest_is_independent_of_core_count(spark, table, tmp_path, monkeypatch):
    table(SHOP_SCHEMA, make_shop_rows(30_000)).repartition(6).write.parquet(
        str(tmp_path / "shops")
    )
    forests = []
    for n_cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        session = spark.newSession()
        for conf_key in ("leafNodeDefaultParallelism", "shuffle.partitions"):
            session.conf.set(f"spark.sql.{conf_key}", n_cores)
        labeled_df = SHOP_SPEC.label.apply(
            session.read.parquet(str(tmp_path / "shops"))
        )
        forests.append(
            train(labeled_df, SHOP_SPEC, learners.RandomForest(n_trees=4)).classifier
        )
    first, second = forests
    assert first.nodes().drop_columns("threshold") == second.nodes().drop_columns(
        "threshold"
    )
    assert first.threshold == pytest.approx(second.threshold, abs=1e-12)


def test_forest_rejects_splits_on_unknown_features():
    with pytest.raises(ValueError, match="splits on a feature that the list lacks"):
        Forest(
            ["a"],
            pa.Table.from_pylist(
                make_random_forest_nodes(["a", "b"], n_trees=3, depth=4)
            ),
        )


def test_forest_is_independent_of_input_partitioning(prepared):
    df = add_row_index(prepared[1].rows, prepared[1].features, "id")
    first, second = (
        learners.RandomForest(n_trees=4).fit(
            Examples(input_df, ("id",), ("stock",)).arranged()
        )
        for input_df in (df, df.repartition(5))
    )
    assert first.nodes() == second.nodes()


def test_out_of_fold_scores_have_no_label_leakage(spark, shops, tmp_path):
    random_label_df = shops.withColumn(
        "daily_sales", expr("double(pmod(hash(id), 10000))")
    )
    overfitting_learner = learners.DecisionTree(max_depth=14)
    scores_df = training.cross_validate(
        spark, random_label_df, str(tmp_path), overfitting_learner, SHOP_SPEC, n_folds=2
    )
    assert scores_df.count() == 600
    assert spark.read.json(str(tmp_path / "mean_metrics")).first().roc_auc < 0.6


def test_learners_are_evaluated_on_all_test_rows_with_single_class_data(
    spark, shops, tmp_path
):
    single_class_df = shops.withColumn("daily_sales", lit(0.0))
    results_df = training.compare_learners(
        spark, single_class_df, str(tmp_path), spec=SHOP_SPEC
    )
    assert (
        results_df.select("n_samples", "accuracy", "roc_auc").collect()
        == [(120, 1.0, None)] * 7
    )


def test_learners_are_compared_on_the_same_test_set(spark, shops, tmp_path):
    candidates = [learners.NaiveBayes(), learners.DecisionTree()]
    results = training.compare_learners(
        spark, shops, str(tmp_path), candidates, SHOP_SPEC
    ).collect()
    assert {row.model_name for row in results} == {"naive_bayes", "decision_tree"}
    assert len({row.tp + row.fn for row in results}) == 1
    assert all(row.n_samples == 120 and row.roc_auc > 0.85 for row in results)

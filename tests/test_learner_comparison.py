import pytest

from tabscore.models.classifier import Examples
from tabscore.models.learners import (
    DecisionTree,
    LogisticRegression,
    NaiveBayes,
    NeuralNetwork,
)
from tabscore.plans.training import compare_learners, fit_models
from tests.builders import SHOP_SCHEMA, SHOP_SPEC, make_shop_rows
from tests.work import count_jobs


def test_comparison_with_neural_network_runs_bounded_number_of_jobs(
    spark, table, tmp_path
):
    shops_df, results = table(SHOP_SCHEMA, make_shop_rows(12_000)), []
    shops_df = shops_df.withColumn(
        "daily_sales", shops_df.daily_sales + 3000 * shops_df.stock * shops_df.staff
    )

    def run_comparison() -> None:
        candidates = [NeuralNetwork(), NaiveBayes()]
        results.extend(
            compare_learners(
                spark, shops_df, str(tmp_path), candidates, SHOP_SPEC
            ).collect()
        )

    assert 0 < count_jobs(spark, run_comparison) < 300
    auc_by_model = {row.model_name: row.roc_auc for row in results}
    assert auc_by_model["neural_network"] > 0.98 > auc_by_model["naive_bayes"]


@pytest.mark.parametrize("job", [compare_learners, fit_models])
def test_feature_vectors_are_cached_across_learners_then_unpersisted(
    spark, table, tmp_path, monkeypatch, job
):
    calls, original_vectors = [], Examples.vectors

    def vectors_spy(examples: Examples):
        calls.append((examples.rows, examples.rows.storageLevel.useMemory))
        return original_vectors(examples)

    monkeypatch.setattr(Examples, "vectors", vectors_spy)
    candidates = [LogisticRegression(), DecisionTree()]
    job(
        spark,
        table(SHOP_SCHEMA, make_shop_rows(300)),
        str(tmp_path),
        candidates,
        SHOP_SPEC,
    )
    assert [was_cached for _, was_cached in calls] == [True, True]
    for df, _ in calls:
        assert "vector" in dict(df.dtypes).values() and not df.storageLevel.useMemory

"""Check saved models, tree tuning and CSV exports against independent reference computations."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabscore.models import learners
from tabscore.models.regression import fit_least_squares
from tabscore.operators.sampling import stratified_folds
from tabscore.plans import training
from tabscore.queries.evaluation import export_to_evaluation_job
from tabscore.queries.statements import load_statements
from tabscore.spec import SURVEYS
from tests.builders import SHOP_SCHEMA, SHOP_SPEC, make_shop_rows
from tests.comparison import assert_same_rows, rank_sum_auc, run_sql

STATEMENTS = load_statements()
PREDICTORS = list(SURVEYS.predictors().answers)
FAST_LEARNERS = (
    learners.LogisticRegression(max_iterations=15),
    learners.LinearSvm(max_iterations=8),
    learners.GradientBoosting(n_trees=3),
    learners.RandomForest(n_trees=4, max_depth=12),
)


@pytest.fixture(scope="module")
def shops(table):
    return table(SHOP_SCHEMA, make_shop_rows(600))


@pytest.fixture(scope="module")
def applicants(table):
    """300 shops, plus 20 duplicate rows and one shop with a category unseen in training."""
    rows = make_shop_rows(300, seed=1)
    return table(
        SHOP_SCHEMA, [*rows, *rows[:20], (-1, 0.0, 0.0, 0.0, 9e3, "never seen")]
    )


@pytest.fixture(scope="module")
def models(spark, shops, tmp_path_factory) -> list[str]:
    output_dir = str(tmp_path_factory.mktemp("models"))
    return training.fit_models(spark, shops, output_dir, FAST_LEARNERS, SHOP_SPEC)


def read_json_output(directory: Path) -> pd.DataFrame:
    lines = (
        line
        for file in directory.glob("part-*")
        for line in file.read_text().splitlines()
    )
    return pd.DataFrame(map(json.loads, lines))


@pytest.mark.parametrize("n_rows", [1, 3, 40])
def test_least_squares_returns_minimum_norm_solution(table, n_rows):
    a, b, c, noise = np.random.default_rng(0).normal(size=(4, n_rows))
    x = np.column_stack([a, 3 * a, 1e4 * b, c, np.full(n_rows, 0.1)])
    y = 7 + 2 * a - b + noise
    schema = ", ".join(f"{name} double" for name in "abcdey")
    model = fit_least_squares(
        table(schema, np.column_stack([x, y]).tolist()), "abcde", "y"
    )
    expected = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    assert list(model.weights.values()) == pytest.approx(expected, rel=1e-6, abs=1e-9)
    assert model.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ expected)


def test_fit_estimate_returns_none_when_all_targets_are_missing(spark, table, tmp_path):
    no_target_df = table(
        SHOP_SCHEMA, [(1, 1.0, 1.0, 1.0, None, "a"), (2, 0.0, 0.0, 0.0, np.nan, "b")]
    )
    assert training.fit_estimate(spark, no_target_df, str(tmp_path), SHOP_SPEC) is None


def test_csv_round_trip_preserves_remarks_labels_and_scores(spark, small_tables):
    actual = export_to_evaluation_job(spark, small_tables).toArrow()
    compared_cols = ["survey_id", "remarks", "qualified_status"]
    expected = run_sql(STATEMENTS["labelled_csv_export"], small_tables)
    assert_same_rows(actual.select(compared_cols), expected.select(compared_cols))

    pdf = actual.to_pandas()
    scored_pdf = pdf.dropna(subset="probability")
    (expected_metrics,) = run_sql(
        STATEMENTS["model_evaluation_job"], small_tables
    ).to_pylist()
    assert (pdf.split == "test").sum() == -(-len(pdf) // 5)
    assert (
        pdf.prediction.isna().sum()
        == len(pdf) - len(scored_pdf)
        == expected_metrics["n_unscorable"]
    )
    accuracy = (scored_pdf.prediction == scored_pdf.qualified_status).mean()
    auc = rank_sum_auc(scored_pdf.qualified_status, scored_pdf.probability)
    assert (accuracy, auc) == pytest.approx(
        (expected_metrics["accuracy"], expected_metrics["roc_auc"])
    )

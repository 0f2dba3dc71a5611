"""Test the guarantees of queries that have no SQL equivalent, using the sample tables."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabscore.models.forest import Forest
from tabscore.models.model import Model
from tabscore.operators.sampling import allocate_test_counts
from tabscore.operators.statistics import QUARTILES
from tabscore.queries import (
    evaluation,
    explanation,
    features,
    ingestion,
    statistics,
    training,
)
from tabscore.queries.statements import load_statements
from tabscore.spec import SURVEYS
from tests.comparison import assert_same_rows, rank_sum_auc, run_sql

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def run(spark, small_tables):
    return lambda query: query(spark, small_tables).toArrow().to_pandas()


@pytest.fixture(scope="module")
def stated(small_tables):
    """Return a function that runs a query's reference SQL by name, or a raw SQL string."""
    return lambda name_or_sql: run_sql(
        STATEMENTS.get(name_or_sql, name_or_sql), small_tables
    ).to_pandas()


@pytest.fixture(scope="module")
def shapley(run) -> pd.DataFrame:
    return run(explanation.tree_contributions)


@pytest.fixture(scope="module")
def probabilities(stated) -> pd.Series:
    return (
        stated("batch_scoring_job").set_index("application_id").probability.sort_index()
    )


def test_ingest_job_labels_and_splits_complete_records(run, stated):
    ingested = run(ingestion.survey_ingest_job)
    records = stated("survey_csv_scan")
    complete = records.dropna(subset=SURVEYS.answers).reset_index(drop=True)
    assert_same_rows(pa.table(ingested[records.columns]), pa.table(complete))
    assert (ingested.qualified_status == (ingested.daily_sales >= 5000)).all()
    test_counts = allocate_test_counts(Counter(ingested.qualified_status), 0.2)
    assert Counter(ingested[ingested.split == "test"].qualified_status) == test_counts


def test_split_reports_test_row_count_per_class(run):
    split = run(ingestion.stratified_split)
    test_counts = (
        (split.split == "test").groupby(split.qualified_status).transform("sum")
    )
    assert (test_counts == split.class_test_rows).all()
    assert (split.split == "test").sum() == math.ceil(len(split) / 5)


def test_sample_is_numbered_by_id(run, stated):
    sample = run(ingestion.sample_rows).sort_values("survey_id")
    assert sample.sample_no.tolist() == list(range(1, 101))
    assert set(sample.n_surveys) == {len(stated("row_index"))}


def test_approx_distinct_payers_is_exact_for_small_businesses(run, stated):
    joined = run(features.distinct_payers_approx).merge(stated("ledger_rollups"))
    assert len(joined) > 100 and (joined.approx_payers == joined.n_payers).all()


def test_approx_quartiles_are_within_rank_tolerance(run, stated):
    surveys = stated("labelled_csv_export").fillna({"business_type": "missing"})
    for row in run(statistics.quartiles_approx).itertuples():
        values = surveys.loc[
            surveys.business_type == row.business_type, row.field_name
        ].dropna()
        assert row.n_values == len(values)
        for name, quantile in QUARTILES.items():
            estimate = getattr(row, name)
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            tolerance = len(values) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_monthly_auc_is_close_to_pairwise_auc(run, stated):
    log = stated(
        "SELECT *, date_trunc('month', scored_at)::DATE AS month FROM prediction_log"
    )
    log = log.dropna(subset="probability").merge(stated("stratified_folds"))
    estimates = (
        run(evaluation.roc_auc_approx)
        .set_index(["model_name", "month_start"])
        .approx_auc
    )
    for group, rows in log.groupby(["model_name", "month"]):
        positives, negatives = (
            rows.probability[rows.qualified_status == c].to_numpy() for c in (1, 0)
        )
        signs = np.sign(np.subtract.outer(positives, negatives))
        exact_auc = (signs.mean() + 1) / 2 if signs.size else np.nan
        assert estimates[group] == pytest.approx(exact_auc, abs=0.002, nan_ok=True)


def test_mutual_information_estimators_rank_label_source_first(run, stated):
    knn_scores = run(statistics.mutual_information_neighbours).set_index("field_name")
    binned_scores = stated("mutual_information").set_index("field_name")
    assert (
        knn_scores.score_rank["daily_sales"]
        == binned_scores.score_rank["daily_sales"]
        == 1
    )
    assert (knn_scores.score - binned_scores.score).abs().max() < 0.1


def test_knn_classification_matches_brute_force(run, stated):
    feature_cols = list(SURVEYS.predictors().measures)
    surveys = stated("survey_transform_job").set_index("survey_id").sort_index()
    exact = run(training.knn_classify).set_index("application_id")
    approx = run(training.knn_classify_approx).set_index("application_id")
    hits = []
    for application_id, point in (
        stated("transform_new_rows")
        .set_index("application_id")[feature_cols]
        .iterrows()
    ):
        distances = ((surveys[feature_cols] - point) ** 2).sum(axis=1) ** 0.5
        nearest = distances.nsmallest(5)
        assert exact.farthest_distance[application_id] == pytest.approx(nearest.max())
        assert (
            exact.probability[application_id]
            == surveys.qualified_status[nearest.index].mean()
        )
        hits += list(distances[approx.neighbour_ids[application_id]] <= nearest.max())
    assert np.mean(hits) >= 0.9


def test_contributions_sum_to_predicted_probability(run, shapley, probabilities):
    for contributions in (shapley, run(explanation.background_contributions)):
        totals = (
            contributions.groupby("application_id").contribution.sum()
            + contributions.base_value[0]
        )
        assert totals.to_dict() == pytest.approx(probabilities.to_dict(), abs=1e-12)


def test_explanation_job_ranks_by_mean_absolute_contribution(run, shapley):
    means = (
        shapley.contribution.abs()
        .groupby(shapley.feature)
        .mean()
        .sort_values(ascending=False)
    )
    ranked = run(explanation.explanation_job).sort_values("importance_rank")
    assert ranked.feature.tolist() == means.index.tolist()
    assert ranked.mean_abs_contribution.tolist() == pytest.approx(means.tolist())


def test_decline_reasons_cover_only_declined_applications(run, shapley, probabilities):
    scored = shapley.join(probabilities, on="application_id").sort_values(
        "contribution"
    )
    adverse = scored[(scored.probability <= 0.5) & (scored.contribution < -1e-9)]
    adverse = adverse.assign(reason_no=adverse.groupby("application_id").cumcount() + 1)
    reasons = run(explanation.decline_reasons)
    expected = adverse[adverse.reason_no <= 3][reasons.columns].reset_index(drop=True)
    assert_same_rows(pa.table(reasons), pa.table(expected))


def test_permutation_importance_baseline_matches_evaluation_accuracy(run, stated):
    importances = run(explanation.permutation_importance)
    metrics = stated("model_evaluation_job")
    assert len(importances) == 20 and set(importances.n_samples) == set(
        metrics.n_samples
    )
    assert importances.baseline_accuracy.tolist() == pytest.approx(
        [metrics.accuracy[0]] * 20
    )
    assert importances.importance.tolist() == pytest.approx(
        importances.drops.map(np.mean).tolist()
    )


def test_local_surrogate_weights_are_close_to_large_sample_fit(
    spark, small_tables, run, stated
):
    forest = Model.load(spark, small_tables, Forest).classifier
    rows = stated("align_model_features").query("scorable")
    matrix = np.stack(rows.features)
    rng = np.random.default_rng(0)
    samples = np.column_stack([rng.choice(values, 100_000) for values in matrix.T])
    edges = np.quantile(matrix, [0.25, 0.5, 0.75], axis=0).T
    scores = forest.walk(samples)
    quartiles, sample_quartiles = (
        (values[..., None] > edges).sum(axis=-1) for values in (matrix, samples)
    )

    actual = (
        run(explanation.local_surrogate)
        .set_index(["application_id", "feature"])
        .sort_index()
    )
    for application_id, row_quartiles in zip(rows.application_id, quartiles):
        design_matrix = np.column_stack(
            [sample_quartiles == row_quartiles, np.ones(len(samples))]
        )
        weighted = design_matrix.T * np.exp(
            design_matrix.sum(axis=1) / (1.125 * len(row_quartiles))
        )
        expected_weights = np.linalg.solve(weighted @ design_matrix, weighted @ scores)[
            :-1
        ]
        result = actual.loc[application_id].loc[list(forest.features)]
        match_rate = (quartiles == row_quartiles).mean(axis=0)
        assert result.quartile.tolist() == row_quartiles.tolist()
        assert (
            abs(result.weight - expected_weights)
            * np.sqrt(match_rate * (1 - match_rate))
        ).max() < 0.015


@pytest.mark.parametrize(
    ("query", "least_area"),
    [(training.train_random_forest, 0.86), (training.train_on_ledger_features, 0.78)],
)
def test_default_forests_meet_minimum_holdout_auc(
    spark, medium_tables, query, least_area
):
    holdout = query(spark, medium_tables).where("split = 'test'").toArrow().to_pandas()
    assert rank_sum_auc(holdout.iloc[:, 1], holdout.probability) >= least_area

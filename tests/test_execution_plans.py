"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrame

from tabscore.models.forest import Forest
from tabscore.models.linear import LogisticModel
from tabscore.models.model import Model
from tabscore.plans.training import label_and_split
from tabscore.queries import (
    evaluation,
    explanation,
    features,
    ingestion,
    statistics,
    validation,
)
from tabscore.queries.given import read_deduplicated_applications
from tabscore.sources.tables import read_table
from tabscore.spec import SURVEYS
from tabscore.streaming.aggregates import (
    daily_confusion_counts,
    partition_labels_by_key,
)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("stored_as", "python_steps"), [(Forest, 1), (LogisticModel, 0)]
)
def test_scoring_does_not_shuffle(spark, small_tables, plan, stored_as, python_steps):
    model = Model.load(spark, small_tables, stored_as)
    plan_text = plan(
        model.score(read_table(spark, small_tables, "surveys"), unseen="null")
    )
    assert "Exchange" not in plan_text
    assert plan_text.count("EvalPython") == python_steps


def test_label_and_split_does_not_shuffle(spark, small_tables, plan):
    assert "Exchange" not in plan(
        label_and_split(read_table(spark, small_tables, "surveys"), SURVEYS)
    )


def test_class_distribution_reads_one_column(spark, small_tables, plan):
    plan_text = plan(statistics.class_distribution(spark, small_tables))
    assert re.findall(r"ReadSchema: (\S+)", plan_text) == ["struct<daily_sales:double>"]


def test_rollups_share_one_ledger_scan(spark, small_tables, plan):
    plan_text = plan(features.ledger_rollups(spark, small_tables))
    assert plan_text.count("FileScan parquet [entry_id") == 1
    assert "SortAggregate" not in plan_text[plan_text.index("Expand") :]
    assert plan_text.count("SortAggregate") == 2


def test_deduplication_does_not_sort(spark, small_tables, plan):
    assert "Sort" not in plan(read_deduplicated_applications(spark, small_tables))


def test_prediction_batch_does_not_shuffle_labels(spark, small_tables, plan):
    labels_df = partition_labels_by_key(
        read_table(spark, small_tables, "surveys"), SURVEYS
    )
    predictions_df = read_table(spark, small_tables, "prediction_log")
    plan_text = plan(daily_confusion_counts(predictions_df, labels_df, SURVEYS.keys))
    labels_df.unpersist()
    assert (
        "Exchange"
        not in plan_text[
            plan_text.index("FileScan") : plan_text.index("InMemoryTableScan")
        ]
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.row_index,
        ingestion.stratified_folds,
        ingestion.survey_csv_scan,
        validation.duplicate_surveys,
        features.combine_features,
        evaluation.roc_curve,
    ],
)
def test_row_level_queries_stay_distributed_and_in_the_jvm(
    spark, small_tables, plan, query
):
    plan_text = plan(query(spark, small_tables))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_text)


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [(explanation.tree_contributions, 1), (explanation.decline_reasons, 2)],
)
def test_model_udfs_are_evaluated_once_per_row(
    spark, small_tables, plan, query, python_steps
):
    assert plan(query(spark, small_tables)).count("compute_batch(") == python_steps

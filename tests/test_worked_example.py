"""Worked example: a CSV file of ten surveys without IDs, with results verifiable by hand."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from tabscore.operators.statistics import describe
from tabscore.plans.training import label_and_split
from tabscore.sources.inputs import load_rows
from tabscore.spec import TableSpec
from tests.builders import collect_sorted_tuples

AGES = [35, 28, 45, 32, 40, 25, 50, 38, 42, 30]
DAILY_SALES = [6000, 4000, 7500, 4800, 5500, 3000, 8000, 5200, 6500, 4200]
SPEC = TableSpec(measures=("age", "daily_sales"), categories=())


@pytest.fixture(scope="module")
def surveys(spark, tmp_path_factory) -> DataFrame:
    path = tmp_path_factory.mktemp("example") / "surveys.csv"
    lines = [
        "age,daily_sales",
        *(f"{age},{sales}" for age, sales in zip(AGES, DAILY_SALES)),
    ]
    path.write_text("\n".join(lines) + " ")
    return load_rows(spark, str(path), SPEC)


def test_rows_are_numbered_and_labelled_in_file_order(surveys):
    labels = collect_sorted_tuples(surveys.select("survey_id", SPEC.label.column()))
    assert labels == list(enumerate([1, 0, 1, 0, 1, 0, 1, 1, 1, 0]))
    assert surveys.columns == ["age", "daily_sales", "survey_id"]


def test_split_holds_out_one_survey_per_class(surveys):
    counts = Counter(
        (row.split, row.qualified_status)
        for row in label_and_split(surveys, SPEC).collect()
    )
    assert counts == {("train", 1): 5, ("train", 0): 3, ("test", 1): 1, ("test", 0): 1}

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabscore.operators.cleaning import (
    get_columns_by_type,
    drop_incomplete,
    rename_columns,
)


@pytest.fixture(scope="module")
def dirty(table):
    rows = [
        (1, 4999.0, 100.0, " b"),
        (2, 5000.0, 0.0, "a\t"),
        (3, float("nan"), 50.0, None),
        (4, 5001.0, 10.0, "zzz"),
        (5, 5001.0, 10.0, "zzz "),
    ]
    return table("id int, amount double, stock double, kind string", rows)


def violations(report_df: DataFrame) -> dict:
    return {
        (r.rule, r.field_name): r.violations
        for r in report_df.collect()
        if not r.passed
    }


def test_cleaning_helpers(dirty):
    assert drop_incomplete(dirty).count() == 4
    renamed_df = rename_columns(
        dirty, {"amount": "stock", "stock": "amount", "fax": "phone"}
    )
    assert renamed_df.columns == ["id", "stock", "amount", "kind"]
    assert get_columns_by_type(dirty, NumericType) == ["id", "amount", "stock"]

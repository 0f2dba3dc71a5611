from datetime import date

import numpy as np
import pytest
from tabscore.operators.preparation import fit_encoders, fit_scalers
from tabscore.sources.tables import read_table
from tests.builders import collect_sorted_tuples

AGES = [35.0, 28.0, 45.0, 32.0, 40.0, 25.0, 50.0, 38.0, 42.0, 30.0]


def test_scaling_uses_population_stddev_after_imputation(table):
    rows = [(n, age, 0.1, None) for n, age in enumerate([*AGES, None, float("nan")])]
    df = table("id int, age double, constant double, empty double", rows)
    scaled = np.array(collect_sorted_tuples(fit_scalers(df, df.columns[1:]).apply(df)))
    imputed = np.array([*AGES, 36.5, 36.5])
    assert scaled[:, 1] == pytest.approx((imputed - 36.5) / imputed.std())
    assert not scaled[-2:, 1].any() and not scaled[:, 2:].any()


def test_restore_inverts_scaling_but_not_imputation(table):
    df = table("id int, x double", [(0, 1.0), (1, 4.0), (2, None)])
    scalers = fit_scalers(df, ["x"])
    restored = collect_sorted_tuples(scalers.restore(scalers.apply(df)))
    assert [x for _, x in restored] == pytest.approx([1.0, 4.0, 2.5])


@pytest.fixture(scope="module")
def profiles(table):
    schema = """id int, date_of_birth string, business_start_date string, opening_time string,
        closing_time string, days_open bigint, monthly_sales bigint, inventory_value bigint,
        customer_segments string"""
    rows = [
        (
            1,
            "1990-03-30",
            "2010-03-30",
            "07:30:00",
            "16:30:00",
            7,
            2_700_000,
            900_000,
            "retail ",
        ),
        (2, "soon", "2025-03-28", "22:00:00", "04:00:00", 2, 10, 0, "walk.in trade"),
        (3, *[None] * 8),
    ]
    return table(schema, rows)


def test_large_vocabulary_uses_lookup_join_even_when_others_are_small(spark):
    df = spark.range(1700).selectExpr(
        "string(id) AS many", *(f"'x' AS few{n}" for n in range(7))
    )
    large_encoder, small_encoder, *_ = fit_encoders(df, df.columns)
    assert (
        large_encoder.n_table_codes,
        large_encoder.vocabulary,
        small_encoder.vocabulary,
    ) == (1700, (), ("x",))

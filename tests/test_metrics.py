import math

import numpy as np
import pytest

from tabscore.operators import metrics
from tests.builders import collect_sorted_tuples


@pytest.fixture(scope="module")
def scored(table):
    rows = [
        (1, 1.0),
        (1, 0.8),
        (0, 0.8),
        (1, 0.6),
        (1, 0.5),
        (0, 0.4),
        (1, 0.2),
        (0, 0.0),
    ]
    unscored_rows = [(1, None), (0, float("nan"))]
    return table("actual int, score double", rows + unscored_rows).selectExpr(
        "*",
        "score AS probability",
        "if(isnan(score), NULL, int(score > 0.5)) AS prediction",
    )


def test_score_histogram_includes_both_endpoints(scored):
    bins = metrics.score_histogram(scored).collect()
    non_empty_bins = {row.bin: row.n_rows for row in bins if row.n_rows}
    assert non_empty_bins == {0: 1, 4: 1, 8: 1, 10: 1, 12: 1, 16: 2, 19: 1}


def test_models_with_nearly_equal_metrics_share_a_rank(table):
    rows = [("a", 0.9), ("b", 0.9 + 1e-12), ("c", 0.5), ("d", None)]
    ranked_df = metrics.rank_models(
        table("model string, f1 double", rows), "model", ["f1"]
    )
    assert [row[-1] for row in collect_sorted_tuples(ranked_df)] == [1, 1, 3, None]


def test_r2_is_null_for_constant_target(table):
    rows = [(1, 1.0, 2.0), (1, 5.0, 2.0), (1, None, 9.0), *[(2, 0.1, 0.1)] * 7]
    df = table("model int, y double, guess double", rows)
    metrics_df = metrics.regression_metrics(df, "y", "guess", ["model"])
    assert collect_sorted_tuples(metrics_df) == [
        (1, 2, 2.0, 5.0, math.sqrt(5), -0.25),
        (2, 7, 0.0, 0.0, 0.0, None),
    ]

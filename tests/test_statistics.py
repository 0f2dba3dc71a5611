import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from tabscore.operators.information import (
    binned_mutual_information,
    knn_mutual_information,
)
from tabscore.operators.statistics import QUARTILES, approximate_quartiles, describe
from tabscore.sources.tables import read_table
from tests.builders import collect_sorted_tuples


def test_describe_interpolates_quartiles(table):
    values = np.random.default_rng(0).normal(size=502).round(1)
    rows = [(x, None) for x in [*values.tolist(), None, float("nan")]]
    empty_stats, x_stats = collect_sorted_tuples(
        describe(table("x double, empty double", rows), ["x", "empty"])
    )
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert x_stats[1:] == pytest.approx(
        (502, values.mean(), values.std(ddof=1), *quantiles)
    )
    assert empty_stats == ("empty", 0, *[None] * 7)


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    df = spark.range(40_000).selectExpr(
        "id < 3 AS tiny", "double(id * 7919 % 40000) AS x"
    )
    for group in approximate_quartiles(df, ["x"], ["tiny"]).collect():
        values = sorted(row.x for row in df.where(col("tiny") == group.tiny).collect())
        assert group.n_values == len(values)
        for name, quantile in QUARTILES.items():
            rank = values.index(group[name]) + 1
            assert abs(rank - quantile * len(values)) <= len(values) / 1000 + 1


def test_binned_mutual_information_for_independent_and_perfect_predictors(table):
    rows = [(int(n >= 50), float(n), math.exp(n), 1.0, "ab"[n % 2]) for n in range(100)]
    df = table("label int, x double, recoded double, flat double, kind string", rows)
    actual = collect_sorted_tuples(
        binned_mutual_information(df, "label", ["x", "recoded", "flat"], ["kind"])
    )
    assert actual[0] == ("flat", 1, 0.0)
    assert actual[1] == ("kind", 2, pytest.approx(0.0))
    assert actual[2][1:] == actual[3][1:] == (10, pytest.approx(math.log(2)))


def brute_force_knn_mutual_information(
    values: np.ndarray, labels: np.ndarray, k: int
) -> float:
    def digamma(n: int) -> float:
        return sum(1 / i for i in range(1, n)) - np.euler_gamma

    terms = []
    for index, (value, label) in enumerate(zip(values, labels)):
        distances = np.delete(abs(values - value), index)
        same_class = np.delete(labels == label, index)
        within_radius = distances <= np.sort(distances[same_class])[:k].max()
        positive_terms = digamma(len(values)) + digamma(
            (within_radius & same_class).sum()
        )
        terms.append(
            positive_terms
            - digamma(same_class.sum() + 1)
            - digamma(within_radius.sum())
        )
    return max(np.mean(terms), 0.0)


def test_knn_mutual_information_matches_brute_force(table):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=240)
    columns = {
        "smooth": rng.normal(size=240) + 2 * labels,
        "tied": (2 * rng.normal(size=240) + 3 * labels).round(),
        "with_gaps": np.where(
            np.arange(240) % 4, rng.normal(size=240) + labels, np.nan
        ),
    }
    schema = "label int, smooth double, tied double, with_gaps double, empty double"
    df = table(schema, zip(labels.tolist(), *columns.values(), [None] * 240))
    empty_result, *results = collect_sorted_tuples(
        knn_mutual_information(df, "label", [*columns, "empty"])
    )
    assert empty_result == ("empty", 0, 0.0)
    for (name, values), result in zip(columns.items(), results):
        not_nan = ~np.isnan(values)
        expected = brute_force_knn_mutual_information(
            values[not_nan], labels[not_nan], 3
        )
        assert expected > 0.02
        assert result == (name, not_nan.sum(), pytest.approx(expected, abs=1e-7))

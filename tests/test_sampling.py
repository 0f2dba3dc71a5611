from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tabscore.operators import sampling
from tests.builders import collect_sorted_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(5003).selectExpr("id", "int(id % 10 < 3) AS label")


def collect_test_ids(split_df: DataFrame) -> set[int]:
    return {row.id for row in split_df.where("split = 'test'").collect()}


@pytest.mark.parametrize(
    ("sizes", "places"),
    [
        ({0: 4, 1: 6}, {0: 1, 1: 1}),
        ({0: 1, 1: 1}, {0: 1, 1: 0}),
        ({0: 1, 1: 14}, {0: 0, 1: 3}),
        ({1: 11}, {1: 3}),
        ({}, {}),
    ],
)
def test_allocate_test_counts_uses_largest_remainder(sizes, places):
    assert sampling.allocate_test_counts(sizes, 0.2) == places


def test_split_selects_lowest_hashes_per_class(labelled):
    rows_by_hash = labelled.orderBy(sampling.sampling_hash(["id"], 42)).collect()
    ids_by_class = [
        [row.id for row in rows_by_hash if row.label == label] for label in (0, 1)
    ]
    expected = {*ids_by_class[0][:700], *ids_by_class[1][:301]}
    assert (
        collect_test_ids(sampling.stratified_split(labelled, "label", ["id"]))
        == expected
    )


def test_split_depends_on_seed_but_not_partitioning_or_fetch_limit(
    labelled, monkeypatch
):
    test_ids = collect_test_ids(sampling.stratified_split(labelled, "label", ["id"]))
    assert (
        collect_test_ids(sampling.stratified_split(labelled, "label", ["id"], seed=1))
        != test_ids
    )
    assert all(
        60 < count < 140 for count in Counter(n * 10 // 5003 for n in test_ids).values()
    )

    monkeypatch.setattr(sampling, "_MAX_TICKETS_FETCHED", 2)
    shuffled_df = labelled.repartition(7).sortWithinPartitions(desc("id"))
    assert (
        collect_test_ids(sampling.stratified_split(shuffled_df, "label", ["id"]))
        == test_ids
    )


@pytest.mark.parametrize("sizes", [(500, 37), (2, 1)])
def test_folds_are_contiguous_and_balanced_per_class(table, sizes):
    rows = [
        (f"file {n % 3}", 2 * n + cls, cls) for cls in (0, 1) for n in range(sizes[cls])
    ]
    df = table("file string, line int, label int", rows)
    fold_rows = sorted(
        sampling.stratified_folds(df, "label", ["file", "line"], 5).collect()
    )
    for label, size in enumerate(sizes):
        folds = [row.fold for row in fold_rows if row.label == label]
        assert folds == [5 * index // size for index in range(size)]


def test_sample_has_exact_size_and_is_deterministic_and_uniform(labelled):
    sample = collect_sorted_tuples(sampling.sample_rows(labelled, ["id"], 100))
    assert len(set(sample)) == 100
    assert 25 <= sum(row_id < 2500 for row_id, _ in sample) <= 75
    assert (
        collect_sorted_tuples(
            sampling.sample_rows(labelled.repartition(5), ["id"], 100)
        )
        == sample
    )
    assert sampling.sample_rows(labelled.limit(7), ["id"], 100).count() == 7

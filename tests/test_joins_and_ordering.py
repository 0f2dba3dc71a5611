from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from tabscore.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_lookup,
    merge_feature_tables,
    measure_size_bytes,
)
from tabscore.operators.ordering import add_row_index, add_running_totals
from tabscore.streaming.feeds import replay_as_stream
from tabscore.streaming.running import start_partitioned_append
from tests.builders import collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed(table):
    """A skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return table("id int, key int", [(n, (7, None, n)[n % 3]) for n in range(3000)])


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, MAX_BROADCAST_BYTES])
def test_join_lookup_matches_plain_join(table, skewed, how, max_broadcast_bytes):
    lookup_df = table(
        "key int, name string", [(None, "none"), *((n, str(n)) for n in range(2000))]
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, max_broadcast_bytes)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_hot_key_spans_partitions_when_lookup_is_too_large_to_broadcast(table, skewed):
    lookup_df = table("key int, name string", [(7, "hot")]).hint("merge")
    joined_df = join_lookup(skewed, lookup_df, ["key"], "inner", max_broadcast_bytes=0)
    assert joined_df.select(spark_partition_id()).distinct().count() > 1


def test_stream_joins_lookup_too_large_to_broadcast(table, skewed, tmp_path):
    stream_df = replay_as_stream(skewed, "id", "id int, key int")
    lookup_df = table("key int, x int", [(7, 1)])
    joined_df = join_lookup(
        stream_df, lookup_df, ["key"], "inner", max_broadcast_bytes=0
    )
    assert (
        start_partitioned_append(joined_df, "x", str(tmp_path), "joined", None)
        .result()
        .count()
        == 1000
    )


def test_measure_size_bytes_accounts_for_long_strings(table):
    assert (
        measure_size_bytes(
            table("a string, b array<string>", [("x" * 5000, ["y" * 5000])])
        )
        > 10_000
    )


def test_merge_feature_tables_keeps_all_rows_and_prefers_left_columns(table):
    left_df = table(
        "id int, key int, shared int", [(1, 1, 10), (2, 1, None), (3, None, 30)]
    )
    right_df = table("key int, shared int, extra int", [(1, 99, 5), (2, 98, 6)])
    merged_df = merge_feature_tables(left_df, right_df, "key").select(
        "id", "key", "shared", "extra", "origin"
    )
    assert set(merged_df.collect()) == {
        (1, 1, 10, 5, "both"),
        (2, 1, None, 5, "both"),
        (3, None, 30, None, "left"),
        (None, 2, None, 6, "right"),
    }


def test_row_index_is_global_across_partitions_with_ties_in_first_sort_key(skewed):
    indexed_df = add_row_index(skewed, [asc_nulls_last("key"), "id"], "place")
    expected = sorted(
        skewed.collect(), key=lambda row: (row.key is None, row.key, row.id)
    )
    assert collect_sorted_tuples(indexed_df.select("place", "id")) == [
        (n, row.id) for n, row in enumerate(expected)
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_sequential_sum(table, descending):
    group_sizes = {"large": 400, None: 150, "single": 1}
    rows = [
        (group, position, position % 5)
        for group, size in group_sizes.items()
        for position in range(size)
    ]
    df = table("group string, place int, n bigint", rows)
    actual = add_running_totals(df, ["group"], "place", ["n"], descending).collect()
    for group in group_sizes:
        group_rows = [row for row in actual if row.group == group]
        group_rows.sort(key=lambda row: row.place, reverse=descending)
        counts = [row.n for row in group_rows]
        assert len(group_rows) == group_sizes[group]
        assert [row.n_through for row in group_rows] == list(accumulate(counts))
        assert [row.n_next for row in group_rows] == [*counts[1:], None]
        assert {row.n_total for row in group_rows} == {sum(counts)}


def test_running_totals_for_single_group_span_multiple_partitions(spark):
    totals_df = add_running_totals(
        spark.range(1000).selectExpr("id", "1L AS n"), [], "id", ["n"]
    )
    per_partition_df = totals_df.groupBy(spark_partition_id()).agg(F.max("n_through"))
    assert len(per_partition_df.collect()) > 1

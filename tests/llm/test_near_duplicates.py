from random import Random

import pytest

from tabscore.llm import queries, set_join
from tabscore.llm.components import connected_components
from tabscore.llm.near_duplicates import find_near_duplicate_groups
from tabscore.llm.set_join import (
    SetJoinConfig,
    choose_size_boundary,
    find_similar_groups,
)
from tests.builders import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_random_text,
    words,
)


def expected_clusters(texts: dict) -> list[tuple]:
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in texts.items()
    }
    clusters = brute_force.cluster_by_jaccard(shingle_sets)
    return [
        (doc_id, len(shingle_sets[doc_id]), clusters[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def test_connected_components_of_long_path_star_and_random_edges(table):
    rng = Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(100, 300)), (7, 7)]
    edges += [(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(40)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(table("a bigint, b bigint", edges))
    assert collect_sorted_tuples(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "join",
    [
        SetJoinConfig(boundary=0),
        SetJoinConfig(boundary=99, long_list=999),
        SetJoinConfig(boundary=14),
        SetJoinConfig(45),
    ],
    ids=["all heavy", "all light", "mixed", "by cost"],
)
def test_groups_match_brute_force_for_any_size_boundary(table, join):
    rng, sets = Random(1), {}
    for _ in range(70):
        base = rng.sample(range(1, 400), rng.randint(1, 30))
        for _ in range(rng.choice([2, 3, 14])):
            retained = {element for element in base if rng.random() < 0.88}
            added = rng.sample(range(1, 400), rng.randint(0, 2))
            sets[rng.getrandbits(40)] = retained.union(added)
    rows = [
        (doc_id, len(elements), sorted(elements)) for doc_id, elements in sets.items()
    ]
    actual = find_similar_groups(
        table("doc_id bigint, size bigint, elements array<bigint>", rows), join
    )
    expected = brute_force.cluster_by_jaccard(sets, join.percent)
    assert collect_sorted_tuples(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_chooses_size_boundary_where_scanning_becomes_cheaper(table):
    rows = [(8, [0] * 4, 50.0), (40, [0] * 12, 90.0), (400, [0] * 102, 300.0)]
    assert (
        choose_size_boundary(
            table("size bigint, prefix array<int>, scan_cost double", rows)
        )
        == 41
    )


def test_handles_edge_cases_and_similarity_at_threshold(documents):
    base_words = words(104, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Éa b",
        "éa b",
        "éA\tB",
        "a b c d",
        "a b c d e",
    ]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:79]),
        " ".join(base_words[26:]),
    ]
    texts += [
        make_random_text(50_000, 2),
        replace_random_words(make_random_text(50_000, 2), 900, 3),
    ]
    corpus = dict(enumerate(texts, start=-5))
    rows = [*corpus.items(), (3, corpus[3]), (None, "one")]
    actual = find_near_duplicate_groups(documents(rows)).collect()
    actual.remove((None, 1, None))
    assert sorted(actual) == expected_clusters(corpus)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(documents, monkeypatch):
    pair_counts = []
    original_verify = set_join._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(set_join, "_verified", verify_spy)
    corpus = {
        n: replace_random_words(make_random_text(150, 0), 1, n) for n in range(600)
    }
    actual = find_near_duplicate_groups(documents(corpus.items()))
    assert collect_sorted_tuples(actual) == [(n, 146, 0) for n in corpus]
    assert sum(pair_counts) < 2 * len(corpus)


def test_jaccard_join_matches_brute_force_on_sample_documents(
    spark, small_tables, sample_texts
):
    assert collect_sorted_tuples(
        queries.jaccard_join(spark, small_tables)
    ) == expected_clusters(sample_texts)

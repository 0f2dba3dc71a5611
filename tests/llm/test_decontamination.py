import re
from itertools import combinations
from random import Random

from tabscore.llm import queries
from tabscore.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    drop_contaminated,
    find_leaked_windows,
)
from tabscore.sources.tables import read_table
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, words

ITEM_SCHEMA = "item_id bigint, text string"


def test_matches_windows_with_at_most_two_substitutions(documents, table):
    item = words(13, 0)
    edits = [
        positions
        for count in (0, 1, 2, 3)
        for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(item))
        for positions in edits
    ]
    actual = find_leaked_windows(
        documents(enumerate(texts)), table(ITEM_SCHEMA, [(5, " ".join(item))])
    )
    expected = [
        (n, 0, 13, 5, len(positions))
        for n, positions in enumerate(edits)
        if len(positions) < 3
    ]
    assert collect_sorted_tuples(actual) == expected


def test_leaked_windows_match_brute_force(documents, table):
    rng = Random(0)
    item, *texts = (rng.choices("abc", k=60) for _ in range(12))
    expected = set()
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 9):
            for item_start in range(len(item) - 9):
                distance = sum(
                    a != b for a, b in zip(text[start : start + 10], item[item_start:])
                )
                if distance <= 3:
                    expected.add((doc_id, start, 10, 1, distance))
    docs = documents(enumerate(map(" ".join, texts)))
    actual = find_leaked_windows(
        docs, table(ITEM_SCHEMA, [(1, " ".join(item))]), OverlapConfig(10, 3)
    )
    assert sorted(actual.collect()) == sorted(expected)


def test_handles_case_punctuation_short_items_and_edge_cases(documents, table):
    long_words = words(20, 1)
    short_text = make_random_text(9, 2)
    tiny_text = make_random_text(5, 3)
    items = [
        (1, " ".join(long_words)),
        (2, short_text),
        (3, tiny_text),
        (4, None),
        (5, short_text),
    ]
    contaminated = [
        (
            -1,
            f"{make_random_text(60_000, 4)} “"
            + "”—\n".join(long_words).upper()
            + f"! {short_text}",
        ),
        (None, f"See: {short_text}"),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join([tiny_text, *long_words[:10]])),
        (21, " ".join(long_words[10:])),
    ]
    docs = documents(contaminated + clean + contaminated)
    benchmark = table(ITEM_SCHEMA, items)
    report = {
        row.doc_id: row[1:] for row in contamination_report(docs, benchmark).collect()
    }
    assert report == {n: (False, 0, []) for n, _ in clean} | {
        -1: (True, 29, [1, 2]),
        None: (True, 9, [2]),
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert (
        clean_df.columns == docs.columns
        and collect_sorted_tuples(clean_df.select("doc_id", "text")) == clean
    )


def test_handles_empty_tables(documents, table):
    text = make_random_text(20, 0)
    report = contamination_report(documents([(1, text)]), table(ITEM_SCHEMA, []))
    assert collect_sorted_tuples(report) == [(1, False, 0, [])]
    assert contamination_report(
        documents([]), table(ITEM_SCHEMA, [(1, text)])
    ).isEmpty()


def test_flags_only_sample_documents_containing_a_benchmark_item(
    spark, small_tables, sample_texts
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_table(spark, small_tables, "benchmark").collect()
    ]
    expected = {
        n: any(item in normalize(text) for item in items)
        for n, text in sample_texts.items()
    }
    actual = queries.decontamination(spark, small_tables).select(
        "doc_id", "contaminated"
    )
    assert dict(actual.collect()) == expected and any(expected.values())

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabscore.llm import queries
from tabscore.llm.substring_dedup import remove_repeated_passages
from tabscore.llm.suffix_array import build_suffix_array
from tabscore.llm.suffix_dedup import remove_repeated_bytes
from tests.builders import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import make_random_text, make_corpus_with_duplicates


def collect_byte_results(df) -> dict:
    return {r.doc_id: (r.n_bytes, r.spans, bytes(r.kept)) for r in df.collect()}


def collect_word_results(df) -> dict:
    rows = df.collect()
    return {
        r.doc_id: (r.n_words, r.spans, brute_force.WORD_PATTERN.findall(r.text))
        for r in rows
    }


def make_two_letter_corpus(separator: str) -> dict[int, str]:
    """Generate random two-letter texts whose windows repeat by chance with varied overlaps."""
    rng = Random(0)
    letters = (rng.choices("ab", [4, 1], k=rng.randint(0, 200)) for _ in range(80))
    return dict(enumerate(map(separator.join, letters)))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(pattern, n_repeats):
    symbols = pattern * n_repeats + pattern[:3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


def test_byte_dedup_matches_brute_force_with_skewed_anchors(documents):
    corpus = make_corpus_with_duplicates()
    actual = remove_repeated_bytes(documents(corpus.items()), max_pieces=4)
    assert collect_byte_results(actual) == brute_force.repeated_bytes(corpus, 100)


def test_passage_dedup_matches_brute_force_with_skewed_anchors(documents):
    corpus = make_corpus_with_duplicates()
    actual = remove_repeated_passages(documents(corpus.items()), max_pieces=4)
    assert collect_word_results(actual) == brute_force.repeated_passages(corpus, 13)


@pytest.mark.parametrize(("length", "max_pieces"), [(9, 2048), (32, 2048), (21, 3)])
def test_byte_dedup_matches_brute_force_on_random_repeats(
    documents, length, max_pieces
):
    corpus = make_two_letter_corpus("")
    actual = remove_repeated_bytes(documents(corpus.items()), length, max_pieces)
    assert collect_byte_results(actual) == brute_force.repeated_bytes(corpus, length)


@pytest.mark.parametrize(("length", "max_pieces"), [(13, 2048), (20, 3)])
def test_passage_dedup_matches_brute_force_on_random_repeats(
    documents, length, max_pieces
):
    corpus = make_two_letter_corpus(" ")
    actual = remove_repeated_passages(documents(corpus.items()), length, max_pieces)
    assert collect_word_results(actual) == brute_force.repeated_passages(corpus, length)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_duplicate_rows_and_null_ids_do_not_trigger_span_removal(documents, remove):
    text = "z" + make_random_text(40, 0)
    rows = [(None, text), (None, None), (1, text), (1, text), (1, "a"), (2, text)]
    span_counts = [
        (row.doc_id, len(row.spans)) for row in remove(documents(rows)).collect()
    ]
    assert sorted(span_counts, key=str) == [(1, 0), (2, 1), (None, 0), (None, 0)]
    assert remove(documents([])).isEmpty()


def test_suffix_array_dedup_matches_brute_force_on_sample_documents(
    spark, small_tables, sample_texts
):
    assert collect_sorted_tuples(queries.suffix_array_dedup(spark, small_tables)) == [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, (size, spans, remaining) in brute_force.repeated_bytes(
            sample_texts, 100
        ).items()
    ]


def test_substring_dedup_matches_brute_force_on_sample_documents(
    spark, small_tables, sample_texts
):
    assert collect_sorted_tuples(queries.substring_dedup(spark, small_tables)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, (size, _, remaining) in brute_force.repeated_passages(
            sample_texts, 13
        ).items()
    ]

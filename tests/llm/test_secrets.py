"""Tests for secret scanning and redaction. All credentials are dummy values."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabscore.llm import queries
from tabscore.llm.automaton import Automaton
from tabscore.llm.secrets import BASE_RULES, DEFAULT_RULES, redact_secrets, scan_secrets
from tests.builders import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS

PATTERNS = [
    re.compile(p)
    for p in (rb"a(b|ca)*c", rb"[^a]{2,3}a?b", rb"(?:ab){2,}", rb"a +\x62")
]
FRAGMENTS = [
    *"""token PassWord api_key apikey ſecret = : " ' é 🛒 AKIA AAAA0000 0123abcd abcdef zz+/._-
    ghp_ xoxb- eyJa. ://me: @""".split(),
    *(" ", " " * 300, "\n", "-----BEGIN RSA PRIVATE KEY-----"),
]


@pytest.fixture(scope="module")
def automaton() -> Automaton:
    return Automaton.compile(PATTERNS)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"c", b" ", b" " * 300, b"b" * 255]), max_size=30
    )
)
def test_automaton_finds_match_offsets_for_each_pattern(automaton, fragments):
    data = b"".join(fragments)
    offsets, bitmasks = automaton.match_starts(np.frombuffer(data, np.uint8))
    for index, pattern in enumerate(PATTERNS):
        expected = [
            offset for offset in range(len(data)) if pattern.match(data, offset)
        ]
        assert offsets[bitmasks >> index & 1 == 1].tolist() == expected


def test_equivalent_patterns_minimize_to_same_state_count():
    simple, redundant = (
        Automaton.compile([re.compile(p)]) for p in (rb"[ab]c", rb"ac|bc|(a|b)c")
    )
    assert len(simple.transitions) == len(redundant.transitions) == 3


@pytest.mark.parametrize("pattern", [rb"^a", rb"a\b", rb"a(?=b)", rb"(a)\1", rb"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([re.compile(pattern)])


def test_spans_match_per_rule_regex_scan(documents):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=",
        "abcdefghijklmnop",
        "token=secret: abcdefghijklmnop",
    ]
    texts.append("é" * 1_500_000 + "f" * 100_000)
    rows = [*enumerate(texts), (7, texts[7])]
    expected = sorted(
        (n, brute_force.find_secrets(text, DEFAULT_RULES)) for n, text in rows
    )
    assert collect_sorted_tuples(scan_secrets(documents(rows))) == expected
    assert len({kind for _, spans in expected for kind, *_ in spans}) >= 6


def test_redaction_replaces_overlapping_secrets_once(documents):
    rows = [
        (1, f"é token = '{'ab' * 10}' or AKIA{'A' * 16}."),
        (2, "fine"),
        (None, None),
    ]
    input_df = documents(rows)
    redacted_df = redact_secrets(input_df)
    assert redacted_df.columns == input_df.columns
    assert {row[:2] for row in redacted_df.collect()} == {
        (1, "é [SECRET]' or [SECRET]."),
        *rows[1:],
    }
    assert scan_secrets(documents([])).isEmpty()


def test_secret_scan_matches_brute_force_on_sample_documents(
    spark, small_tables, sample_texts
):
    actual = queries.secret_scan(spark, small_tables).collect()
    assert len(actual) == len(sample_texts) and any(row.n_hex for row in actual)
    for row in actual:
        spans = brute_force.find_secrets(sample_texts[row.doc_id], BASE_RULES)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        assert row[1:] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

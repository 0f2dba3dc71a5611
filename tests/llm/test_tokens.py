import math
import os
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabscore.llm import queries
from tabscore.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tabscore.llm.tokens import Encoder
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text

FRAGMENTS = [
    *"a the 's ' 12 é 語 🛒 !? <|endoftext|>".split(),
    *"    \n\t\x1c\x85\xa0 　",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_including_cached_words(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3000)
    ]
    for texts in (
        EDGE_CASE_TEXTS,
        random_texts[:1500],
        [None],
        random_texts,
        random_texts[:5],
    ):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_histogram_gives_exact_truncation_totals_and_quantiles(documents, token_ids):
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(n % 13, n % 20) for n in range(43))]
    lengths = sorted(len(token_ids(text)) for text in texts)
    histogram = length_histogram(documents([(None, text) for text in texts]))
    assert dict(histogram.select("n_tokens", "n_docs").collect()) == Counter(lengths)

    def expected_totals(limit: int) -> tuple:
        n_retained = sum(min(length, limit) for length in lengths)
        return (
            limit,
            sum(length > limit for length in lengths),
            n_retained,
            sum(lengths) - n_retained,
        )

    assert collect_sorted_tuples(truncated_totals(histogram)) == [
        expected_totals(n) for n in range(lengths[-1] + 1)
    ]
    assert collect_sorted_tuples(truncated_totals(histogram, [10**6, 8])) == [
        expected_totals(8),
        expected_totals(10**6),
    ]
    assert collect_sorted_tuples(
        length_quantiles(histogram, [n / 100 for n in range(101)])
    ) == [
        (n / 100, lengths[max(math.ceil(n * len(lengths) / 100), 1) - 1])
        for n in range(101)
    ]


def test_empty_input_returns_empty_histogram(documents):
    assert length_histogram(documents([])).isEmpty()


def test_token_counts_match_tokenizer_on_sample_documents(
    spark, small_tables, sample_texts, token_ids
):
    lengths = [len(token_ids(text)) for text in sample_texts.values()]
    rows = queries.token_counts(spark, small_tables).collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.share_at_most == sum(
            length <= row.n_tokens for length in lengths
        ) / len(lengths)

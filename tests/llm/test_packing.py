import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabscore.llm import queries
from tabscore.llm.differencing import partition_by_differencing, pack_windows
from tabscore.llm.packing import PackingConfig, assemble_sequences, pack_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text


def checked_padding_ratio(pieces: list, capacity: int) -> float:
    """Assert that every sequence is contiguous and within capacity, then return the padding ratio."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert min(lengths) > 0 and sum(lengths) <= capacity
    return 1 - sum(piece.length for piece in pieces) / (capacity * len(sequences))


def test_differencing_outperforms_greedy_partitioning():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60), st.integers(1, 12))
def test_differencing_assigns_each_item_once_and_balances_loads(sizes, n_windows):
    windows = partition_by_differencing(sizes, n_windows)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    loads = [sum(sizes[item] for item in items) for _, items in windows]
    assert len(loads) == min(n_windows, len(sizes)) and max(loads) - min(loads) <= max(
        sizes
    )


def test_adds_windows_until_none_exceeds_capacity():
    assert [load for load, _ in pack_windows([6] * 5, capacity=10)] == [6] * 5
    assert [load for load, _ in pack_windows([6, 6, 4, 3], capacity=10)] == [9, 10]


def test_packing_is_lossless_and_independent_of_partitioning(documents, token_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(20_000, 0),
        *(make_random_text(n % 40, n) for n in range(400)),
    ]
    docs = documents(enumerate(texts))
    config = PackingConfig(capacity=128, pool_docs=100)
    packed = pack_documents(docs, config)
    pieces = sorted(packed.collect())
    assert checked_padding_ratio(pieces, 128) < 0.015
    assert sorted(pack_documents(docs.repartition(3), config).collect()) == pieces

    assembled = assemble_sequences(packed, 128).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert {len(ids) for ids in sequences.values()} == {128}
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == {n: [*token_ids(text), 1] for n, text in enumerate(texts)}


def test_splits_remainders_too_large_to_share_a_window(documents):
    pieces = pack_documents(
        documents([(n, " a" * 69) for n in range(300)]), PackingConfig(128)
    ).collect()
    assert checked_padding_ratio(pieces, 128) < 0.02


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    rows = [(1, "a")] * 50 + [(None, None)]
    pieces = pack_documents(documents(rows), PackingConfig(8, pool_docs=4)).collect()
    assert Counter((p.doc_id, p.length) for p in pieces) == {(1, 2): 50, (None, 1): 1}
    assert checked_padding_ratio(pieces, 8) < 0.2
    assert pack_documents(documents([])).isEmpty()


def test_checksums_match_token_ids_on_sample_documents(
    spark, small_tables, sample_texts, token_ids
):
    ids_by_doc = {
        n: np.array([*token_ids(text), 1], "<u4") for n, text in sample_texts.items()
    }
    pieces = queries.packing(spark, small_tables).collect()
    assert checked_padding_ratio(pieces, 2048) < 0.015
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            expected_ids[piece.start :][: piece.length].tobytes()
        )
        assert piece.doc_tokens == len(expected_ids)

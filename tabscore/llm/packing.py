"""Packing of tokenized documents into fixed-length training sequences.

Documents are hash-partitioned into pools of a few thousand, which mixes sources and makes the
result independent of the table's storage layout. This is the only shuffle, and it moves text rather
than the larger token ids. Within a pool, each full-length chunk of a document becomes its own
sequence, and the remainders are bin-packed into sequences using multiway differencing.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tabscore.llm.batches import slice_batches, iter_sorted_groups
from tabscore.llm.differencing import pack_windows
from tabscore.llm.tokens import ENCODE_BYTES, Encoder, broadcast_encoder

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``end_id`` is the end-of-document token. Remainders are only split if keeping them whole would
    exceed the ``max_padding`` ratio.
    """

    capacity: int = 2048
    end_id: int = 1
    max_padding: float = 0.01
    pool_docs: int = 2048

    def __post_init__(self):
        if min(self.capacity, self.pool_docs) < 1 or self.max_padding < 0:
            raise ValueError(
                "Capacity and pool size must be positive, and padding not negative"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int) -> "_Piece":
        return _Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start:stop].copy(),
        )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Piece]:
    end_token = np.array([end_id], _TOKEN_ID_DTYPE)
    for batch in slice_batches(batches, "text", ENCODE_BYTES):
        encoded = encoder.encode(batch["text"])
        token_ids = encoded.values.to_numpy()
        bounds = pairwise(encoded.offsets.to_pylist())
        for doc_id, (start, stop) in zip(batch["doc_id"].to_pylist(), bounds):
            yield _Piece(
                doc_id,
                stop - start + 1,
                0,
                np.concatenate([token_ids[start:stop], end_token]),
            )


def _pack_tails(remainders: list[_Piece], config: PackingConfig) -> list[list[_Piece]]:
    """Bin-pack document remainders into sequences.

    If differencing leaves too much padding, the least-loaded windows are removed and their pieces
    are split to fill the largest gaps in the remaining windows.
    """
    sizes = [len(remainder.ids) for remainder in remainders]
    windows = pack_windows(sizes, config.capacity)
    max_sequences = math.ceil(sum(sizes) * (1 + config.max_padding) / config.capacity)
    unassigned = [
        remainders[i] for _, indices in windows[:-max_sequences] for i in indices
    ]
    sequences = []
    for load, indices in windows[-max_sequences:]:
        sequences.append([remainders[i] for i in sorted(indices)])
        while unassigned and (free_space := config.capacity - load):
            piece = unassigned.pop()
            if len(piece.ids) > free_space:
                unassigned.append(piece.part(free_space, len(piece.ids)))
            sequences[-1].append(piece.part(0, free_space))
            load += min(free_space, len(piece.ids))
    return sequences


def _build_sequences(
    documents: Iterable[_Piece], config: PackingConfig
) -> Iterator[list[_Piece]]:
    remainders = []
    for document in documents:
        for start in range(0, document.doc_tokens, config.capacity):
            piece = document.part(start, start + config.capacity)
            if len(piece.ids) == config.capacity:
                yield [piece]
            else:
                remainders.append(piece)
        if len(remainders) >= 2 * config.pool_docs:
            yield from _pack_tails(remainders, config)
            remainders = []
    yield from _pack_tails(remainders, config)


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its document and sequence offsets.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``ids`` (little-endian uint32). Every token of every input row belongs to exactly one piece,
    so duplicate rows are packed once per occurrence and a null ``doc_id`` is passed through.
    A null or empty text produces only the end-of-document token. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def iter_piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for pool_id, pool_batches in iter_sorted_groups(batches, "pool"):
            sequences = _build_sequences(
                _encode_documents(pool_batches, get_encoder(), config.end_id), config
            )
            for sequence_id, pieces in enumerate(sequences, start=pool_id << 32):
                offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
                for (doc_id, doc_tokens, start, token_ids), offset in zip(
                    pieces, offsets
                ):
                    token_bytes = token_ids.astype(
                        _TOKEN_ID_DTYPE, copy=False
                    ).tobytes()
                    yield doc_id, start, len(
                        token_ids
                    ), doc_tokens, sequence_id, offset, token_bytes

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_rows = iter_piece_rows(batches)
        while rows := list(islice(piece_rows, _PIECES_PER_BATCH)):
            *numeric_columns, token_bytes = zip(*rows)
            columns = [
                *(pa.array(column, pa.int64()) for column in numeric_columns),
                pa.array(token_bytes),
            ]
            yield pa.record_batch(columns, [*_NUMERIC_COLUMNS, "ids"])

    n_pools = max(1, round(docs.count() / config.pool_docs))
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    pooled_docs = texts.withColumn("pool", pmod(xxhash64("doc_id", "text"), n_pools))
    schema = ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
    sorted_docs = pooled_docs.repartition("pool").sortWithinPartitions(
        "pool", "doc_id", "text"
    )
    return sorted_docs.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    padded_ids = rpad(concatenated_ids, capacity * _TOKEN_ID_DTYPE.itemsize, padding)
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
    )

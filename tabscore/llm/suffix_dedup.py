"""Byte-level exact substring deduplication using suffix arrays.

Each block of pieces (see ``repeats``) is indexed with a sparse suffix array whose symbols are
multi-byte cells, on a grid aligned to each piece's anchor. Identical windows have the same anchor
offset and therefore the same grid alignment, so the suffixes starting at their first full cell are
adjacent in the array. The few leading and trailing bytes outside those cells are compared directly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tabscore.llm.anchors import ByteUnits
from tabscore.llm.batches import Texts, sizes_to_offsets, concat_ranges
from tabscore.llm.repeats import MAX_PIECES_PER_ANCHOR, RepeatConfig, remove_repeats
from tabscore.llm.suffix_array import build_suffix_array

_CELLS_PER_WINDOW = 10


def _factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a byte matrix, assigning codes in order of first appearance."""
    rows = Texts(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    return rows.to_arrow().dictionary_encode().indices.to_numpy()


def _lcp_interval_ids(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP interval id, grouping suffixes by their first ``depth`` symbols."""
    order = build_suffix_array(symbols)
    prefixes = sliding_window_view(np.append(symbols, np.full(depth, -1)), depth)[order]
    interval_ids = np.empty(len(symbols), np.int64)
    interval_ids[order] = sizes_to_offsets((prefixes[1:] != prefixes[:-1]).any(axis=1))
    return interval_ids


def repeated_in_block(pieces: pa.RecordBatch, length: int) -> np.ndarray:
    """Flag windows that duplicate an earlier window in the block."""
    cell_size = max(1, length // _CELLS_PER_WINDOW)
    depth = (length - cell_size + 1) // cell_size
    texts = Texts.of(pieces["content"])
    n_windows = pieces["n_windows"].to_numpy()
    grid_starts = texts.offsets[:-1] + pieces["anchor_place"].to_numpy() % cell_size
    n_cells = (texts.offsets[1:] - grid_starts) // cell_size
    cell_starts = np.repeat(grid_starts, n_cells) + cell_size * concat_ranges(
        np.zeros_like(n_cells), n_cells
    )
    symbols = _factorize_rows(sliding_window_view(texts.data, cell_size)[cell_starts])
    interval_ids = _lcp_interval_ids(symbols, depth)

    starts = concat_ranges(texts.offsets[:-1], n_windows)
    first_cells = np.searchsorted(cell_starts, starts)
    candidates = np.flatnonzero(
        (np.bincount(interval_ids) > 1)[interval_ids][first_cells]
    )
    starts = starts[candidates]
    first_cells = first_cells[candidates]
    alignment_keys = (
        interval_ids[first_cells] * cell_size + cell_starts[first_cells] - starts
    )
    windows = sliding_window_view(texts.data, length)
    edge_bytes = [
        windows[starts, : cell_size - 1],
        windows[starts, depth * cell_size :],
    ]
    codes = _factorize_rows(
        np.hstack([alignment_keys[:, None].view(np.uint8), *edge_bytes])
    )

    is_duplicate = np.zeros(n_windows.sum(), dtype=bool)
    is_duplicate[candidates[1:]] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return is_duplicate


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, max_pieces: int = MAX_PIECES_PER_ANCHOR
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs earlier in the corpus.

    An earlier occurrence has a smaller ``doc_id``, or a smaller offset in the same document.
    Occurrences may overlap and are matched against the original input. Returns ``doc_id``,
    ``n_bytes``, the removed ``spans`` and the ``kept`` UTF-8 bytes, which may be cut in the middle
    of a multi-byte character.

    Null text is treated as empty, and text shorter than ``length`` is always kept. Rows are
    deduplicated by ``doc_id``, keeping the maximum text. Rows with a null id pass through
    unchanged and do not affect other rows. Other columns are ignored. ``max_pieces`` limits the
    block size and does not affect the result.
    """
    match_fn = partial(repeated_in_block, length=length)
    config = RepeatConfig(ByteUnits, length, True, match_fn, max_pieces)
    return remove_repeats(docs, config).withColumnRenamed("n_units", "n_bytes")

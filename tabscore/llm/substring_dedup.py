"""Cross-document passage deduplication using relative Lempel-Ziv (RLZ) parsing.

Each block of pieces (see ``repeats``) is indexed as an RLZ reference. Every piece is factorized
greedily against the part of the block that comes from earlier documents: a factor is the longest
word sequence, starting at the current position, that occurs in the reference. A factor at least
one window long is a duplicate. Greedy parsing can split a duplicate window, so windows that cross
a factor boundary are checked separately.

No other block can contain a window of the piece, so this is equivalent to parsing against the
whole corpus.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabscore.llm.anchors import WordUnits
from tabscore.llm.batches import sizes_to_offsets, concat_ranges
from tabscore.llm.repeats import MAX_PIECES_PER_ANCHOR, RepeatConfig, remove_repeats


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each element, or -1 if none."""
    nearest = np.arange(len(values)) - 1
    pending = np.arange(1, len(values))
    while len(pending):
        pending = pending[values[nearest[pending]] >= values[pending]]
        nearest[pending] = nearest[nearest[pending]]
        pending = pending[nearest[pending] >= 0]
    return nearest


class _SuffixIndex:
    """Sorted index of a block's suffixes, each from a window start to the end of its piece."""

    def __init__(self, pieces: pa.RecordBatch):
        words = pc.split_pattern(pieces["content"], b" ")
        word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
        offsets = words.offsets.to_numpy()
        n_windows = pieces["n_windows"].to_numpy()
        positions = concat_ranges(offsets[:-1], n_windows)[:, None] + np.arange(
            np.diff(offsets).max() + 1
        )
        in_bounds = positions < np.repeat(offsets[1:], n_windows)[:, None]
        # Every suffix is right-padded with zeros.
        self._suffixes = word_ids.take(positions, mode="clip") * in_bounds

        sort_keys = self._suffixes.astype(">u4")
        order = np.argsort(sort_keys.view(f"S{sort_keys[0].nbytes}").ravel())
        doc_ids = np.repeat(pieces["doc_id"].to_numpy(), n_windows)[order]
        # Among suffixes from earlier documents, the longest match is always the nearest
        # predecessor or successor in sort order.
        self._neighbours = np.empty((2, len(order)), np.int64)
        for side, step in enumerate((1, -1)):
            nearest = _previous_smaller_indices(doc_ids[::step])
            suffixes = order[::step]
            self._neighbours[side, suffixes] = np.where(
                nearest < 0, -1, suffixes[nearest]
            )

    def longest_match(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the longest match in an earlier document, in words, from each window start."""
        queries = self._suffixes[window_indices]
        neighbours = self._neighbours[:, window_indices]
        lcp_lengths = ((self._suffixes[neighbours] == queries) & (queries > 0)).argmin(
            axis=2
        )
        return (lcp_lengths * (neighbours >= 0)).max(axis=0)


def repeated_in_block(pieces: pa.RecordBatch, length: int) -> np.ndarray:
    """Flag windows that occur in an earlier document, parsing all pieces in lockstep."""
    reference = _SuffixIndex(pieces)
    offsets = sizes_to_offsets(pieces["n_windows"].to_numpy())
    is_duplicate = np.zeros(offsets[-1], dtype=bool)
    cursors, stops = offsets[:-1], offsets[1:]
    while len(cursors):
        factor_lengths = np.maximum(reference.longest_match(cursors), 1)
        n_contained = np.maximum(factor_lengths - length + 1, 0)
        is_duplicate[concat_ranges(cursors, n_contained)] = True

        boundary_starts = cursors + np.maximum(n_contained, 1)
        cursors = cursors + factor_lengths
        boundary_windows = concat_ranges(
            boundary_starts, np.minimum(cursors, stops) - boundary_starts
        )
        is_duplicate[boundary_windows] = (
            reference.longest_match(boundary_windows) >= length
        )
        cursors, stops = cursors[cursors < stops], stops[cursors < stops]
    return is_duplicate


def remove_repeated_passages(
    docs: DataFrame, length: int = 13, max_pieces: int = MAX_PIECES_PER_ANCHOR
) -> DataFrame:
    """Remove every ``length``-word window that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input. Returns ``doc_id``, ``n_words``, the removed ``spans`` as word
    offsets, and the remaining ``text`` with its formatting preserved.

    Null text is treated as empty, and text shorter than ``length`` is always kept. Rows are
    deduplicated by ``doc_id``, keeping the maximum text. Rows with a null id pass through
    unchanged and do not affect other rows. Other columns are ignored. ``max_pieces`` limits the
    block size and does not affect the result.
    """
    match_fn = partial(repeated_in_block, length=length)
    deduped_df = remove_repeats(
        docs, RepeatConfig(WordUnits, length, False, match_fn, max_pieces)
    )
    return deduped_df.selectExpr(
        "doc_id", "n_units AS n_words", "spans", "string(kept) AS text"
    )

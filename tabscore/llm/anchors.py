"""Minimizer-based text segmentation over sliding windows of bytes or words.

A window's anchor is its minimizer: the n-gram within it that has the smallest hash. The anchor
depends only on the window's content, so identical windows have the same anchor at any position.
Adjacent windows usually share an anchor, and each run of such windows forms a segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabscore.llm.batches import (
    Texts,
    hash_byte_ngrams,
    gram_hashes,
    run_start_mask,
    run_start_indices,
)

_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class ByteUnits:
    """Byte-level view of texts, indexed across the batch; text ``i`` starts at ``offsets[i]``."""

    typical_bytes = 1

    def __init__(self, texts: Texts):
        self.texts, self.offsets = texts, texts.offsets

    def gram_hashes(self, start: int, stop: int, length: int) -> np.ndarray:
        return hash_byte_ngrams(self.texts.data[start:stop], length)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, stops

    def spell(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        return self.texts.excerpts(starts, stops)


class WordUnits:
    """Word-level view of texts, split on ASCII whitespace; ``spell`` joins words with one space."""

    typical_bytes = 6

    def __init__(self, texts: Texts):
        self.texts = texts
        self._words = texts.words()
        self._hashes = None
        self.offsets = self._words.offsets

    def gram_hashes(self, start: int, stop: int, length: int) -> np.ndarray:
        if self._hashes is None:
            self._hashes = self._words.hashes()
        return gram_hashes(self._hashes[start:stop], length)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._words.starts[starts], self._words.ends[stops - 1]

    def spell(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        excerpts = self.texts.excerpts(*self.byte_ranges(starts, stops))
        return (b" ".join(excerpt.split()) for excerpt in excerpts)


Units = ByteUnits | WordUnits


class AnchorSegments(NamedTuple):
    """Per-segment arrays: row index, first unit, window count, anchor hash and anchor position."""

    rows: np.ndarray
    firsts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    anchor_places: np.ndarray


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def split_at_anchors(units: Units, length: int, anchor_length: int) -> AnchorSegments:
    """Split texts into segments so that each window of ``length`` units is in exactly one."""
    n_windows = units.offsets[-1] - length + 1
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        chunk_stop = min(chunk_start + _WINDOWS_PER_CHUNK, n_windows) + length - 1
        hashes = units.gram_hashes(chunk_start, chunk_stop, anchor_length)
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_min(sort_keys, length - anchor_length + 1)
        run_starts = run_start_indices(min_keys)
        positions = (min_keys[run_starts] & _POSITION_MASK).view(np.int64)
        runs.append(
            (chunk_start + run_starts, chunk_start + positions, hashes[positions])
        )
    run_starts, positions, anchors = map(np.concatenate, zip(*runs))

    # The texts were processed as one concatenated string, so drop windows that cross a boundary.
    has_window = np.diff(units.offsets) >= length
    text_bounds = [
        units.offsets[:-1][has_window],
        units.offsets[1:][has_window] - length + 1,
    ]
    split_points = np.sort(
        np.concatenate([run_starts[run_start_mask(positions)], *text_bounds])
    )
    starts = split_points[:-1]
    sizes = np.diff(split_points)
    rows = np.searchsorted(units.offsets, starts, side="right") - 1
    valid = (sizes > 0) & (starts + length <= units.offsets[rows + 1])
    run_ids = np.searchsorted(run_starts, starts[valid], side="right") - 1
    return AnchorSegments(
        rows[valid], starts[valid], sizes[valid], anchors[run_ids], positions[run_ids]
    )

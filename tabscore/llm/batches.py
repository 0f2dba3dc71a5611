"""NumPy utilities for slicing, tokenizing and hashing Arrow batches of text within a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Kernels need tens of bytes of scratch memory per input byte, so batches are processed in slices.
SLICE_BYTES = 1 << 18

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices holding roughly ``max_bytes`` of ``column`` each, without splitting rows."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = run_start_indices(sizes_to_offsets(sizes)[:-1] // max_bytes)
        for start, stop in pairwise([*slice_starts, len(sizes)]):
            yield batch.slice(start, stop - start)


def map_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``text`` and any extra columns."""

    @arrow_udf(return_type)
    def compute_slices(struct_array: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.RecordBatch.from_struct_array(struct_array)], "text", max_bytes
        )
        return pa.concat_arrays([func(*batch.columns) for batch in slices])

    return compute_slices(struct(text.alias("text"), *extra_cols))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield a (value, batch iterator) pair per group of rows sorted by integer column ``key``."""
    slices = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(
            [*run_start_indices(batch[key].to_numpy()), len(batch)]
        )
    )
    return groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from the previous one."""
    is_run_start = np.zeros(len(keys[0]), dtype=bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_start_indices(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(run_start_mask(*keys))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return their starts and ends in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), dtype=bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_multipliers(count: int) -> np.ndarray:
    """Generate ``count`` deterministic, pseudorandom odd multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | np.uint64(
        1
    )


def gram_hashes(hashes: np.ndarray, length: int, span: int = 1) -> np.ndarray:
    """Hash every n-gram of ``length`` units, given the hashes of all n-grams of ``span`` units."""
    for multiplier in hash_multipliers(((length - 1) // span).bit_length()):
        step = min(span, length - span)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        span += step
    return hashes


def hash_byte_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a fast hash of every n-gram of ``length`` bytes."""
    span = min(length, 8)
    blocks = (
        _sliding_uint64_view(data)[: max(0, len(data) - span + 1)]
        & _LOW_BYTE_MASKS[span]
    )
    return gram_hashes(blocks * _GOLDEN_GAMMA, length, span)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


@dataclass(frozen=True)
class Texts:
    """Texts in one contiguous buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from the UTF-8 bytes of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Iterate over the given byte ranges of ``data``."""
        return map(
            self.data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )

    def words(self, is_separator: np.ndarray | None = None) -> "Words":
        """Split the texts into words at separator bytes, which default to ASCII whitespace."""
        if is_separator is None:
            is_separator = (self.data == 0x20) | (
                self.data - np.uint8(0x09) <= 0x0D - 0x09
            )
        sep_before = np.append(True, is_separator)
        sep_after = np.append(is_separator, True)
        sep_before[self.offsets] = sep_after[self.offsets] = True
        starts = np.flatnonzero(sep_before[:-1] & ~is_separator)
        ends = np.flatnonzero(sep_after[1:] & ~is_separator) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``i`` starts at word ``offsets[i]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        blocks = _sliding_uint64_view(self.data)
        sizes = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes += sizes.astype(np.uint64) * _GOLDEN_GAMMA

        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_ids] - byte_offsets, 8)]
        )
        tail_blocks = mix64(
            tail_blocks + byte_offsets.astype(np.uint64) * _GOLDEN_GAMMA
        )
        hashes[long_words] += np.add.reduceat(
            tail_blocks, sizes_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(hashes)

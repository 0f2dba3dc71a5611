"""Detect benchmark contamination in training text, allowing for word substitutions.

A document window counts as leaked if it differs from a benchmark window by at most a few words.
Each window is hashed under fixed masks (spaced seeds) that skip some positions, chosen so that at
least one mask skips all substituted words wherever they occur. Corpus and benchmark windows are
joined on the seed hash, and each candidate pair is verified word by word.

A bounded-size Bloom filter built from the benchmark seeds discards nearly all corpus seeds before
the join. It has no false negatives, and the text itself is never shuffled.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    make_valid_utf8,
    shiftrightunsigned,
    size,
)

from tabscore.llm.batches import Texts, hash_multipliers, concat_ranges, slice_batches
from tabscore.llm.documents import exclude_documents
from tabscore.operators.arrays import to_list_array
from tabscore.sources.workspace import stage

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_FILTER_PROBES = 3

_SEEDS_SCHEMA = "owner bigint, first_word bigint, seed bigint, words array<bigint>"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``window`` consecutive words with at most ``substitutions`` mismatches.

    Shorter benchmark items are matched in full, with proportionally fewer substitutions. Items
    with fewer than ``min_words`` words are indistinguishable from ordinary text and never match.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if not (
            0 <= self.substitutions <= self.window - 2
            and 2 <= self.min_words <= self.window
        ):
            raise ValueError(
                "A window needs two matching words, and no fewer than min_words"
            )

    def allowed(self, length: int) -> int:
        return self.substitutions * length // self.window

    def seeds(self, hashes: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """Yield one array of window hashes per spaced-seed mask.

        Window positions are assigned round-robin to k + 2 groups, and each mask covers two groups.
        Since k substitutions affect at most k groups, at least one mask always matches.
        """
        n_windows = max(0, len(hashes) - length + 1)
        n_groups = self.allowed(length) + 2
        group_hashes = np.full((n_groups, n_windows), length, np.uint64)
        for pos, multiplier in enumerate(hash_multipliers(length)):
            group_hashes[pos % n_groups] += hashes[pos : pos + n_windows] * multiplier
        return (first + second for first, second in combinations(group_hashes, 2))


@cache
def _build_separator_bitmap() -> np.ndarray:
    """Build a bitmap of the Unicode code points that are not letters, marks or numbers."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.packbits(
        [category[0] not in "LMN" for category in categories], bitorder="little"
    )


def _get_bits(bitmap: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return (bitmap.take(indices >> 3) >> (indices.astype(np.uint8) & 7) & 1).view(bool)


def _hash_words(
    column: pa.Array, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and the word offset of each text."""
    texts = Texts.of(pc.utf8_lower(column))
    is_separator = _get_bits(separators, np.arange(256)).take(texts.data)
    non_ascii_idx = np.flatnonzero(texts.data >= 0x80)
    non_ascii_bytes = texts.data[non_ascii_idx]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_separator[non_ascii_idx] = _get_bits(separators, code_points)[
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    words = texts.words(is_separator)
    return words.hashes(), words.offsets


@dataclass(frozen=True)
class _SeedFilter:
    """Blocked Bloom filter in which all probes for a seed fall within one 64-bit block."""

    bits: np.ndarray
    shift: int

    @classmethod
    def of(cls, seeds_df: DataFrame, n_seeds: int) -> "_SeedFilter":
        n_bits = min(
            1 << (_FILTER_BITS_PER_SEED * max(n_seeds, 1)).bit_length(),
            _MAX_FILTER_BITS,
        )
        shift = 65 - n_bits.bit_length()
        probe_mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(seed, {shift - 6 * probe}) & 63))"
            for probe in range(_FILTER_PROBES)
        )
        block_id = shiftrightunsigned("seed", shift + 6).alias("cell")
        # The driver collects at most one row per block, regardless of benchmark size.
        block_masks = (
            seeds_df.groupBy(block_id)
            .agg(expr(f"bit_or({probe_mask_sql}) AS bits"))
            .toArrow()
        )
        blocks = np.zeros(n_bits // 64, "<i8")
        blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks.view(np.uint8), shift)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be present in the benchmark."""
        first_probes = (seeds >> np.uint64(self.shift)).view(np.int64)
        candidates = np.flatnonzero(_get_bits(self.bits, first_probes))
        for probe in range(1, _FILTER_PROBES):
            bit = (seeds[candidates] >> np.uint64(self.shift - 6 * probe)).view(
                np.int64
            ) & 63
            candidates = candidates[
                _get_bits(self.bits, first_probes[candidates] & ~63 | bit)
            ]
        return candidates


def _build_seeded_windows(
    texts_df: DataFrame,
    config: OverlapConfig,
    lengths: list[int],
    seed_filter: _SeedFilter | None = None,
) -> DataFrame:
    """Expand (owner, text) rows into one row per window and mask.

    With ``seed_filter``, windows of all ``lengths`` are probed and only candidates are emitted.
    Without it, each text emits all its windows of length ``min(n_words, config.window)``.
    """
    separators = _build_separator_bitmap()

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes, offsets = _hash_words(batch["text"], separators)
            n_words = np.diff(offsets)
            for length in lengths:
                eligible = np.minimum(n_words, config.window) == length
                for seeds in config.seeds(hashes, length):
                    if seed_filter is None:
                        starts = concat_ranges(
                            offsets[:-1][eligible], n_words[eligible] - length + 1
                        )
                    else:
                        starts = seed_filter.passing(seeds)
                    rows = np.searchsorted(offsets, starts, side="right") - 1
                    in_bounds = starts + length <= offsets[rows + 1]
                    rows, starts = rows[in_bounds], starts[in_bounds]
                    if len(starts):
                        sizes = np.full(len(starts), length)
                        words = to_list_array(
                            hashes.view(np.int64)[concat_ranges(starts, sizes)], sizes
                        )
                        yield pa.record_batch(
                            {
                                "owner": batch["owner"].take(rows),
                                "first_word": starts - offsets[rows],
                                "seed": seeds[starts].view(np.int64),
                                "words": words,
                            }
                        )

    sanitized_df = texts_df.select(
        col("owner").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return sanitized_df.mapInArrow(hash_windows, _SEEDS_SCHEMA)


def find_leaked_windows(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find all document windows that match a benchmark item.

    Returns ``doc_id``, ``first_word``, ``n_words``, ``item_id`` and ``n_substituted``. Words are
    runs of letters and digits, compared in lowercase. If several items contain an identical
    window, only the smallest ``item_id`` is reported. Null and empty texts never match.
    """
    item_texts = benchmark.select(col("item_id").alias("owner"), "text")
    all_lengths = list(range(config.min_words, config.window + 1))
    item_seeds = stage(
        _build_seeded_windows(item_texts, config, all_lengths)
        .groupBy("seed", col("words").alias("item_words"))
        .agg(F.min("owner").alias("item_id"))
    )
    n_seeds, lengths = item_seeds.agg(
        count("*"), collect_set(size("item_words"))
    ).first()
    doc_texts = docs.select(col("doc_id").alias("owner"), "text")
    doc_seeds = _build_seeded_windows(
        doc_texts, config, sorted(lengths), _SeedFilter.of(item_seeds, n_seeds)
    )
    return (
        doc_seeds.join(item_seeds, "seed")
        .selectExpr(
            "owner AS doc_id",
            "first_word",
            "size(words) AS n_words",
            "item_id",
            "size(filter(words, (word, i) -> word != item_words[i])) AS n_substituted",
        )
        .where(f"n_substituted * {config.window} <= {config.substitutions} * n_words")
        .distinct()
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``contaminated``, ``n_leaked_words`` and ``item_ids``.

    Rows with the same ``doc_id``, including null, are aggregated. Other columns are ignored.
    """
    word_positions = expr("sequence(first_word, first_word + n_words - 1) AS covered")
    leaks = find_leaked_windows(docs, benchmark, config).select(
        "doc_id", "item_id", word_positions
    )
    all_doc_ids = docs.select(col("doc_id").cast("bigint"))
    return (
        leaks.unionByName(all_doc_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            expr("count(covered) > 0 AS contaminated"),
            expr(
                "bigint(size(array_distinct(flatten(collect_set(covered))))) AS n_leaked_words"
            ),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows with a contaminated ``doc_id``, keeping all columns. Nulls count as one id."""
    contaminated_ids = (
        find_leaked_windows(docs, benchmark, config).select("doc_id").distinct()
    )
    return exclude_documents(docs, stage(contaminated_ids))

"""Deterministic train/test splits, cross-validation folds and samples.

Randomness comes from a seeded hash of each row's keys (the ``_ticket`` column), so results do not
depend on storage layout, row order or partitioning, and are stable across task retries.
Splits and folds find a few cutoff values by scanning only the label and key columns, then assign
rows with a projection, so the full table is never shuffled.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from tabscore.operators.ordering import add_row_index
from tabscore.sources.tables import collect_at_most
from tabscore.spec import SEED

SPLITS = ("train", "test")
TEST_FRACTION = 0.2
MAX_CLASSES = 100

_BITS_PER_PASS = 10
_MAX_TICKETS_FETCHED = 100_000


def sampling_hash(keys: Sequence[str], seed: int) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the seed and the key columns."""
    return xxhash64(lit(seed), *keys)


def allocate_test_counts(
    class_sizes: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate ``ceil(test_fraction * n)`` test rows to classes by the largest remainder method.

    Ties are broken in favour of the smaller label.
    """
    n_rows = sum(class_sizes.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * n_rows)
    test_counts = {
        label: n_test * size // n_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        test_counts, key=lambda c: (-(n_test * class_sizes[c] % n_rows), c)
    )
    for label in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def stratified_split(
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for each class's exact quota of lowest-hash rows, else ``train``."""
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie between 0 and 1")
    key_hash = sampling_hash(keys, seed)
    hashes_df = rows.select(
        col(label).alias("_class"), key_hash.alias("_ticket"), *keys
    )
    is_test = lit(False)
    for cls, cutoff in _find_test_cutoffs(hashes_df, test_fraction).items():
        is_test |= (col(label) == cls) & _lexicographic_le(
            [key_hash, *map(col, keys)], cutoff
        )
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))


def _find_test_cutoffs(hashes_df: DataFrame, test_fraction: float) -> dict[int, tuple]:
    """Find the hash and keys of each class's last test row using radix selection.

    Each pass buckets the hashes by their next ten bits and keeps, per class, the bucket containing
    the target rank. Once few enough candidates remain, they are collected and sorted on the driver.
    """
    target_ranks = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        bucket = shiftright("_ticket", shift)
        counts_df = hashes_df.groupBy("_class", bucket).count()
        histogram = sorted(
            collect_at_most(counts_df, MAX_CLASSES << _BITS_PER_PASS, "class buckets")
        )
        if target_ranks is None:
            class_sizes = Counter()
            for cls, _, size in histogram:
                class_sizes[cls] += size
            target_ranks = allocate_test_counts(class_sizes, test_fraction)

        ranks_in_bucket = {}
        is_candidate = lit(False)
        n_candidates = 0
        for cls, prefix, size in histogram:
            if 0 < target_ranks[cls] <= size:
                ranks_in_bucket[cls] = target_ranks[cls]
                is_candidate |= (col("_class") == cls) & (bucket == prefix)
                n_candidates += size
            target_ranks[cls] -= size
        target_ranks, hashes_df = ranks_in_bucket, hashes_df.where(is_candidate)

        if n_candidates <= _MAX_TICKETS_FETCHED:
            candidates = sorted(hashes_df.collect())
            return {
                cls: [row[1:] for row in candidates if row[0] == cls][rank - 1]
                for cls, rank in target_ranks.items()
            }
    raise ValueError("A split needs keys that identify the rows")


def _lexicographic_le(columns: Sequence[Column], values: Sequence) -> Column:
    """Return a predicate for ``columns <= values`` in lexicographic order."""
    condition = lit(True)
    for column, value in zip(reversed(columns), reversed(values)):
        condition = (column < value) | ((column == value) & condition)
    return condition


def stratified_folds(
    rows: DataFrame, label: str, keys: Sequence[str], n_folds: int
) -> DataFrame:
    """Add ``fold`` by splitting each class, sorted by key, into contiguous, evenly sized folds."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    indexed_df = add_row_index(rows.select(label, *keys), [label, *keys], "_place")
    class_stats_df = indexed_df.groupBy(label).agg(F.min("_place"), count("*"))
    fold_ends = [
        start + math.ceil(Fraction(fold * size, n_folds)) - 1
        for _, start, size in collect_at_most(class_stats_df, MAX_CLASSES, "classes")
        for fold in range(1, n_folds)
    ]
    fold = lit(0)
    for cls, *last_keys, row_index in indexed_df.where(
        col("_place").isin(fold_ends)
    ).collect():
        is_after_cutoff = (col(label) == cls) & ~_lexicographic_le(
            [col(key) for key in keys], last_keys
        )
        fold += when(is_after_cutoff, fold_ends.count(row_index)).otherwise(0)
    return rows.withColumn("fold", fold)


def sample_rows(
    rows: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer."""
    return rows.orderBy(sampling_hash(keys, seed), *keys).limit(size)


def take_first_rows(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the first ``size`` rows in key order, with a 0-based ``row_no`` column."""
    row_no = row_number().over(Window.orderBy(*keys)) - 1
    return rows.orderBy(*keys).limit(size).select(row_no.alias("row_no"), "*")

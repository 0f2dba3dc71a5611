"""Near-duplicate grouping by exact similarity of word shingle sets, for groups of any size.

Exact duplicates are collapsed to one document before the join. A prefilter then prunes documents
that share too few shingles with the corpus to match any other, and ``set_join`` links the rest.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct

from tabscore.functions.sql_text import quoted
from tabscore.llm.batches import Texts, gram_hashes, map_slices, run_start_mask
from tabscore.llm.documents import (
    find_exact_duplicates,
    select_id_and_text,
    deduplicate_by_id,
    stage_and_cleanup_shuffle,
)
from tabscore.llm.fingerprints import find_shared_fingerprints
from tabscore.llm.set_join import SetJoinConfig, find_similar_groups
from tabscore.operators.joins import join_lookup

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTES_PER_SCREENED_SHINGLE = 18


def _iter_shingle_sets(texts: Texts, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as a sorted array of 64-bit hashes."""
    words = Texts(_LOWERCASE_TABLE.take(texts.data), texts.offsets).words()
    word_hashes = words.hashes()
    shingle_hashes = gram_hashes(word_hashes, shingle_size)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= shingle_size:
            doc_shingles = np.sort(shingle_hashes[start : stop - shingle_size + 1])
            yield doc_shingles[run_start_mask(doc_shingles)]
        else:
            yield gram_hashes(
                word_hashes[start:stop], max(1, stop - start)
            ) + np.uint64(stop - start)


def _min_overlap(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _min_prefix_overlap(size: int, percent: int) -> int:
    """Return how many shingles a set's prefix is guaranteed to share with any matching set."""
    return max(1, _min_overlap(size, percent) // 8)


def _prefilter_sets(
    docs: DataFrame,
    null_id_docs: DataFrame,
    n_bytes: int,
    shingle_size: int,
    percent: int,
):
    """Return each document's shingle set ``size``, with ``elements`` only for match candidates.

    Uses prefix filtering: a set must share ``t`` shingles with a match, so its ``size - t + m``
    smallest hashes include the first ``m`` of those. This holds for both sets, so the number of
    prefix hashes found in other sets' prefixes must be at least the ``m`` of the smallest possible
    match.
    """

    def get_prefix_hashes(batch: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefixes = [
            hashes[
                : len(hashes)
                - _min_overlap(len(hashes), percent)
                + _min_prefix_overlap(len(hashes), percent)
            ]
            for hashes in _iter_shingle_sets(batch, shingle_size)
        ]
        row_indices = np.repeat(np.arange(len(prefixes)), list(map(len, prefixes)))
        return row_indices, np.concatenate(prefixes), np.zeros_like(row_indices)

    def build_candidate_sets(text: pa.Array, n_shared: pa.Array) -> pa.Array:
        sets = list(_iter_shingle_sets(Texts.of(text), shingle_size))
        elements = [
            (
                hashes.view(np.int64)
                if n >= _min_prefix_overlap(_min_overlap(len(hashes), percent), percent)
                else None
            )
            for hashes, n in zip(sets, n_shared.to_pylist())
        ]
        fields = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(elements, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "elements"])

    shared_hashes = find_shared_fingerprints(
        docs, get_prefix_hashes, n_bytes // _BYTES_PER_SCREENED_SHINGLE
    )
    docs_with_counts = docs.join(
        shared_hashes.groupBy("doc_id").count().hint("merge"), "doc_id", "left"
    )
    n_shared = expr("nvl(count, 0) AS n_shared")
    result_type = "struct<size: bigint, elements: array<bigint>>"
    shingle_set = map_slices(
        build_candidate_sets, result_type, col("text"), n_shared
    ).alias("own_set")
    all_docs = docs_with_counts.unionByName(null_id_docs, allowMissingColumns=True)
    return stage_and_cleanup_shuffle(
        all_docs.select("doc_id", shingle_set).select("doc_id", "own_set.*")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, config: SetJoinConfig = SetJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's min id).

    A shingle is a 64-bit hash of ``shingle_size`` consecutive words, split on ASCII whitespace with
    A-Z lowercased. A shorter text forms a single shingle. Null texts and texts with no words match
    nothing. Rows with the same ``doc_id`` are treated as one document, using the lexicographically
    greatest text. Rows with a null id match nothing and have a null component. Other columns are
    ignored.
    """
    duplicates, n_bytes = find_exact_duplicates(docs)
    originals = deduplicate_by_id(docs).join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    null_id_docs = select_id_and_text(docs).where("doc_id IS NULL")
    shingle_sets = _prefilter_sets(
        originals, null_id_docs, n_bytes, shingle_size, config.percent
    )

    groups = shingle_sets.join(
        find_similar_groups(shingle_sets, config), "doc_id", "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "nvl(component_id, doc_id) AS component_id"
    )
    original_groups = groups.withColumnRenamed("doc_id", "original_id").join(
        duplicates.select("original_id").distinct(), "original_id", "left_semi"
    )
    duplicate_groups = join_lookup(
        duplicates, stage_and_cleanup_shuffle(original_groups), ["original_id"], "inner"
    )
    return groups.union(
        duplicate_groups.selectExpr(
            "doc_id", "n_shingles", "if(n_shingles > 0, component_id, doc_id)"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, config: SetJoinConfig = SetJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, plus all null-id rows."""
    duplicates = find_near_duplicate_groups(docs, shingle_size, config).where(
        "component_id < doc_id"
    )
    max_text_row = max_by(struct(*map(quoted, docs.columns)), coalesce("text", lit("")))
    deduplicated = (
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(max_text_row.alias("row"))
        .join(duplicates.select("doc_id"), "doc_id", "left_anti")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))

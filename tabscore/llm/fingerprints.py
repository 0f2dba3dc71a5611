"""Detection of document fingerprints that occur more than once in the corpus.

This is the prefilter for the exact matchers. There is roughly one fingerprint every few words, so
they are shuffled as packed arrays, with one row per document batch and hash bucket.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabscore.llm.batches import (
    Texts,
    mix64,
    run_start_mask,
    run_start_indices,
    slice_batches,
)
from tabscore.session import get_shuffle_partitions

# Returns the row index, 64-bit hash and integer payload (``note``) of each fingerprint in a batch.
Fingerprinter = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]

_FIELD_DTYPES = {
    "hash": np.uint64,
    "doc_id": np.int64,
    "note": np.int64,
    "shared": np.bool_,
}
_FINGERPRINTS_PER_BUCKET = 200_000
_BATCH_BYTES = 1 << 24


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all duplicated hashes, and the same minus one representative per value."""
    order = np.argsort(hashes)
    equals_previous = ~run_start_mask(hashes[order])
    is_duplicate, is_redundant = np.empty((2, len(hashes)), dtype=bool)
    is_duplicate[order], is_redundant[order] = (
        equals_previous | np.roll(equals_previous, -1),
        equals_previous,
    )
    return is_duplicate, is_redundant


def _bucket_fingerprints(
    batch: pa.RecordBatch, fingerprinter: Fingerprinter, n_buckets: int
) -> pa.RecordBatch:
    fingerprints = []
    for chunk in slice_batches([batch], "text"):
        row_indices, hashes, payloads = fingerprinter(Texts.of(chunk["text"]))
        fingerprints.append((hashes, chunk["doc_id"].to_numpy()[row_indices], payloads))
    hashes, doc_ids, payloads = map(np.concatenate, zip(*fingerprints))

    # A hash repeated within the batch is already known to be shared. Bucket one occurrence by hash
    # and the rest by doc_id, so even a hash present in every document cannot skew a bucket.
    is_shared, is_redundant = _find_duplicate_hashes(hashes)
    hashes[is_redundant] = mix64(doc_ids[is_redundant].view(np.uint64))
    buckets = ((hashes >> 8) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bounds = np.append(run_start_indices(buckets[order]), len(order))
    columns = {"bucket": buckets[order[bounds[:-1]]].astype(np.int64)}
    for (name, dtype), values in zip(
        _FIELD_DTYPES.items(), (hashes, doc_ids, payloads, is_shared)
    ):
        values = values[order].astype(dtype, copy=False)
        columns[name] = Texts(
            values.view(np.uint8), bounds * values.itemsize
        ).to_arrow()
    return pa.record_batch(columns)


def _find_shared_in_bucket(rows: pa.Table) -> pa.Table:
    hashes, doc_ids, payloads, is_shared = (
        Texts.of(rows[name].combine_chunks()).data.view(dtype)
        for name, dtype in _FIELD_DTYPES.items()
    )
    mask = is_shared | _find_duplicate_hashes(hashes)[0]
    return pa.table({"doc_id": doc_ids[mask], "note": payloads[mask]})


def find_shared_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter, estimated_count: int
) -> DataFrame:
    """Return the ``doc_id`` and ``note`` of every fingerprint whose hash occurs more than once.

    ``docs`` must have one row per ``doc_id``, in an order that is deterministic across task retries.
    ``estimated_count`` is the approximate number of fingerprints and only sets the bucket count.
    """
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        estimated_count // _FINGERPRINTS_PER_BUCKET,
    )

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            yield _bucket_fingerprints(batch, fingerprinter, n_buckets)

    schema = ", ".join(["bucket bigint", *(f"{name} binary" for name in _FIELD_DTYPES)])
    buckets = docs.mapInArrow(fingerprint_partition, schema).groupBy("bucket")
    return buckets.applyInArrow(_find_shared_in_bucket, "doc_id bigint, note bigint")

"""Training data stored as compact NumPy blocks on the executors, for multi-pass algorithms."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel

from tabscore.models.classifier import Examples
from tabscore.operators.arrays import rebatch_to_tables
from tabscore.operators.sampling import sampling_hash

# The JVM already stores blocks as raw bytes. A serialised storage level would decompress them on
# every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class Block(NamedTuple):
    """Consecutive rows of one partition. ``seed`` depends on the first row's keys, not the task."""

    seed: int
    values: np.ndarray
    actual: np.ndarray

    def random(self, stream_id: int) -> np.random.Generator:
        """Return a random generator that is deterministic for this block and ``stream_id``."""
        return np.random.default_rng([self.seed, stream_id])


def build_blocks(
    examples: Examples,
    encode: Callable[[np.ndarray], np.ndarray],
    rows_per_block: int,
    seed: int,
) -> RDD:
    """Pack the examples into blocks of at most ``rows_per_block`` rows with encoded features."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_to_tables(batches, rows_per_block):
            key_hashes, labels, features = table.columns
            values = encode(
                np.asarray(pc.list_flatten(features)).reshape(len(table), -1)
            )
            block = (
                key_hashes[0].as_py() % 2**64,
                values,
                np.asarray(labels, np.uint8),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    # Spark checks the size of every column in an Arrow batch after each row, so pass the features
    # as a single array column.
    columns = [
        sampling_hash(examples.keys, seed),
        "actual",
        examples.as_array().alias("features"),
    ]
    serialized_df = examples.rows.select(*columns).mapInArrow(
        serialize_blocks, "block binary"
    )
    return serialized_df.rdd.map(lambda row: Block(*pickle.loads(row.block)))


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist the blocks on the executors and unpersist them on exit."""
    try:
        yield blocks.persist(BLOCK_STORAGE)
    finally:
        blocks.unpersist()

"""Materialise intermediate results in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabscore.sources.files import resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where it is unset, a single-machine session gets a temporary folder and a cluster an error.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tabscore-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path from ``new_scratch_path`` and delete it on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, path = resolve_path(spark, scratch_dir)
        fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage, preserving partitions and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet, so reads of wide tables benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

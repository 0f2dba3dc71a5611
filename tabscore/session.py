"""Helpers for configuring a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def session_builder(app_name: str = "tabscore") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Jobs also run on any other session."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            # The JVM does not JIT-compile generated methods larger than this limit.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        }
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def balanced_partition_count(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return the smallest multiple of the core count that keeps partitions under ``rows_per_task`` rows."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * (n_rows // (n_cores * rows_per_task) + 1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently, so executors left idle by one can work on another.

    Results are returned in input order. Each action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Helpers for starting streaming queries and reading their output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabscore.functions.sql_text import quoted
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import table_path

# State is never evicted, so it must be stored off the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A running query, a ``read`` function for its output so far, and its cached DataFrames."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    cached: tuple[DataFrame, ...] = ()

    def result(self) -> DataFrame:
        """Wait for a job started without an ``interval`` to finish, then return its output."""
        try:
            self.query.awaitTermination()
        finally:
            for df in self.cached:
                df.unpersist()
        return self.read()


def start(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_location = OutputFolder(output).location(f"_progress/{name}")
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless already configured."""
    defaults = {
        k: v
        for k, v in _ROCKSDB_STATE_CONFIG.items()
        if spark.conf.get(k, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


def start_partitioned_append(
    stream_df: DataFrame,
    partition_col: str,
    output: str,
    name: str,
    interval: str | None,
) -> StreamingJob:
    """Append each row exactly once to the Parquet table ``name``, partitioned by ``partition_col``.

    The partitions share one commit log, so read from the table root and filter on the partition
    column instead of reading a partition directory directly.
    """
    path = table_path(output, name)
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(partition_col)
        .option("path", path)
    )
    reader = stream_df.sparkSession.read.schema(stream_df.schema)
    query = start(writer, output, name, interval)
    return StreamingJob(
        query, lambda: reader.parquet(path).select(*map(quoted, stream_df.columns))
    )

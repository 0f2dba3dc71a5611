"""Streaming file sources, and replay of static tables for backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.types import StructType

from tabscore.sources.inputs import Source, add_file_metadata
from tabscore.sources.workspace import new_scratch_path

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_row_stream(
    spark: SparkSession,
    source: Source,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return a DataFrame unchanged, or stream a directory's Parquet files, oldest first."""
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source)


def read_upload_stream(
    spark: SparkSession, source: Source, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of CSV files under a directory, recursively. A file never spans batches."""
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return add_file_metadata(reader.text(source, recursiveFileLookup=True))


def replay_as_stream(
    df: DataFrame, order_col: str, schema: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a static table in at least ``n_batches`` micro-batches, by ascending ``order_col``."""
    spark = df.sparkSession
    replay_dir = new_scratch_path(df.sparkSession, "replay")
    df = df.to(StructType.fromDDL(schema))
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = df.select(percentile_approx(order_col, quantiles)).first()[0] or []
    batch_index = lit(0)
    for bound in upper_bounds[:-1]:
        exceeds_bound = col(order_col) > lit(str(bound)).cast(
            df.schema[order_col].dataType
        )
        batch_index += when(exceeds_bound, 1).otherwise(0)
    for i in range(n_batches):
        df.where(batch_index == i).write.mode("append").parquet(replay_dir)
    n_files = len(spark.read.schema(schema).parquet(replay_dir).inputFiles())
    return read_row_stream(spark, replay_dir, schema, n_files // n_batches)

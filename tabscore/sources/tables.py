"""Helpers for reading Parquet tables and safely moving small datasets to and from the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which can be a single file or a directory of files."""
    return spark.read.parquet(table_path(directory, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to bypass Python workers."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([list(c) for c in columns], struct.names), struct
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` that lists all missing columns, if there are any."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in present]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")

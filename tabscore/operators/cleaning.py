"""Row and column cleaning operations that need no fitted state."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from tabscore.functions.missing import number_or_null, text_or_null
from tabscore.functions.sql_text import quoted

_CLEANERS = {"string": text_or_null, "double": number_or_null, "float": number_or_null}


def clean_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim strings and replace empty strings and NaN with null in ``columns`` (default: all)."""
    selected_dtypes = [
        (name, dtype) for name, dtype in df.dtypes if columns is None or name in columns
    ]
    return df.withColumns(
        {
            name: _CLEANERS[dtype](quoted(name))
            for name, dtype in selected_dtypes
            if dtype in _CLEANERS
        }
    )


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so names can be swapped. Unmatched entries are ignored."""
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def count_nulls(columns: Sequence[str]) -> Column:
    """Return an expression counting the nulls across ``columns`` in each row."""
    return expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NULL)" for name in columns)])
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (default: all)."""
    return df.dropna(subset=[quoted(name) for name in columns or df.columns])


def drop_duplicate_deliveries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate identical rows that were delivered more than once under the same key.

    Duplicates are combined before the shuffle, so a heavily repeated row does not cause skew. Batch
    input is hashed on all columns, so select the required ones first. Streaming state stores only
    the keys.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].to_numpy())

    # Spark's streaming deduplication has no map-side combine, so deduplicate each batch first.
    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of ``types``, such as ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]

"""Helpers for converting record batches between Arrow and NumPy within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tabscore.functions.sql_text import quoted


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack numeric columns into a rows x columns float64 matrix, converting null to NaN."""
    return np.stack(
        [np.asarray(column, dtype=np.float64) for column in columns], axis=1
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes, one list per row."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows. The last table may be shorter."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= n_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, n_rows)
            buffer = table.slice(n_rows).to_batches()
            n_buffered = n_buffered - n_rows
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def map_rows(
    func: Callable[[np.ndarray], np.ndarray | pa.Array],
    columns: Sequence[str],
    result_type: str,
    batch_size: int | None = None,
) -> Column:
    """Return an Arrow UDF column that applies ``func`` to each batch of ``columns`` as a matrix.

    Only those columns are serialised to Python. A 2-D result becomes one array per row. If ``func``
    has high per-call overhead, set ``batch_size`` to override the session's Arrow batch size.
    """

    def apply_func(arrays: Iterable[pa.Array | pa.ChunkedArray]) -> pa.Array:
        result = func(to_matrix(arrays))
        if isinstance(result, np.ndarray) and result.ndim == 2:
            return to_list_array(result.ravel(), np.full(len(result), result.shape[1]))
        return result if isinstance(result, pa.Array) else pa.array(result)

    def compute_batch(batch: pa.Array) -> pa.Array:
        return apply_func(batch.flatten())

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for table in rebatch_to_tables(
            map(pa.RecordBatch.from_struct_array, batches), batch_size
        ):
            yield apply_func(table.columns)

    udf = arrow_udf(compute_batches if batch_size else compute_batch, result_type)
    return udf(expr(f"struct({', '.join(map(quoted, columns))})"))

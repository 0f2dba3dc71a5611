"""Helpers for running DuckDB SQL on Parquet tables and comparing results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 2e-9


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _values_match(found, expected) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        is_close = math.isclose(
            found, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
        return is_close or (math.isnan(found) and math.isnan(expected))
    return found == expected and type(found) is type(expected)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-double columns first, so rounding cannot reorder rows with distinct keys."""
    column_order = sorted(
        range(table.num_columns), key=lambda c: "double" in str(table.schema.types[c])
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[c]) for c in column_order])


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    assert found.column_names == expected.column_names, (
        found.column_names,
        expected.column_names,
    )
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert _values_match(row, expected_row), f"{row} is not {expected_row}"


def rank_sum_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    n_positive = labels.sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )

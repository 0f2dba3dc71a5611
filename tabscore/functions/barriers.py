"""Keeping the optimiser from repeating costly work."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """The value behind a one-row generator.

    A later filter on a plain column is pushed below it with a copy of the column's expression
    for every mention. It cannot be pushed below a generator.
    """
    return explode(array(value))

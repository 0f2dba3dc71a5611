"""The common interface of fitted classifiers and the container for their training data."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tabscore.functions.sql_text import quoted
from tabscore.sources.workspace import checkpoint

# Each training iteration has a per-partition overhead and also waits for the largest partition, so
# the partition count grows with the square root of the row count until partitions reach the maximum.
_MIN_ROWS_PER_PARTITION = 5_000
_MAX_ROWS_PER_PARTITION = 500_000

_VECTOR_COLUMN = "_feature_vector"


class Classifier(Protocol):
    """A fitted binary classifier over named feature columns."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (higher means class 1 is more likely), ``probability`` and ``prediction``."""

    def save(self, spark: SparkSession, folder: str) -> None: ...


def with_predictions_from_probability(df: DataFrame, probability: Column) -> DataFrame:
    """Add ``score``, ``probability`` and ``prediction`` from a probability; exactly 0.5 predicts 0."""
    scored_df = df.withColumn("score", probability)
    return scored_df.selectExpr(
        "*", "score AS probability", "int(score > 0.5) AS prediction"
    )


def with_predictions_from_log_odds(df: DataFrame, log_odds: Column) -> DataFrame:
    """Add ``score``, ``probability`` and ``prediction`` from log-odds.

    The score is the log-odds, which preserves the ranking where probabilities saturate.
    """
    scored_df = df.withColumn("score", log_odds)
    return scored_df.selectExpr(
        "*", "1 / (1 + exp(-score)) AS probability", "int(score > 0) AS prediction"
    )


def with_feature_vector(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the features into the single vector column that MLlib expects."""
    aliases = {f"_{output_col}_{i}": feature for i, feature in enumerate(features)}
    aliased_df = df.selectExpr(
        "*", *(f"{quoted(feature)} AS {alias}" for alias, feature in aliases.items())
    )
    assembler = VectorAssembler(inputCols=list(aliases), outputCol=output_col)
    return assembler.transform(aliased_df).drop(*aliases)


@dataclass(frozen=True)
class Examples:
    """Training data: key columns, non-null feature columns, and the 0/1 label in ``actual``."""

    rows: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...]
    known_counts: tuple[int, int] | None = None

    @cached_property
    def _class_counts(self) -> tuple[int, int]:
        counts_df = self.rows.agg(count("*"), expr("count_if(actual = 1)"))
        return self.known_counts or tuple(counts_df.first())

    @property
    def n_rows(self) -> int:
        return self._class_counts[0]

    @property
    def n_positive(self) -> int:
        return self._class_counts[1]

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    def arranged(self) -> "Examples":
        """Repartition by key, sort within partitions and checkpoint.

        Random sampling depends on partitioning and row order as well as the seed. Both are
        determined by the data alone, so a model is reproducible on a cluster of any size.
        """
        n_partitions = max(
            math.ceil(self.n_rows / _MAX_ROWS_PER_PARTITION),
            math.isqrt(self.n_rows // _MIN_ROWS_PER_PARTITION),
            1,
        )
        df = self.rows.repartition(n_partitions, *self.keys).sortWithinPartitions(
            *self.keys
        )
        return replace(self, rows=checkpoint(df), known_counts=self._class_counts)

    @contextmanager
    def cached(self) -> Iterator["Examples"]:
        """Cache the rows and their feature vectors in columnar form for reuse across fits.

        Partitioning and row order are preserved.
        """
        df = self._with_vectors().cache()
        try:
            df.count()
            yield replace(self, rows=df)
        finally:
            df.unpersist()

    def where(self, condition: Column) -> "Examples":
        return replace(self, rows=self.rows.where(condition), known_counts=None)

    def as_array(self) -> Column:
        """Return the features as one array of doubles. Nulls become NaN, which MLlib rejects."""
        feature_exprs = (
            f"ifnull(double({quoted(name)}), double('NaN'))" for name in self.features
        )
        return expr(f"array({', '.join(feature_exprs)})")

    def vectors(self) -> DataFrame:
        """Return a DataFrame with the ``features`` and ``label`` columns that MLlib expects."""
        return self._with_vectors().selectExpr(
            f"{_VECTOR_COLUMN} AS features", "double(actual) AS label"
        )

    def _with_vectors(self) -> DataFrame:
        if _VECTOR_COLUMN in self.rows.columns:
            return self.rows
        return self.rows.withColumn(_VECTOR_COLUMN, array_to_vector(self.as_array()))

"""Ordinary least squares in two scans, with aggregates sized by feature count, not row count."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from tabscore.functions.sql_text import quoted
from tabscore.models.linear import LinearModel
from tabscore.operators.arrays import to_matrix

# Eigenvalues of the feature correlation matrix below this threshold are treated as rounding error.
_VARIANCE_EPSILON = 1e-12


class LeastSquaresModel(LinearModel):
    """Linear regression. ``score`` is the estimate; ``probability`` and ``prediction`` are null."""

    name = "least_squares"

    def transform(self, df: DataFrame) -> DataFrame:
        null_columns = {
            "probability": expr("double(NULL)"),
            "prediction": expr("int(NULL)"),
        }
        return df.withColumns({"score": self.margin(), **null_columns})


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LeastSquaresModel | None:
    """Fit least squares with an unpenalised intercept, or return None if ``df`` is empty.

    The input must have no missing values. If features are constant or collinear, the minimum-norm
    solution is returned.
    """
    columns = [f"double({quoted(name)})" for name in (*features, target)]
    n_rows, means, has_variance = df.select(
        count("*"),
        array(*(expr(f"avg({column})") for column in columns)),
        array(*(expr(f"min({column}) < max({column})") for column in columns)),
    ).first()
    if not n_rows:
        return None
    means = np.array(means)
    scatter = _scatter_matrix(df.selectExpr(*columns), means) * np.outer(
        has_variance, has_variance
    )
    weights = _solve_min_norm(scatter[:-1, :-1], scatter[:-1, -1])
    intercept = float(means[-1] - means[:-1] @ weights)
    return LeastSquaresModel(intercept, dict(zip(features, weights.tolist())))


def _scatter_matrix(df: DataFrame, means: np.ndarray) -> np.ndarray:
    """Compute the sum of mean-centred cross products for each pair of columns."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(means), len(means)))
        for batch in batches:
            centered = to_matrix(batch.columns) - means
            total += centered.T @ centered
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    partial_sums_df = df.mapInArrow(sum_products, "cell bigint, product double")
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["product"].to_numpy().reshape(len(means), -1)


def _solve_min_norm(scatter: np.ndarray, target_scatter: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations.

    Rank is determined from the correlation matrix, so it does not depend on feature scale.
    """
    weights = np.zeros(len(scatter))
    active = np.flatnonzero(np.diag(scatter) > 0)
    scales = np.sqrt(np.diag(scatter)[active])
    eigvals, eigvecs = np.linalg.eigh(
        scatter[np.ix_(active, active)] / np.outer(scales, scales)
    )
    eigvecs = eigvecs / scales[:, None]
    nonzero = eigvals > _VARIANCE_EPSILON
    solution = eigvecs[:, nonzero] @ (
        target_scatter[active] @ eigvecs[:, nonzero] / eigvals[nonzero]
    )
    null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero])
    weights[active] = solution - null_basis @ (solution @ null_basis)
    return weights

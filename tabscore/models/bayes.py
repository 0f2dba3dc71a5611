"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single expression."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, greatest, least, lit, when

from tabscore.functions.sql_text import double_literal, quoted
from tabscore.models.classifier import Examples, with_predictions_from_log_odds
from tabscore.operators.cleaning import count_nulls
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import collect_at_most, read_table, create_small_dataframe

GAUSSIANS_TABLE = "saved_normals"

# Log-odds are clipped to this magnitude so that they stay finite for any input.
_MAX_LOG_ODDS = 1e300


@dataclass(frozen=True)
class ClassGaussian:
    """The normal distribution of one feature within one class, with the class prior."""

    label: int
    prior: float
    feature: str
    mean: float
    variance: float


def _log_density_ratio_sql(one: ClassGaussian, zero: ClassGaussian) -> str:
    """Build the SQL for a feature's log density ratio of class 1 to class 0.

    The difference of two squares is factored into a product of two linear terms.
    """
    slope_one, slope_zero = (
        1 / math.sqrt(2 * gaussian.variance) for gaussian in (one, zero)
    )
    factors = (
        f"({double_literal(slope_zero + sign * slope_one)} * {quoted(one.feature)}"
        f" - {double_literal(slope_zero * zero.mean + sign * slope_one * one.mean)})"
        for sign in (1, -1)
    )
    return f"{' * '.join(factors)} + {double_literal(math.log(slope_one / slope_zero))}"


@dataclass(frozen=True)
class GaussianBayes:
    """Gaussian naive Bayes classifier.

    The score is null if the row has a missing feature, or if the training data lacked a class or
    had zero variance.
    """

    normals: tuple[ClassGaussian, ...]

    @classmethod
    def fit(cls, examples: Examples, var_smoothing: float) -> "GaussianBayes":
        """Fit the model, adding ``var_smoothing`` times the largest feature variance to all variances."""
        columns = [quoted(name) for name in examples.features]
        stats_df = examples.rows.rollup("actual").agg(
            count("*").alias("size"),
            expr(f"array({', '.join(f'avg({c})' for c in columns)}) AS means"),
            expr(f"array({', '.join(f'var_pop({c})' for c in columns)}) AS variances"),
        )
        stats_by_class = {row.actual: row for row in stats_df.collect()}
        overall = stats_by_class.pop(None, None)
        epsilon = var_smoothing * max(overall.variances) if overall else 0.0
        return cls(
            tuple(
                ClassGaussian(
                    label, row.size / overall.size, name, mean, variance + epsilon
                )
                for label, row in sorted(stats_by_class.items())
                for name, mean, variance in zip(
                    examples.features, row.means, row.variances
                )
            )
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: Sequence[str]
    ) -> "GaussianBayes":
        gaussians_df = read_table(spark, folder, GAUSSIANS_TABLE)
        rows = collect_at_most(gaussians_df, 2 * len(features), "class distributions")
        rows.sort(key=lambda row: (row.label, features.index(row.feature)))
        return cls(tuple(ClassGaussian(**row.asDict()) for row in rows))

    def save(self, spark: SparkSession, folder: str) -> None:
        schema = "label int, prior double, feature string, mean double, variance double"
        gaussians_df = create_small_dataframe(spark, map(astuple, self.normals), schema)
        OutputFolder(folder).parquet(GAUSSIANS_TABLE, gaussians_df.coalesce(1))

    def transform(self, df: DataFrame) -> DataFrame:
        negative, positive = (
            [g for g in self.normals if g.label == label] for label in (0, 1)
        )
        if (
            not negative
            or not positive
            or any(gaussian.variance <= 0 for gaussian in self.normals)
        ):
            return with_predictions_from_log_odds(df, expr("double(NULL)"))
        terms = [double_literal(math.log(positive[0].prior / negative[0].prior))]
        terms += map(_log_density_ratio_sql, positive, negative)
        log_odds = greatest(
            least(expr(" + ".join(terms)), lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)
        )
        is_complete = count_nulls([gaussian.feature for gaussian in positive]) == 0
        return with_predictions_from_log_odds(df, when(is_complete, log_odds))

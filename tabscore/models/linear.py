"""Linear models stored as a weights table and scored with a single SQL expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabscore.functions.sql_text import double_literal, quoted
from tabscore.models.classifier import with_predictions_from_log_odds
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import collect_at_most, read_table, create_small_dataframe

WEIGHTS_TABLE = "saved_weights"
INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus a weighted sum of features. ``loss`` is the training loss in SQL."""

    intercept: float
    weights: Mapping[str, float]
    loss: ClassVar[str]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, features: Sequence[str]) -> Self:
        weights_df = read_table(spark, folder, WEIGHTS_TABLE).select("term", "weight")
        terms = dict(collect_at_most(weights_df, len(features) + 1, "weights"))
        if set(terms) != {INTERCEPT, *features}:
            raise ValueError(f"The weights in {folder} do not match the feature list")
        return cls(terms[INTERCEPT], {name: terms[name] for name in features})

    def save(self, spark: SparkSession, folder: str) -> None:
        OutputFolder(folder).parquet(WEIGHTS_TABLE, self.terms(spark).coalesce(1))

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [(INTERCEPT, self.intercept), *self.weights.items()]
        return create_small_dataframe(spark, rows, "term string, weight double")

    def margin(self) -> Column:
        products = (
            f"{double_literal(w)} * {quoted(name)}" for name, w in self.weights.items()
        )
        return expr(" + ".join([double_literal(self.intercept), *products]))

    def objective(self, df: DataFrame, c: float) -> float:
        """Compute the training objective, ``||w||^2 / 2`` plus ``c`` times the loss over ``df``."""
        functional_margin = (self.margin() * expr("2 * actual - 1")).alias("agreement")
        loss = (
            df.select(functional_margin)
            .selectExpr(f"coalesce(sum({self.loss}), 0D)")
            .first()[0]
        )
        return sum(weight**2 for weight in self.weights.values()) / 2 + c * loss


class LogisticModel(LinearModel):
    """Logistic regression model. The margin is the log-odds of class 1."""

    loss = "greatest(-agreement, 0D) + log1p(exp(-abs(agreement)))"

    def transform(self, df: DataFrame) -> DataFrame:
        return with_predictions_from_log_odds(df, self.margin())


class SupportVectorModel(LinearModel):
    """Linear SVM model. The margin ranks and classifies rows; ``probability`` is always null."""

    loss = "greatest(1 - agreement, 0D)"

    def transform(self, df: DataFrame) -> DataFrame:
        return with_predictions_from_log_odds(df, self.margin()).withColumn(
            "probability", expr("double(NULL)")
        )

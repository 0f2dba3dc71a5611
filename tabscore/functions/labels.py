"""Binary class labels derived by thresholding a numeric column."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from tabscore.functions.sql_text import as_number


@dataclass(frozen=True)
class LabelRule:
    """Rule that assigns label 1 when ``source >= threshold`` (``>`` if not ``inclusive``).

    Missing source values get label 0.
    """

    name: str
    source: str
    threshold: float
    inclusive: bool = True

    def column(self) -> Column:
        value = expr(as_number(self.source))
        is_positive = (
            value >= self.threshold if self.inclusive else value > self.threshold
        )
        return when(is_positive, 1).otherwise(0).alias(self.name)

    def apply(self, df: DataFrame) -> DataFrame:
        """Append the label as the last column, replacing any column with the same name."""
        return df.drop(self.name).select("*", self.column())

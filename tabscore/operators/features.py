"""Feature definitions and the ordered feature list that turns raw columns into model input.

A ``FeatureList`` carries its fitted state, so training, batch scoring and streaming all build
features through the same projection and nothing is ever refitted at scoring time.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tabscore.functions.barriers import with_pushdown_barrier
from tabscore.functions.missing import MISSING_CATEGORY, WHITESPACE
from tabscore.functions.sql_text import as_number, double_literal, quoted, text_literal
from tabscore.operators import encoding
from tabscore.sources.tables import require_columns

# How to handle an out-of-vocabulary category: return null, use the next free code, or raise.
UnseenPolicy = Literal["null", "extra", "error"]

# Unary primitives applied to an input timestamp column.
DATE_PRIMITIVES = {
    "year": "year({})",
    "month": "month({})",
    "day": "day({})",
    "hour": "hour({})",
}

# Binary primitives applied to two previously defined features.
PAIR_PRIMITIVES = {
    "add": "{} + {}",
    "greater_than": "coalesce({} > {}, false)",
    "less_than": "coalesce({} < {}, false)",
    "multiply": "{} * {}",
    "subtract": "{} - {}",
}


@dataclass(frozen=True)
class Feature:
    """The definition and fitted state of a single feature.

    In addition to the date and pair primitives, three primitives read a single input column:

    - ``number``: the numeric value, with NaN converted to null.
    - ``scale``: ``(value - center) / spread``; 0 for a missing value or a spread of 0.
    - ``encode``: the index of the trimmed, imputed string in ``vocabulary``. A vocabulary too large
      to inline in the query plan is stored as ``n_table_codes`` rows of the list's code table.
    """

    name: str
    primitive: str
    inputs: tuple[str, ...]
    center: float = 0.0
    spread: float = 1.0
    vocabulary: tuple[str, ...] = ()
    n_table_codes: int = 0

    def sql(self, unseen: UnseenPolicy) -> str:
        """Return the Spark SQL expression that computes the feature."""
        source = quoted(self.inputs[0])
        if self.primitive in PAIR_PRIMITIVES:
            operands = (f"double({quoted(name)})" for name in self.inputs)
            return PAIR_PRIMITIVES[self.primitive].format(*operands)
        if self.primitive in DATE_PRIMITIVES:
            return DATE_PRIMITIVES[self.primitive].format(source)
        if self.primitive == "number":
            return as_number(self.inputs[0])
        if self.primitive == "scale":
            centered = f"{as_number(self.inputs[0])} - {double_literal(self.center)}"
            return (
                f"coalesce(try_divide({centered}, {double_literal(self.spread)}), 0D)"
            )
        if self.primitive == "encode":
            code = (
                self._joined_code() if self.n_table_codes else self._inline_code(source)
            )
            return f"coalesce({code}, {self._code_if_unseen(unseen)})"
        raise ValueError(
            f"Feature {self.name} has the unknown primitive {self.primitive!r}"
        )

    def _joined_code(self) -> str:
        """Return SQL for the code that ``FeatureList.apply`` joined in under the feature's name."""
        return f"CAST({quoted(self.name)} AS {'int' if self.n_table_codes < 2**31 else 'bigint'})"

    def _inline_code(self, source: str) -> str:
        codes = {
            value: code
            for code, value in enumerate(self.vocabulary)
            if value and value == value.strip(WHITESPACE)
        }
        if MISSING_CATEGORY in codes:
            codes[""] = codes[MISSING_CATEGORY]
        if not codes:
            return "int(NULL)"
        cleaned = f"btrim(coalesce(string({source}), ''), {text_literal(WHITESPACE)})"
        # Look up the raw value first: most values match as is and can skip the trim.
        return f"coalesce({_code_lookup_sql(codes, f'string({source})')}, {_code_lookup_sql(codes, cleaned)})"

    def _code_if_unseen(self, unseen: UnseenPolicy) -> str:
        error_message = text_literal(
            f"{self.name} holds a value that was not seen in fitting"
        )
        return {
            "null": "NULL",
            "extra": str(self.n_table_codes or len(self.vocabulary)),
            "error": f"raise_error({error_message})",
        }[unseen]


def _code_lookup_sql(codes: dict[str, int], value_sql: str) -> str:
    """Return SQL that looks up the code for a string expression, or null if there is no match.

    Uses arrays because Spark would rewrite a map lookup into one branch per value and
    re-evaluate the expression in each branch.
    """
    position = (
        f"array_position(array({', '.join(map(text_literal, codes))}), {value_sql})"
    )
    return f"get(array(NULL, {', '.join(map(str, codes.values()))}), int({position}))"


@dataclass(frozen=True)
class FeatureList:
    """Features in model input order. ``codes`` is the lookup table for large vocabularies."""

    features: tuple[Feature, ...]
    codes: DataFrame | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.names):
            raise ValueError("Feature names must be unique")

    def __iter__(self) -> Iterator[Feature]:
        return iter(self.features)

    def __len__(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self]

    @property
    def source_columns(self) -> list[str]:
        """The input columns that the features read."""
        input_columns = (
            f.inputs[0] for f in self if f.primitive not in PAIR_PRIMITIVES
        )
        return list(dict.fromkeys(input_columns))

    def made_by(self, *primitives: str) -> "FeatureList":
        return replace(
            self, features=tuple(f for f in self if f.primitive in primitives)
        )

    def apply(self, df: DataFrame, unseen: UnseenPolicy = "null") -> DataFrame:
        """Compute the features and append them as the last columns, in list order.

        A feature replaces any input column with the same name; other columns pass through.
        """
        require_columns(df, self.source_columns)
        output_columns = [
            name for name in df.columns if name not in self.names
        ] + self.names
        for feature in self:
            if feature.n_table_codes:
                df = encoding.encode(df, feature.inputs[0], self.codes, feature.name)
        for layer in self._layers():
            feature_exprs = {feature.name: feature.sql(unseen) for feature in layer}
            df = df.selectExpr(
                *(quoted(name) for name in df.columns if name not in feature_exprs),
                *(f"{sql} AS {quoted(name)}" for name, sql in feature_exprs.items()),
            )
        return (
            df
            if df.columns == output_columns
            else df.selectExpr(*map(quoted, output_columns))
        )

    def _layers(self) -> list[list[Feature]]:
        """Group features by dependency depth, so a layer reads only inputs and earlier layers."""
        depths: dict[str, int] = {}
        for feature in self:
            is_pair = feature.primitive in PAIR_PRIMITIVES
            depths[feature.name] = (
                1 + max(depths[n] for n in feature.inputs) if is_pair else 0
            )
        return [
            [f for f in self if depths[f.name] == d]
            for d in sorted(set(depths.values()))
        ]

    def as_array(self, element_type: str = "double") -> Column:
        """Assemble the computed feature columns into a single array column."""
        elements = ", ".join(
            f"CAST({quoted(name)} AS {element_type})" for name in self.names
        )
        return expr(f"array({elements})")

    def is_scorable(self) -> Column:
        """Return a predicate that is true for rows with no unseen categories after ``apply``."""
        encoded_names = self.made_by("encode").names
        return expr(
            " AND ".join(
                ["true", *(f"{quoted(name)} IS NOT NULL" for name in encoded_names)]
            )
        )

    def scorable_rows(self, df: DataFrame) -> DataFrame:
        """Apply the features and drop rows that cannot be scored due to unseen categories."""
        flagged_df = self.apply(df).withColumn(
            "_scorable", with_pushdown_barrier(self.is_scorable())
        )
        return flagged_df.where("_scorable").drop("_scorable")

    def restore(self, df: DataFrame) -> DataFrame:
        """Inverse-transform scaled and encoded features. Imputation is not reversed."""
        inverse_exprs = {}
        for feature in self.made_by("scale", "encode"):
            value = quoted(feature.name)
            if feature.primitive == "scale":
                spread = double_literal(feature.spread)
                center = double_literal(feature.center)
                inverse_exprs[feature.name] = expr(f"{value} * {spread} + {center}")
            elif feature.n_table_codes:
                df = encoding.decode(df, feature.name, self.codes)
            else:
                vocabulary_sql = ", ".join(map(text_literal, feature.vocabulary))
                inverse_exprs[feature.name] = expr(
                    f"string(get(array({vocabulary_sql}), int({value})))"
                )
        return df.withColumns(inverse_exprs)

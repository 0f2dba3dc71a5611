"""Summary statistics: moments, exact and approximate quantiles, and class distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, inline, percentile_approx

from tabscore.functions.labels import LabelRule
from tabscore.functions.sql_text import as_number, double_literal, quoted, text_literal
from tabscore.operators.ordering import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``id_cols``, ``field_no`` (0-based column index) and ``value``."""
    values_sql = ", ".join(map(as_number, columns))
    return df.selectExpr(
        *map(quoted, id_cols), f"posexplode(array({values_sql})) AS (field_no, value)"
    )


def field_name(columns: Sequence[str]) -> Column:
    """Map the ``field_no`` produced by ``melt`` back to its column name."""
    return expr(
        f"array({', '.join(map(text_literal, columns))})[field_no] AS field_name"
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``mean``, population ``variance``, min and max per column.

    Uses a single aggregation, so it also works on streams. A constant column (min equals max)
    gets its exact value as the mean and a variance of exactly 0, avoiding floating-point error.
    """
    numeric_df = df.selectExpr(
        *(f"{as_number(name)} AS x{i}" for i, name in enumerate(columns))
    )
    structs_sql = ", ".join(
        f"""struct(
            {text_literal(name)} AS field_name, count(*) AS n_rows, count(x{i}) AS n_values,
            if(min(x{i}) = max(x{i}), min(x{i}), avg(x{i})) AS mean,
            if(min(x{i}) = max(x{i}), 0D, var_pop(x{i})) AS variance,
            min(x{i}) AS min_value, max(x{i}) AS max_value)"""
        for i, name in enumerate(columns)
    )
    return numeric_df.selectExpr(f"array({structs_sql}) AS entries").select(
        inline("entries")
    )


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with count ``n``, running ``n_through`` and ``n_total``."""
    non_null_df = melt(df, columns).where("value IS NOT NULL")
    counts_df = non_null_df.groupBy("field_no", "value").agg(count("*").alias("n"))
    return add_running_totals(counts_df, ["field_no"], "value", ["n"])


def exact_quartiles(distribution_df: DataFrame) -> DataFrame:
    """Compute linearly interpolated quartiles per ``field_no`` from a ``value_distribution``.

    Spark's built-in exact ``percentile`` would collect all distinct values of a column in one task.
    """
    quartile_exprs = []
    for name, quantile in QUARTILES.items():
        position = f"({double_literal(quantile)} * (n_total - 1))"
        lower = f"min(value) FILTER (WHERE n_through > floor({position}))"
        upper = f"min(value) FILTER (WHERE n_through > ceil({position}))"
        quartile_exprs.append(
            expr(f"{lower} + ({upper} - {lower}) * max({position} % 1) AS {name}")
        )
    return distribution_df.groupBy("field_no").agg(*quartile_exprs)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    quartiles_df = exact_quartiles(value_distribution(df, columns))
    named_quartiles_df = quartiles_df.select(field_name(columns), *QUARTILES)
    summary_df = compute_moments(df, columns).join(
        named_quartiles_df, "field_name", "left"
    )
    return summary_df.selectExpr(
        "field_name",
        "n_values",
        "mean",
        "sqrt(variance * try_divide(n_values, n_values - 1)) AS std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str], accuracy: int = 5_000
) -> DataFrame:
    """Estimate quartiles per group and column from mergeable sketches, in one scan with no sort.

    Each quartile is an observed value with a rank error of at most ``n_values / accuracy``.
    """
    percentiles_df = (
        melt(df, columns, groups)
        .where("value IS NOT NULL")
        .groupBy(*groups, "field_no")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "found"
            ),
        )
    )
    quartile_exprs = (expr(f"found[{i}] AS {name}") for i, name in enumerate(QUARTILES))
    return percentiles_df.select(
        *groups, field_name(columns), "n_values", *quartile_exprs
    )


def compute_class_distribution(
    df: DataFrame, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and ``share`` of labels 0 and 1 per group, including empty classes."""
    totals_df = df.groupBy(*groups).agg(
        count("*").alias("n_all"), count_if(col(label) == 1).alias("n_positive")
    )
    return _expand_class_counts(totals_df, groups)


def compare_label_rules(df: DataFrame, rules: Sequence[LabelRule]) -> DataFrame:
    """Compute the class distribution under each label rule in a single scan."""
    structs_sql = ", ".join(
        f"struct({text_literal(rule.name)} AS rule, count(*) AS n_all,"
        f" count_if({quoted(rule.name)} = 1) AS n_positive)"
        for rule in rules
    )
    labels_df = df.select(*(rule.column() for rule in rules))
    totals_df = labels_df.selectExpr(f"array({structs_sql}) AS entries").select(
        inline("entries")
    )
    return _expand_class_counts(totals_df, ["rule"])


def _expand_class_counts(totals_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    class_counts_df = totals_df.selectExpr(
        "*", "posexplode(array(n_all - n_positive, n_positive)) AS (label, n_rows)"
    )
    return class_counts_df.selectExpr(
        *groups, "label", "n_rows", "try_divide(n_rows, n_all) AS share"
    )

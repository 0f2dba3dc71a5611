"""Preprocessing: fit imputation, scaling and categorical encoding on a table."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabscore.functions.missing import MISSING_CATEGORY, filled_category
from tabscore.functions.sql_text import as_number, double_literal, quoted, text_literal
from tabscore.operators.cleaning import clean_values, count_nulls
from tabscore.operators.encoding import category_counts, build_code_table
from tabscore.operators.features import Feature, FeatureList
from tabscore.operators.statistics import compute_moments
from tabscore.session import run_concurrently
from tabscore.sources.workspace import stage
from tabscore.spec import TableSpec

# Larger vocabularies are joined from a lookup table instead of being inlined in the query plan.
MAX_INLINE_VOCABULARY = 256


def compute_scaler_stats(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each numeric column's mean and its population standard deviation after imputation.

    Imputed values equal the mean and only scale down the variance, so one pass gives both.
    """
    return compute_moments(rows, measures).selectExpr(
        "field_name",
        "n_rows",
        "n_values AS n_present",
        "mean",
        "sqrt(variance * try_divide(n_values, n_rows)) AS std",
    )


def fit_scalers(rows: DataFrame, measures: Sequence[str]) -> FeatureList:
    """Fit features that mean-impute and standardize numeric columns; constant columns map to 0."""
    stats = compute_scaler_stats(rows, measures).collect() if measures else []
    return FeatureList(
        tuple(
            Feature(
                row.field_name,
                "scale",
                (row.field_name,),
                row.mean or 0.0,
                row.std or 0.0,
            )
            for row in stats
        )
    )


def fit_encoders(
    rows: DataFrame, categories: Sequence[str], max_inline: int = MAX_INLINE_VOCABULARY
) -> FeatureList:
    """Fit features that encode each categorical value as its index in the sorted vocabulary."""
    if not categories:
        return FeatureList(())
    counts_df = category_counts(rows, categories)
    max_inline_rows = max_inline * len(categories)
    vocab_rows, table_sizes, codes_df = (
        counts_df.limit(max_inline_rows + 1).collect(),
        {},
        None,
    )
    if (
        max(Counter(row.field_name for row in vocab_rows).values(), default=0)
        > max_inline
    ):
        code_table = stage(build_code_table(counts_df))
        vocab_sizes_df = code_table.groupBy("field_name").count()
        table_sizes = dict(vocab_sizes_df.where(col("count") > max_inline).collect())
        is_large = col("field_name").isin(list(table_sizes))
        vocab_rows, codes_df = code_table.where(~is_large).collect(), code_table.where(
            is_large
        )

    def build_encoder(name: str) -> Feature:
        vocabulary = tuple(
            sorted(row.value for row in vocab_rows if row.field_name == name)
        )
        n_table_codes = table_sizes.get(name, 0)
        return Feature(
            name, "encode", (name,), vocabulary=vocabulary, n_table_codes=n_table_codes
        )

    return FeatureList(tuple(map(build_encoder, categories)), codes_df)


def fit_preparation(rows: DataFrame, spec: TableSpec) -> FeatureList:
    """Fit scalers for ``spec.measures`` and encoders for ``spec.categories``, listed in that order."""
    scalers, encoders = run_concurrently(
        rows.sparkSession,
        [
            lambda: fit_scalers(rows, spec.measures),
            lambda: fit_encoders(rows, spec.categories),
        ],
    )
    return FeatureList((*scalers, *encoders), encoders.codes)


def fill_missing(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean the rows, then impute measures with the mean and categories with ``MISSING_CATEGORY``.

    ``n_filled`` counts the imputed values in each row. An all-null numeric column stays null.
    """
    means = {
        r.field_name: r.mean
        for r in compute_moments(rows, spec.measures).collect()
        if r.n_values
    }
    fill_values = {name: double_literal(mean) for name, mean in means.items()}
    fill_values |= dict.fromkeys(spec.categories, text_literal(MISSING_CATEGORY))
    imputed_exprs = {
        name: expr(f"coalesce({quoted(name)}, {value})")
        for name, value in fill_values.items()
    }
    return (
        clean_values(rows)
        .withColumn("n_filled", count_nulls(list(fill_values)))
        .withColumns(imputed_exprs)
    )


def standardize(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Scale each numeric column to mean 0 and population variance 1, preserving nulls."""
    scaled_exprs = {}
    for row in compute_moments(rows, measures).collect():
        centered = f"{as_number(row.field_name)} - {double_literal(row.mean or 0)}"
        scaled_exprs[row.field_name] = expr(
            f"({centered}) / sqrt({double_literal(row.variance or 1)})"
        )
    return rows.withColumns(scaled_exprs)


def find_unseen_categories(
    rows: DataFrame, features: FeatureList, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per out-of-vocabulary value, with ``id_cols``, ``feature`` and ``value``."""
    encoders = features.made_by("encode", "lookup")
    raw_values = expr(
        f"array({', '.join(f'string({quoted(f.inputs[0])})' for f in encoders)})"
    )
    structs_sql = ", ".join(
        f"struct({text_literal(name)}, _given[{i}], {quoted(name)} IS NULL)"
        for i, name in enumerate(encoders.names)
    )
    array_sql = f"CAST(array({structs_sql}) AS array<struct<feature:string, value:string, unseen:boolean>>)"
    unscorable_df = encoders.apply(rows.withColumn("_given", raw_values)).where(
        ~encoders.is_scorable()
    )
    return (
        unscorable_df.selectExpr(*id_cols, f"inline({array_sql})")
        .where("unseen")
        .select(*id_cols, "feature", filled_category("value").alias("value"))
    )

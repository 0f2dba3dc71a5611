"""Label and one-hot encoding, backed by lookup tables to support any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    lower,
    row_number,
    when,
)

from tabscore.functions.missing import filled_category, text_or_null
from tabscore.functions.sql_text import quoted, text_literal
from tabscore.operators.joins import join_lookup
from tabscore.operators.ordering import add_row_index
from tabscore.operators.statistics import field_name


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` per ``field_name`` and ``value``, after trimming and filling nulls."""
    casts_sql = ", ".join(f"string({quoted(name)})" for name in columns)
    melted_df = df.selectExpr(f"posexplode(array({casts_sql})) AS (field_no, value)")
    # Trimming costs far more than counting, so pre-aggregate and trim each distinct value once.
    raw_counts_df = melted_df.groupBy("field_no", "value").count()
    grouped = raw_counts_df.groupBy("field_no", filled_category("value").alias("value"))
    return grouped.agg(F.sum("count").alias("n_rows")).select(
        field_name(columns), "value", "n_rows"
    )


def build_code_table(counts_df: DataFrame) -> DataFrame:
    """Assign each ``category_counts`` value a 0-based ``code`` per field, in code point order."""
    indexed_df = add_row_index(counts_df, ["field_name", "value"], "place")
    # Safe to broadcast: there is only one row per encoded column.
    offsets_df = broadcast(
        indexed_df.groupBy("field_name").agg(F.min("place").alias("start"))
    )
    return indexed_df.join(offsets_df, "field_name").selectExpr(
        "field_name", "value", "place - start AS code", "n_rows"
    )


def encode(
    df: DataFrame, column: str, codes_df: DataFrame, output_col: str
) -> DataFrame:
    """Trim and null-fill ``column``, then write its code to ``output_col`` (null if unknown)."""
    lookup_df = codes_df.where(col("field_name") == column).selectExpr(
        "value AS _key", "code AS _code"
    )
    joined_df = join_lookup(
        df.withColumn("_key", filled_category(quoted(column))), lookup_df, ["_key"]
    )
    return joined_df.withColumns({column: col("_key"), output_col: col("_code")}).drop(
        "_key", "_code"
    )


def decode(df: DataFrame, column: str, codes_df: DataFrame) -> DataFrame:
    """Replace the codes in ``column`` with their values. Unknown codes become null."""
    lookup_df = codes_df.where(col("field_name") == column).selectExpr(
        "code AS _key", "value AS _text"
    )
    joined_df = join_lookup(
        df.withColumn("_key", col(quoted(column)).cast("bigint")), lookup_df, ["_key"]
    )
    return joined_df.withColumn(column, col("_text")).drop("_key", "_text")


def build_indicator_names(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Map each distinct trimmed ``value`` to a 0-based sort index (``place``) and ``column_name``.

    The name is ``prefix`` plus the value. Spark column names are case-insensitive, so when values
    differ only in case, the lowercase one keeps the plain name and the rest end in ``#2``, ``#3``,
    and so on.
    """
    values_df = df.select(text_or_null(column).alias("value")).dropna().distinct()
    case_rank = row_number().over(
        Window.partitionBy(lower("value")).orderBy(desc("value"))
    )
    name_expr = concat_ws(
        "#", concat(lit(prefix), "value"), when(case_rank > 1, case_rank)
    )
    names_df = add_row_index(
        values_df.withColumn("column_name", name_expr), ["value"], "place"
    )
    return names_df.select("place", "value", "column_name")


def one_hot_array(df: DataFrame, column: str, names_df: DataFrame) -> DataFrame:
    """Trim ``column`` and add ``indicators``, a one-hot array with an element per ``names_df`` row.

    ``names_df`` comes from ``build_indicator_names``. Missing or unknown values give all zeros.
    """
    size = names_df.count()
    lookup_df = names_df.select("value", "place").toDF(column, "_place")
    indicators_sql = f"""if(_place IS NULL, array_repeat(0, {size}), concat(
        array_repeat(0, int(_place)), array(1), array_repeat(0, {size} - int(_place) - 1)))"""
    joined_df = join_lookup(
        df.withColumn(column, text_or_null(column)), lookup_df, [column]
    )
    return joined_df.withColumn("indicators", expr(indicators_sql)).drop("_place")


def one_hot_columns(
    df: DataFrame, column: str, names_df: DataFrame, indices: range
) -> DataFrame:
    """Add named one-hot columns for the given ``indices`` of ``build_indicator_names`` output."""
    selected_df = names_df.where(col("place").isin(list(indices))).select(
        "place", "value", "column_name"
    )
    indicator_exprs = (
        f"int(_value <=> {text_literal(value)}) AS {quoted(name)}"
        for _, value, name in sorted(selected_df.collect())
    )
    trimmed_df = df.withColumn("_value", text_or_null(column))
    return trimmed_df.selectExpr("*", *indicator_exprs).drop("_value")

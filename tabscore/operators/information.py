"""Mutual information between features and a binary (0/1) label, in nats.

Both estimators first aggregate to counts per distinct value, so duplicate values add no further
cost and nothing is joined back to the input rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tabscore.functions.missing import filled_category
from tabscore.functions.sql_text import quoted
from tabscore.operators.ordering import add_row_index, add_running_totals
from tabscore.operators.statistics import field_name, melt
from tabscore.sources.tables import create_small_dataframe

N_BINS = 10
N_NEIGHBOURS = 3


def _count_labels(melted_df: DataFrame, label: str) -> DataFrame:
    return melted_df.groupBy("field_no", "value").agg(
        count("*").alias("n"), F.sum(label).alias("positives")
    )


def _quantile_bin_counts(
    df: DataFrame, numeric_cols: Sequence[str], label: str, n_bins: int
) -> DataFrame:
    counts_df = _count_labels(melt(df, numeric_cols, [label]), label)
    present_counts_df = counts_df.withColumn("present", expr("if(value IS NULL, 0, n)"))
    rank_sql = "if(value IS NULL, NULL, present_through - present)"
    return (
        add_running_totals(present_counts_df, ["field_no"], "value", ["present"])
        .groupBy(
            "field_no", expr(f"{n_bins} * {rank_sql} DIV nullif(present_total, 0)")
        )
        .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
        .select(field_name(numeric_cols), "n", "positives")
    )


def _category_bin_counts(
    df: DataFrame, categorical_cols: Sequence[str], label: str
) -> DataFrame:
    values_sql = ", ".join(f"string({quoted(name)})" for name in categorical_cols)
    melted_df = df.selectExpr(
        label, f"posexplode(array({values_sql})) AS (field_no, value)"
    )
    counts_df = _count_labels(
        melted_df.withColumn("value", filled_category("value")), label
    )
    return counts_df.select(field_name(categorical_cols), "n", "positives")


def _weighted_entropy_sql(n: str, positives: str) -> str:
    """Return SQL for ``n`` times the label entropy, as a decimal so sums are order-independent."""
    terms = (
        f"if({k} > 0, {k} * ln({n} / {k}), 0D)"
        for k in (positives, f"({n} - {positives})")
    )
    return f"CAST({' + '.join(terms)} AS DECIMAL(30, 14))"


def _fill_missing_scores(scores_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    names_df = create_small_dataframe(
        scores_df.sparkSession, [(name,) for name in columns], "field_name string"
    )
    return names_df.join(scores_df, "field_name", "left").fillna(0)


def binned_mutual_information(
    df: DataFrame,
    label: str,
    measures: Sequence[str] = (),
    categories: Sequence[str] = (),
    n_bins: int = N_BINS,
) -> DataFrame:
    """Estimate mutual information from the joint frequencies of bin and label.

    Returns ``score`` and ``n_bins`` per ``field_name``. Numeric columns (``measures``) are split
    by exact rank into ``n_bins`` quantile bins; ties share a bin and missing values get their own.
    Categorical columns (``categories``) use one bin per distinct value.
    """
    bin_dfs = [_quantile_bin_counts(df, measures, label, n_bins)] if measures else []
    bin_dfs += [_category_bin_counts(df, categories, label)] if categories else []
    label_entropy = _weighted_entropy_sql("sum(n)", "sum(positives)")
    conditional_entropy = f"sum({_weighted_entropy_sql('n', 'positives')})"
    scores_df = (
        reduce(DataFrame.union, bin_dfs)
        .groupBy("field_name")
        .agg(
            expr("int(count(*)) AS n_bins"),
            expr(
                f"greatest(double({label_entropy} - {conditional_entropy}) / sum(n), 0D) AS score"
            ),
        )
    )
    return _fill_missing_scores(scores_df, [*measures, *categories])


def _digamma_sql(x: str) -> str:
    """Return SQL for digamma at ``x >= 1``: six recurrence steps, then the asymptotic series."""
    y = f"({x} + 6D)"
    tail = f"pow({y}, -2) / 12 - pow({y}, -4) / 120 + pow({y}, -6) / 252"
    series = f"ln({y}) - 1 / (2 * {y}) - ({tail})"
    return f"({series} - {' - '.join(f'1D / ({x} + {step})' for step in range(6))})"


def _knn_intervals(points_df: DataFrame, k: int) -> DataFrame:
    """Compute the interval around each indexed point out to its k-th nearest same-class neighbour.

    That neighbour is among the k distinct values on either side, so each point is replicated to
    the 2k + 1 indices centred on its own. ``peers`` counts the other same-class rows in the
    interval.
    """
    exploded_df = points_df.selectExpr(
        "*", f"explode(sequence(place - {k}, place + {k})) AS centre"
    )
    neighbours_df = exploded_df.groupBy("field_no", "class", "centre").agg(
        expr("max(if(place = centre, value, NULL)) AS own"),
        expr("max(if(place = centre, n, NULL)) AS weight"),
        expr("collect_list(struct(value, n - int(place = centre) AS n)) AS near"),
    )
    repeated_distance = f"array_repeat(abs(p.value - own), int(least(p.n, {k})))"
    distances = f"flatten(transform(near, p -> {repeated_distance}))"
    return (
        neighbours_df.where("own IS NOT NULL")
        .selectExpr("*", f"array_max(slice(sort_array({distances}), 1, {k})) AS radius")
        .selectExpr("*", "filter(near, p -> abs(p.value - own) <= radius) AS inside")
        .selectExpr(
            "field_no",
            "class",
            "centre",
            "weight",
            "aggregate(inside.n, 0L, (total, n) -> total + n) AS peers",
            "least(own - radius, array_min(inside.value)) AS low",
            "greatest(own + radius, array_max(inside.value)) AS high",
        )
    )


def knn_mutual_information(
    df: DataFrame, label: str, columns: Sequence[str], k: int = N_NEIGHBOURS
) -> DataFrame:
    """Estimate mutual information for numeric columns with the k-nearest-neighbour estimator.

    Returns ``score`` and ``n_values`` per ``field_name``. For each row, takes the interval out to
    its k-th nearest same-class neighbour and compares the same-class count in it with the count
    over all classes (Ross, 2014). Ties are all counted instead of broken with random jitter, which
    keeps the estimate deterministic and valid for discrete columns (Gao et al., 2017). Missing
    values and single-row classes are excluded.
    """
    melted_df = melt(df, columns, [label]).where("value IS NOT NULL")
    counts_df = melted_df.groupBy("field_no", col(label).alias("class"), "value").agg(
        count("*").alias("n")
    )
    points_df = add_row_index(counts_df, ["field_no", "class", "value"], "place")

    # Sort the interval endpoints together with the values; the difference between the running
    # counts at an interval's two endpoints is the number of rows it contains.
    endpoints_df = _knn_intervals(points_df, k).selectExpr(
        "field_no",
        "struct(class, centre, weight, peers) AS point",
        "explode(if(peers > 0, array(struct(low AS value, -1 AS side),"
        " struct(high AS value, 1 AS side)), NULL)) AS mark",
        "0L AS n",
    )
    values_df = points_df.selectExpr(
        "field_no", "NULL AS point", "struct(value, 0 AS side) AS mark", "n"
    )
    intervals_df = (
        add_running_totals(endpoints_df.union(values_df), ["field_no"], "mark", ["n"])
        .where("mark.side != 0")
        .groupBy(
            "field_no", "point.class", "point.centre", "point.weight", "point.peers"
        )
        .agg(expr("sum(mark.side * n_through) - 1 AS others"))
    )
    class_stats_df = intervals_df.groupBy("field_no", "class").agg(
        expr("sum(weight) AS size"),
        expr(
            f"sum(weight * ({_digamma_sql('peers')} - {_digamma_sql('others')})) AS closeness"
        ),
    )
    estimate = f"{_digamma_sql('sum(size)')} + sum(closeness - size * {_digamma_sql('size')}) / sum(size)"
    scores_df = class_stats_df.groupBy("field_no").agg(
        expr("sum(size) AS n_values"), expr(f"greatest({estimate}, 0D) AS score")
    )
    return _fill_missing_scores(
        scores_df.select(field_name(columns), "n_values", "score"), columns
    )

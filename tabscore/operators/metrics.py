"""Model evaluation metrics, overall or per group.

Scored rows have the columns ``actual`` and ``prediction``. They are scanned once, by
``confusion_counts``; every classification metric is derived from its four counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabscore.functions.sql_text import as_number, double_literal

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CLASS_METRIC_NAMES = ("precision", "recall", "f1")
HISTOGRAM_BINS = 20

_TOTAL_SQL = "(tp + fp + fn + tn)"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _safe_divide_sql(tp, f"{tp} + {fp}"),
        "recall": _safe_divide_sql(tp, f"{tp} + {fn}"),
        "f1": _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        "support": f"({tp} + {fn})",
        "occurs": f"({tp} + {fp} + {fn} > 0)",
    }


_ACCURACY_SQL = _safe_divide_sql("tp + tn", _TOTAL_SQL)
_PER_CLASS_SQL = (
    _class_metrics_sql("tn", "fn", "fp"),
    _class_metrics_sql("tp", "fp", "fn"),
)


def _weighted_avg_sql(figure: str) -> str:
    return _safe_divide_sql(
        " + ".join(f"{c[figure]} * {c['support']}" for c in _PER_CLASS_SQL), _TOTAL_SQL
    )


def _macro_avg_sql(figure: str) -> str:
    n_classes = " + ".join(f"int({c['occurs']})" for c in _PER_CLASS_SQL)
    return _safe_divide_sql(" + ".join(c[figure] for c in _PER_CLASS_SQL), n_classes)


def _get_group_columns(counts_df: DataFrame) -> list[str]:
    return [name for name in counts_df.columns if name not in CONFUSION_COLUMNS]


def confusion_counts(scored_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, over rows with a prediction of 0 or 1."""
    return (
        scored_df.where("prediction IN (0, 1)")
        .groupBy(*groups)
        .agg(
            expr("count_if(prediction = 1 AND actual = 1) AS tp"),
            expr("count_if(prediction = 1 AND actual = 0) AS fp"),
            expr("count_if(prediction = 0 AND actual = 1) AS fn"),
            expr("count_if(prediction = 0 AND actual = 0) AS tn"),
        )
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot the counts into four rows per group, one per (``actual``, ``predicted``) pair."""
    stack_sql = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)"
    return counts_df.selectExpr(*_get_group_columns(counts_df), stack_sql)


def binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``n_samples``, accuracy, and precision, recall and F1 of class 1; 0 where undefined."""
    metric_exprs = (
        f"{_PER_CLASS_SQL[1][metric]} AS {metric}" for metric in CLASS_METRIC_NAMES
    )
    return counts_df.selectExpr(
        "*", f"{_TOTAL_SQL} AS n_samples", f"{_ACCURACY_SQL} AS accuracy", *metric_exprs
    )


def weighted_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``n_samples``, accuracy, and support-weighted precision, recall and F1."""
    metric_exprs = (
        f"{_weighted_avg_sql(metric)} AS weighted_{metric}"
        for metric in CLASS_METRIC_NAMES
    )
    return counts_df.selectExpr(
        "*", f"{_TOTAL_SQL} AS n_samples", f"{_ACCURACY_SQL} AS accuracy", *metric_exprs
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Return, per group, a row for each observed class, accuracy, and macro/weighted averages."""
    report_rows = [
        *(
            (cls, *map(c.get, CLASS_METRIC_NAMES), c["support"], c["occurs"])
            for cls, c in enumerate(_PER_CLASS_SQL)
        ),
        ("accuracy", "NULL", "NULL", _ACCURACY_SQL, _TOTAL_SQL, "true"),
        ("macro avg", *map(_macro_avg_sql, CLASS_METRIC_NAMES), _TOTAL_SQL, "true"),
        (
            "weighted avg",
            *map(_weighted_avg_sql, CLASS_METRIC_NAMES),
            _TOTAL_SQL,
            "true",
        ),
    ]
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, *values in report_rows
    )
    stack_sql = f"stack({len(report_rows)}, {stack_args}) AS (row_name, precision, recall, f1, support, shown)"
    return (
        counts_df.selectExpr(*_get_group_columns(counts_df), stack_sql)
        .where("shown")
        .drop("shown")
    )


def rank_models(
    metrics_df: DataFrame,
    model: str,
    metric_names: Sequence[str],
    tolerance: float = 1e-9,
) -> DataFrame:
    """Unpivot to one row per model and metric, and rank the models on each metric.

    Values within ``tolerance`` share a rank, and null values get a null rank.
    """
    n_worse_or_tied = f"""count(value) OVER (PARTITION BY metric ORDER BY value
        RANGE BETWEEN UNBOUNDED PRECEDING AND {double_literal(tolerance)} FOLLOWING)"""
    rank = f"int(1 + count(value) OVER (PARTITION BY metric) - {n_worse_or_tied})"
    return metrics_df.unpivot(model, list(metric_names), "metric", "value").selectExpr(
        "*", f"if(value IS NULL, NULL, {rank}) AS metric_rank"
    )


def regression_metrics(
    scored_df: DataFrame,
    actual_col: str,
    prediction_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute MAE, MSE, RMSE and R-squared over rows where both values are present.

    R-squared is null when the actual values are constant.
    """
    errors_df = scored_df.selectExpr(
        *groups,
        f"{as_number(actual_col)} AS truth",
        f"{as_number(prediction_col)} - {as_number(actual_col)} AS error",
    )
    mse = "avg(error * error)"
    unexplained_ratio = f"try_divide({mse}, var_pop(truth))"
    return (
        errors_df.where("error IS NOT NULL")
        .groupBy(*groups)
        .agg(
            expr("count(*) AS n_samples"),
            expr("avg(abs(error)) AS mae"),
            expr(f"{mse} AS mse"),
            expr(f"sqrt({mse}) AS rmse"),
            expr(f"if(min(truth) < max(truth), 1 - {unexplained_ratio}, NULL) AS r2"),
        )
    )


def score_histogram(
    scored_df: DataFrame, groups: Sequence[str] = (), n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count ``probability`` values per group in equal-width bins over [0, 1], keeping empty bins."""
    binned_df = scored_df.where("probability BETWEEN 0 AND 1").selectExpr(
        *groups, f"least(floor(probability * {n_bins}), {n_bins - 1}) AS bin"
    )
    bin_counts_sql = ", ".join(f"count_if(bin = {i})" for i in range(n_bins))
    totals_df = binned_df.groupBy(*groups).agg(
        expr(f"array({bin_counts_sql}) AS sizes"), expr("count(*) AS n")
    )
    return totals_df.selectExpr("*", "posexplode(sizes) AS (bin, n_rows)").selectExpr(
        *groups,
        "bin",
        f"bin / {n_bins} AS lower_edge",
        "n_rows",
        "try_divide(n_rows, n) AS share",
    )

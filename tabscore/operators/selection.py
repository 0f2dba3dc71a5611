"""Feature ranking, feature selection and target leakage detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, ifnull, lit, row_number

from tabscore.operators.correlation import pair_correlations

N_SELECTED = 20
LEAKAGE_THRESHOLD = 0.95


def rank_features(
    scores_df: DataFrame, score_col: str, tiebreak_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based rank by descending ``score_col`` to a table with one row per feature."""
    return scores_df.withColumn(
        output_col, row_number().over(Window.orderBy(desc(score_col), tiebreak_col))
    )


def sort_scores_for_output(
    scores_df: DataFrame, score_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Sort scores (one row per group and feature) in a single partition to write as one file."""
    return scores_df.repartition(1).sortWithinPartitions(
        *groups, desc(score_col), "feature"
    )


def flag_top_features(scores_df: DataFrame, top_k: int = N_SELECTED) -> DataFrame:
    """Add ``score_rank`` and ``selected``, ranking by ``score`` with ``feature_no`` as tiebreaker."""
    ranked_df = rank_features(scores_df, "score", "feature_no", "score_rank")
    return ranked_df.withColumn("selected", col("score_rank") <= top_k)


def leakage_report(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float = LEAKAGE_THRESHOLD,
) -> DataFrame:
    """Compute each feature's correlation with the label.

    ``dropped`` is true when the absolute correlation exceeds ``threshold``.
    """
    return pair_correlations(df, [(name, label) for name in features]).select(
        col("field_a").alias("feature"),
        "correlation",
        ifnull(F.abs("correlation") > threshold, lit(False)).alias("dropped"),
    )


def drop_leaky_features(df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Drop the columns flagged as ``dropped`` in a ``leakage_report``."""
    return df.drop(*(row.feature for row in report_df.where("dropped").collect()))

"""Exact corpus token statistics, derived from a single histogram of document lengths.

A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, so the histogram stays small. It is
enough to compute totals, quantiles and the tokens lost to truncation at any context limit.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sequence,
)

from tabscore.llm.batches import map_slices
from tabscore.llm.tokens import ENCODE_BYTES, broadcast_encoder
from tabscore.operators.ordering import add_running_totals
from tabscore.sources.workspace import stage


def length_histogram(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return one row per document length ``n_tokens``, with ``n_docs`` and cumulative totals.

    ``docs_at_least`` and ``tokens_at_least`` aggregate documents of that length or longer, and
    ``truncated_tokens`` is the token count after truncating every document to that length. Each
    row covers the context limits from ``first_limit`` to ``n_tokens``. Only ``text`` is read: null
    text has zero tokens, and rows are not deduplicated. Empty input returns an empty histogram.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return get_encoder().encode(texts).value_lengths().cast(pa.int64())

    text = make_valid_utf8("text")
    n_tokens = map_slices(count_tokens, "bigint", text, max_bytes=ENCODE_BYTES).alias(
        "n_tokens"
    )
    counts_df = stage(
        docs.select(n_tokens).groupBy("n_tokens").agg(count("*").alias("n_docs"))
    )
    counts_df = counts_df.withColumn("tokens", expr("n_tokens * n_docs"))
    totals_df = add_running_totals(
        counts_df, [], "n_tokens", ["n_docs", "tokens", "n_tokens"], descending=True
    )
    return totals_df.selectExpr(
        "n_tokens",
        "n_docs",
        "n_docs_through AS docs_at_least",
        "tokens_through AS tokens_at_least",
        "(n_docs_total - n_docs_through + n_docs) / n_docs_total AS share_at_most",
        "tokens_total - tokens_through + n_tokens * n_docs_through AS truncated_tokens",
        "coalesce(n_tokens_next + 1, 0) AS first_limit",
        "n_docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Count truncated documents, kept tokens and lost tokens for each ``context_limit``.

    ``limits`` defaults to every limit up to the length of the longest document.
    """
    if limits is None:
        covered_limits = sequence("first_limit", "n_tokens")
    else:
        is_longest = col("docs_at_least") == col("n_docs")
        covered_limits = F.filter(
            lit(sorted(set(limits))).cast("array<bigint>"),
            lambda n: (n >= col("first_limit")) & ((n <= col("n_tokens")) | is_longest),
        )
    tokens_lost_expr = (
        "tokens_at_least - least(context_limit, n_tokens) * docs_at_least"
    )
    return histogram.withColumn("context_limit", explode(covered_limits)).selectExpr(
        "context_limit",
        "docs_at_least - if(context_limit >= n_tokens, n_docs, 0) AS docs_cut",
        f"total_tokens - ({tokens_lost_expr}) AS tokens_kept",
        f"{tokens_lost_expr} AS tokens_lost",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank length quantile ``n_tokens`` for each probability ``share``."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Shares lie between 0 and 1")
    probabilities_col = lit([float(p) for p in sorted(set(probabilities))]).cast(
        "array<double>"
    )
    rank_expr = "greatest(1, ceil(cast(share AS decimal(13, 12)) * total_docs))"
    return (
        histogram.withColumn("share", explode(probabilities_col))
        .where(f"{rank_expr} - (total_docs - docs_at_least) BETWEEN 1 AND n_docs")
        .select("share", "n_tokens")
    )

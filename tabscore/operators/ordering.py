"""Exact row indices and running totals, without shuffling a whole group into one partition.

Both operators range-partition the rows, compute within each partition, and add an offset for the
preceding partitions. Range boundaries are sampled and can change on recomputation, so the
partitioned data is checkpointed before it is reused.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    ifnull,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tabscore.sources.tables import create_small_dataframe
from tabscore.sources.workspace import checkpoint


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based row index sorted by ``order_by``, which must be unique per row."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partition_stats, starts)
        ],
        "_range int, _shift bigint",
    )
    indexed_df = partitioned_df.join(broadcast(offsets_df), "_range").withColumn(
        output_col, expr("_slot + _shift")
    )
    return indexed_df.drop("_range", "_slot", "_shift")


def add_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: str,
    count_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add running totals of ``count_cols`` within each group, sorted by ``order_by``.

    For each column ``c``, adds ``c_through`` (the inclusive cumulative sum), ``c_total`` (the
    group total) and ``c_next`` (the next row's value, null on the last row). Pre-aggregate rows
    with the same ``order_by`` value, since range partitioning cannot split ties.
    """
    sort_order = desc(order_by) if descending else asc(order_by)
    first_by = max_by if descending else min_by
    partitioned_df = checkpoint(
        df.repartitionByRange(*groups, sort_order).withColumn(
            "_range", spark_partition_id()
        )
    )
    # A segment is one group's rows within one partition. Structs compare null fields as equal,
    # which makes this join key null-safe.
    segment_key = struct("_range", *groups).alias("_piece")

    segments_df = partitioned_df.groupBy("_range", *groups).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *(first_by(name, order_by).alias(f"{name}_first") for name in count_cols),
    )
    group_window = Window.partitionBy(*groups)
    cross_segment_window = group_window.orderBy("_range")
    segment_window = Window.partitionBy("_piece").orderBy(sort_order)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    offset_exprs, output_exprs = [], {}
    for name in count_cols:
        cumulative_col = f"{name}_through"
        next_col = f"{name}_next"
        offset_exprs += [
            (F.sum(name).over(cross_segment_window) - col(name)).alias(cumulative_col),
            F.sum(name).over(group_window).alias(f"{name}_total"),
            lead(f"{name}_first").over(cross_segment_window).alias(next_col),
        ]
        output_exprs[cumulative_col] = col(cumulative_col) + F.sum(name).over(
            running_window
        )
        output_exprs[next_col] = ifnull(lead(name).over(segment_window), next_col)

    # The window needs this join's shuffle anyway. Without the hint, size estimates may lead Spark
    # to broadcast the input rows to the few tasks that hold the segment offsets.
    offsets_df = segments_df.select(segment_key, *offset_exprs).hint("shuffle_hash")
    joined_df = partitioned_df.select("*", segment_key).join(offsets_df, "_piece")
    return joined_df.withColumns(output_exprs).drop("_piece", "_range")

"""Incrementally update features, scaler statistics and model metrics without rereading old rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date

from tabscore.operators.cleaning import drop_duplicate_deliveries
from tabscore.operators.metrics import CONFUSION_COLUMNS, binary_metrics
from tabscore.operators.preparation import compute_scaler_stats
from tabscore.operators.rollups import Rollup, roll_up
from tabscore.plans.evaluation import with_actual_label
from tabscore.plans.ledger import BUSINESS_ROLLUPS
from tabscore.session import get_shuffle_partitions
from tabscore.sources.inputs import Source, load_table
from tabscore.sources.keyed_table import KeyedTable
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.schemas import LEDGER_SCHEMA, PREDICTION_LOG_SCHEMA, survey_schema
from tabscore.sources.workspace import stage
from tabscore.spec import SURVEYS, TableSpec
from tabscore.streaming.feeds import read_row_stream
from tabscore.streaming.running import StreamingJob, start, state_on_disk

RUNNING_ROLLUPS = tuple(
    r for r in BUSINESS_ROLLUPS if r.primitive not in ("num_unique", "mode")
)


def _start_aggregate_upsert(
    aggregated_df: DataFrame, key: str, output: str, name: str, interval: str | None
) -> StreamingJob:
    """Start a query that upserts a streaming aggregation's updated rows into a ``KeyedTable``."""
    schema = ", ".join(f"{column} {dtype}" for column, dtype in aggregated_df.dtypes)
    table = KeyedTable(OutputFolder(output).location(name), schema, (key,))
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    query = start(writer, output, name, interval)
    return StreamingJob(query, lambda: table.read(aggregated_df.sparkSession))


def track_ledger_rollups(
    spark: SparkSession,
    ledger: Source,
    output: str,
    rollups: Sequence[Rollup] = RUNNING_ROLLUPS,
    interval: str | None = None,
) -> StreamingJob:
    """Maintain per-business rollups in ``ledger_rollups``, deduplicating on ``entry_id``."""
    entries_df = read_row_stream(spark, ledger, LEDGER_SCHEMA).where(
        "business_id IS NOT NULL"
    )
    rollups_df = roll_up(
        drop_duplicate_deliveries(entries_df, ["entry_id"]), "business_id", rollups
    )
    with state_on_disk(spark):
        return _start_aggregate_upsert(
            rollups_df, "business_id", output, "ledger_rollups", interval
        )


def track_scaler_state(
    spark: SparkSession,
    surveys: Source,
    output: str,
    spec: TableSpec = SURVEYS,
    interval: str | None = None,
) -> StreamingJob:
    """Maintain ``scaler_state`` so that it matches a batch fit on all surveys received so far."""
    stats_df = compute_scaler_stats(
        read_row_stream(spark, surveys, survey_schema(spec)), spec.measures
    )
    return _start_aggregate_upsert(
        stats_df, "field_name", output, "scaler_state", interval
    )


def partition_labels_by_key(surveys: DataFrame, spec: TableSpec) -> DataFrame:
    """Partition, sort and cache the labels by join key to avoid shuffling them in every batch."""
    labels_df = stage(with_actual_label(surveys, spec).select(*spec.keys, "actual"))
    labels_df = labels_df.repartition(
        get_shuffle_partitions(surveys.sparkSession), *spec.keys
    )
    labels_df = labels_df.sortWithinPartitions(*spec.keys).persist()
    # Spark uses a cached DataFrame's partitioning only after the cache is materialised.
    labels_df.count()
    return labels_df


def daily_confusion_counts(
    log_df: DataFrame, labels_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute confusion counts by model and day, pre-aggregating per survey before the join."""
    prediction_counts_df = log_df.groupBy(
        "model_name", to_date("scored_at").alias("scored_day"), *keys
    ).agg(
        expr("count_if(prediction = 1) AS n_yes"),
        expr("count_if(prediction = 0) AS n_no"),
    )
    return (
        prediction_counts_df.where("n_yes + n_no > 0")
        .join(labels_df.hint("merge"), list(keys))
        .groupBy("model_name", "scored_day")
        .agg(
            expr("sum(n_yes * actual) AS tp"),
            expr("sum(n_yes * (1 - actual)) AS fp"),
            expr("sum(n_no * actual) AS fn"),
            expr("sum(n_no * (1 - actual)) AS tn"),
        )
    )


def track_model_metrics(
    spark: SparkSession,
    prediction_log: Source,
    surveys: Source,
    output: str,
    spec: TableSpec = SURVEYS,
    interval: str | None = None,
) -> StreamingJob:
    """Maintain each logged model's daily confusion counts, accuracy and F1 in ``daily_metrics``.

    ``surveys`` is a static table that is read once at startup. The stored counts are the only
    state: each micro-batch adds its counts to the totals of the affected days.
    """
    keys = ("model_name", "scored_day")
    labels_df = partition_labels_by_key(load_table(spark, surveys), spec)
    schema = """model_name string, scored_day date, tp bigint, fp bigint, fn bigint, tn bigint,
        accuracy double, f1 double"""
    table = KeyedTable(OutputFolder(output).location("daily_metrics"), schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = daily_confusion_counts(batch_df, labels_df, spec.keys)
        combined_df = counts_df.withColumn("touched", lit(True)).unionByName(
            table.read(batch_df.sparkSession), allowMissingColumns=True
        )
        totals_df = combined_df.groupBy(*keys).agg(
            F.max("touched").alias("touched"),
            *(F.sum(column).alias(column) for column in CONFUSION_COLUMNS),
        )
        changes_df = binary_metrics(totals_df.where("touched")).select(
            *keys, *CONFUSION_COLUMNS, "accuracy", "f1"
        )
        table.upsert(changes_df, batch_id)

    stream_df = read_row_stream(spark, prediction_log, PREDICTION_LOG_SCHEMA)
    query = start(
        stream_df.writeStream.foreachBatch(upsert_batch),
        output,
        "daily_metrics",
        interval,
    )
    return StreamingJob(query, lambda: table.read(spark), (labels_df,))

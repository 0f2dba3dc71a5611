"""Streaming jobs that score applications as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tabscore.functions.sql_text import quoted
from tabscore.models.model import Model
from tabscore.operators.cleaning import drop_duplicate_deliveries
from tabscore.sources.inputs import Source
from tabscore.sources.keyed_table import KeyedTable
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.schemas import application_schema
from tabscore.spec import APPLICATIONS, TableSpec
from tabscore.streaming.feeds import read_row_stream
from tabscore.streaming.running import (
    StreamingJob,
    start_partitioned_append,
    start,
    state_on_disk,
)

_PASSTHROUGH_COLUMNS = ("application_id", "business_id", "received_at")
_RECENCY_COLUMNS = ("submitted_at", "application_id")


def _resolve_model(spark: SparkSession, model: Model | str) -> Model:
    return model if isinstance(model, Model) else Model.load(spark, model)


def score_applications(
    spark: SparkSession,
    applications: Source,
    model: Model | str,
    output: str,
    application_spec: TableSpec = APPLICATIONS,
    interval: str | None = None,
) -> StreamingJob:
    """Deduplicate and score incoming applications and append them to ``scores``.

    The table is partitioned by ``status``: scored or quarantined. An application with an unseen
    category is quarantined, with its ``answers`` in place of a score. Duplicates can arrive at any
    time, so the deduplication state is kept on disk indefinitely.
    """
    model, is_scorable = _resolve_model(spark, model), col("scorable")
    stream_df = read_row_stream(
        spark, applications, application_schema(application_spec)
    )
    deduplicated_df = drop_duplicate_deliveries(stream_df, application_spec.keys)
    answers = struct(*map(quoted, model.features.source_columns))
    features_df = model.features.apply(deduplicated_df.withColumn("answers", answers))
    features_df = features_df.withColumn("scorable", model.features.is_scorable())
    # All rows go through the classifier in one pass, so unscorable ones get placeholder features.
    filled_df = features_df.fillna(0, [quoted(name) for name in model.features.names])
    results_df = model.classifier.transform(filled_df).select(
        *_PASSTHROUGH_COLUMNS,
        when(is_scorable, "scored").otherwise("quarantined").alias("status"),
        *(
            when(is_scorable, col(name)).alias(name)
            for name in ("probability", "prediction")
        ),
        when(~is_scorable, col("answers")).alias("answers"),
    )
    with state_on_disk(spark):
        return start_partitioned_append(
            results_df, "status", output, "scores", interval
        )


def latest_scores_table(output: str) -> KeyedTable:
    """Return the table that ``track_latest_scores`` maintains under ``output``."""
    schema = """business_id bigint, application_id bigint, submitted_at timestamp_ntz,
        probability double, prediction int"""
    path = OutputFolder(output).location("latest_scores")
    return KeyedTable(path, schema, keys=("business_id",), newest_by=_RECENCY_COLUMNS)


def track_latest_scores(
    spark: SparkSession,
    applications: Source,
    model: Model | str,
    output: str,
    application_spec: TableSpec = APPLICATIONS,
    interval: str | None = None,
) -> StreamingJob:
    """Maintain the score of each business's most recently submitted scorable application.

    A null ``submitted_at`` sorts as oldest, and ties go to the larger ``application_id``. The
    result depends only on this ordering, so late and duplicate rows need no streaming state.
    """
    table, model = latest_scores_table(output), _resolve_model(spark, model)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scorable_df = model.features.scorable_rows(
            batch_df.where("business_id IS NOT NULL")
        )
        latest_row = F.max(
            struct(*_RECENCY_COLUMNS, *map(quoted, model.features.names))
        ).alias("newest")
        latest_df = (
            scorable_df.groupBy("business_id")
            .agg(latest_row)
            .select("business_id", "newest.*")
        )
        scored_df = model.classifier.transform(latest_df)
        table.upsert(
            scored_df.select(
                "business_id", *_RECENCY_COLUMNS, "probability", "prediction"
            ),
            batch_id,
        )

    stream_df = read_row_stream(
        spark, applications, application_schema(application_spec)
    )
    query = start(
        stream_df.writeStream.foreachBatch(upsert_batch),
        output,
        "latest_scores",
        interval,
    )
    return StreamingJob(query, lambda: table.read(spark))

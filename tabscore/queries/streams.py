"""Backfill queries that replay a stored table through the streaming jobs in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.models.forest import Forest
from tabscore.models.model import Model
from tabscore.queries.given import read_surveys, read_raw_ledger_entries, field_rules
from tabscore.sources import schemas
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_scratch_path
from tabscore.spec import APPLICATIONS, QUALIFIED, SURVEYS
from tabscore.streaming import aggregates, ingestion, scoring
from tabscore.streaming.feeds import replay_as_stream


def _replay_surveys(spark: SparkSession, tables: str) -> DataFrame:
    return replay_as_stream(
        read_surveys(spark, tables), "survey_id", schemas.survey_schema(SURVEYS)
    )


def _replay_applications(spark: SparkSession, tables: str) -> DataFrame:
    raw_applications = read_table(spark, tables, "applications")
    return replay_as_stream(
        raw_applications, "received_at", schemas.application_schema(APPLICATIONS)
    )


def stream_ingest_surveys(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and label the survey stream, returning both accepted and quarantined records."""
    rules = field_rules(spark, tables)
    output = new_scratch_path(spark, "ingest")
    job = ingestion.ingest_surveys(spark, _replay_surveys(spark, tables), rules, output)
    return job.result().selectExpr(
        "survey_id",
        "date(submitted_at) AS submitted_day",
        *SURVEYS.answers,
        QUALIFIED.name,
        "destination",
    )


def stream_score_applications(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per application, either scored by the saved forest or quarantined."""
    model = Model.load(spark, tables, Forest)
    output = new_scratch_path(spark, "scores")
    job = scoring.score_applications(
        spark, _replay_applications(spark, tables), model, output
    )
    return job.result().drop("answers")


def latest_score_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert and return the score of each business's latest scorable application."""
    model = Model.load(spark, tables, Forest)
    output = new_scratch_path(spark, "latest")
    return scoring.track_latest_scores(
        spark, _replay_applications(spark, tables), model, output
    ).result()


def stream_ledger_rollups(spark: SparkSession, tables: str) -> DataFrame:
    """Compute running aggregates for each business in the ledger."""
    entries = replay_as_stream(
        read_raw_ledger_entries(spark, tables), "received_at", schemas.LEDGER_SCHEMA
    )
    job = aggregates.track_ledger_rollups(
        spark, entries, new_scratch_path(spark, "ledger")
    )
    return job.result().drop("amount_std")


def stream_model_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily confusion matrix counts, accuracy and F1 for each model."""
    log = read_table(spark, tables, "prediction_log")
    surveys = read_table(spark, tables, "surveys")
    stream = replay_as_stream(log, "log_id", schemas.PREDICTION_LOG_SCHEMA)
    output = new_scratch_path(spark, "days")
    return aggregates.track_model_metrics(spark, stream, surveys, output).result()


def stream_scaler_state(spark: SparkSession, tables: str) -> DataFrame:
    """Return each measure's imputation value and standard deviation at the end of the stream."""
    job = aggregates.track_scaler_state(
        spark, _replay_surveys(spark, tables), new_scratch_path(spark, "scaler")
    )
    return job.result()

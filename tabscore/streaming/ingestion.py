"""Streaming ingestion of surveys from typed rows or uploaded files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators.cleaning import clean_values
from tabscore.operators.uploads import parse_lines, rejected_lines
from tabscore.operators.validation import route_cleaned_rows
from tabscore.plans.ingestion import labelled_records, load_report
from tabscore.plans.validation import Rules, load_rules
from tabscore.session import run_concurrently
from tabscore.sources.files import glob_paths
from tabscore.sources.inputs import Renames, Source, load_renames, add_line_numbers
from tabscore.sources.schemas import survey_schema
from tabscore.sources.tables import create_small_dataframe, table_path
from tabscore.sources.workspace import checkpoint
from tabscore.spec import SURVEYS, TableSpec
from tabscore.streaming.feeds import read_row_stream, read_upload_stream
from tabscore.streaming.running import StreamingJob, start_partitioned_append, start

_LOAD_COUNTS_SCHEMA = (
    "n_rejected bigint, n_dropped bigint, n_loaded bigint, n_qualified bigint"
)


def ingest_surveys(
    spark: SparkSession,
    surveys: Source,
    rules: Rules,
    output: str,
    spec: TableSpec = SURVEYS,
    interval: str | None = None,
) -> StreamingJob:
    """Clean, label and validate incoming surveys and append them to the ``surveys`` table.

    The table is partitioned by ``destination``, which is ``accepted`` or ``quarantine``.
    Quarantined rows list the fields that failed validation as their reasons.
    """
    cleaned_df = clean_values(read_row_stream(spark, surveys, survey_schema(spec)))
    routed_df = route_cleaned_rows(
        spec.label.apply(cleaned_df), load_rules(spark, rules)
    )
    return start_partitioned_append(
        routed_df, "destination", output, "surveys", interval
    )


def ingest_uploads(
    spark: SparkSession,
    uploads: Source,
    output: str,
    renames: Renames = None,
    spec: TableSpec = SURVEYS,
    interval: str | None = None,
) -> StreamingJob:
    """Load each incoming CSV file once and maintain the per-file ``load_report``.

    Complete records go to ``labelled`` and lines with too many fields to ``rejected_lines``. Each
    micro-batch overwrites its own partition of the three tables, so retries are idempotent.
    """
    stream_df = read_upload_stream(spark, uploads)
    rename_map = load_renames(spark, renames)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = add_line_numbers(batch_df, keep=checkpoint)
        parsed_df = checkpoint(
            parse_lines(lines_df, spec, rename_map).drop("unreadable")
        )
        tables = {
            "labelled": labelled_records(parsed_df, spec),
            "rejected_lines": rejected_lines(parsed_df),
            "load_report": load_report(lines_df, parsed_df, spec),
        }
        writes = [
            partial(
                df.write.parquet,
                f"{table_path(output, name)}/batch={batch_id}",
                "overwrite",
            )
            for name, df in tables.items()
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def read_report() -> DataFrame:
        path = table_path(output, "load_report")
        schema = f"file_id {dict(stream_df.dtypes)['file_id']}, {_LOAD_COUNTS_SCHEMA}"
        if not glob_paths(spark, path):
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(path).drop("batch")

    query = start(
        stream_df.writeStream.foreachBatch(load_batch), output, "uploads", interval
    )
    return StreamingJob(query, read_report)

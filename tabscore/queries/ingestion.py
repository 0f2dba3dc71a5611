"""Queries for upload ingestion, labelling, splitting and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from tabscore.functions.missing import number_or_null
from tabscore.operators import sampling, uploads
from tabscore.operators.cleaning import clean_values, drop_incomplete
from tabscore.operators.ordering import add_row_index
from tabscore.plans import ingestion
from tabscore.queries.given import (
    read_surveys,
    field_rules,
    read_header_renames,
    read_upload_lines,
)
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_scratch_path
from tabscore.spec import QUALIFIED, SURVEYS

SAMPLE_SIZE = 100
PREVIEW_SIZE = 10
N_FOLDS = 3


def survey_csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all uploaded files into one typed table, normalising their headers."""
    lines = read_table(spark, tables, "survey_lines")
    renames = read_header_renames(spark, tables)
    return ingestion.scan_uploads(
        spark, lines, new_scratch_path(spark, "scan"), renames
    ).drop("line_no")


def survey_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Label the complete uploaded records, write train and test files, and read them back."""
    lines = read_table(spark, tables, "survey_lines")
    renames = read_header_renames(spark, tables)
    splits = ingestion.ingest_uploads(
        spark, lines, new_scratch_path(spark, "ingest"), renames
    )
    return splits.drop("line_no")


def csv_type_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the data type of each column in each upload."""
    return uploads.infer_types(read_upload_lines(spark, tables))


def header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Report the position of each required column in each upload's header, if present."""
    fields = [rule.field_name for rule in field_rules(spark, tables)]
    lines = read_table(spark, tables, "survey_lines")
    return uploads.check_headers(lines, fields, read_header_renames(spark, tables))


def numeric_text_offenders(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the unparseable values in the uploads' numeric columns."""
    lines = read_upload_lines(spark, tables)
    renames = read_header_renames(spark, tables)
    return uploads.summarize_unparseable_numbers(
        uploads.parse_lines(lines, SURVEYS, renames)
    )


def labelled_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and label all surveys, export them to CSV, and read the export back."""
    surveys = read_table(spark, tables, "surveys")
    return ingestion.export_labelled(spark, surveys, new_scratch_path(spark, "export"))


def complete_surveys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the surveys with no missing answers, trimmed and labelled."""
    answers = read_surveys(spark, tables).select(*SURVEYS.keys, *SURVEYS.answers)
    return QUALIFIED.apply(drop_incomplete(clean_values(answers)))


def row_index(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each survey a 0-based row index, ordered by submission time with nulls last."""
    timestamps = read_table(spark, tables, "surveys").select(
        "survey_id", "submitted_at"
    )
    order_by = [asc_nulls_last("submitted_at"), "survey_id"]
    return add_row_index(timestamps, order_by, "row_index").drop("submitted_at")


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return each survey's exact 80/20 train/test assignment and its class's test row count."""
    surveys = read_table(spark, tables, "surveys")
    split, split_stats = ingestion.split_table(
        spark, surveys, new_scratch_path(spark, "split")
    )
    test_counts = dict(
        split_stats.where("split = 'test'").select("label", "n_rows").collect()
    )
    test_count_sql = f"bigint(if({QUALIFIED.name} = 1, {test_counts.get(1, 0)}, {test_counts.get(0, 0)}))"
    return split.selectExpr(
        "survey_id", QUALIFIED.name, "split", f"{test_count_sql} AS class_test_rows"
    )


def stratified_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each survey to a stratified cross-validation fold."""
    labels = read_table(spark, tables, "surveys").select(
        "survey_id", QUALIFIED.column()
    )
    return sampling.stratified_folds(labels, QUALIFIED.name, SURVEYS.keys, N_FOLDS)


def sample_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic uniform sample of 100 surveys, numbered in ID order."""
    surveys = read_table(spark, tables, "surveys").select(
        *SURVEYS.keys, *SURVEYS.answers
    )
    sampled = sampling.sample_rows(surveys, SURVEYS.keys, SAMPLE_SIZE)
    return sampling.take_first_rows(sampled, SURVEYS.keys, SAMPLE_SIZE).select(
        expr("row_no + 1 AS sample_no"),
        surveys.selectExpr("count(*)").scalar().alias("n_surveys"),
        *surveys.columns,
    )


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 10 surveys with the label and its source column."""
    labelled = read_table(spark, tables, "surveys").select(
        "survey_id",
        number_or_null(QUALIFIED.source).alias(QUALIFIED.source),
        QUALIFIED.column(),
    )
    return sampling.take_first_rows(labelled, SURVEYS.keys, PREVIEW_SIZE)

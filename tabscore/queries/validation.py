"""Data quality queries that validate the surveys against the rules in ``field_rules``."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators import validation
from tabscore.operators.duplicates import find_copies
from tabscore.plans.validation import (
    quarantine_invalid,
    validate_table,
    validate_uploads,
)
from tabscore.queries.given import read_surveys, field_rules
from tabscore.sources.tables import read_table, table_path
from tabscore.sources.workspace import new_scratch_path
from tabscore.spec import SURVEYS


def survey_validation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation status, first error and warning counts for each uploaded file."""
    return validate_uploads(
        spark,
        uploads=read_table(spark, tables, "survey_lines"),
        rules=field_rules(spark, tables),
        output=new_scratch_path(spark, "verdicts"),
        renames=table_path(tables, "column_aliases"),
    )


def validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report violations for each rule and column of the survey table."""
    surveys = read_table(spark, tables, "surveys")
    rules = field_rules(spark, tables)
    return validate_table(spark, surveys, rules, new_scratch_path(spark, "validation"))


def duplicate_surveys(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate surveys resubmitted under a different ID and map each to its original."""
    return find_copies(read_surveys(spark, tables), "survey_id")


def range_offenders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the numeric values that are outside their allowed range."""
    surveys = read_table(spark, tables, "surveys")
    return validation.range_offenders(surveys, field_rules(spark, tables), SURVEYS.keys)


def domain_offenders(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each category value that is not in the allowed set."""
    surveys = read_surveys(spark, tables)
    return validation.domain_offenders(surveys, field_rules(spark, tables), "survey_id")


def quarantine_invalid_surveys(spark: SparkSession, tables: str) -> DataFrame:
    """Return each survey's destination (accepted or quarantined) and any fields that failed validation."""
    surveys = read_table(spark, tables, "surveys")
    rules = field_rules(spark, tables)
    validated = quarantine_invalid(
        spark, surveys, rules, new_scratch_path(spark, "quarantine")
    )
    return validated.select("survey_id", "destination", "failed_fields")

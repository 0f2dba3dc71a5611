"""Readers for the input tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators.validation import FieldRule
from tabscore.plans.scoring import load_applications
from tabscore.plans.validation import load_rules
from tabscore.sources.inputs import load_lines, load_renames, load_rows
from tabscore.sources.tables import read_table, table_path
from tabscore.spec import SURVEYS


def read_surveys(spark: SparkSession, tables: str) -> DataFrame:
    return load_rows(spark, table_path(tables, "surveys"), SURVEYS)


def read_upload_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_lines(spark, table_path(tables, "survey_lines"))


def read_deduplicated_applications(spark: SparkSession, tables: str) -> DataFrame:
    return load_applications(spark, table_path(tables, "applications"))


def read_raw_ledger_entries(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ledger_entries")


def read_header_renames(spark: SparkSession, tables: str) -> dict[str, str]:
    return load_renames(spark, table_path(tables, "column_aliases"))


def field_rules(spark: SparkSession, tables: str) -> list[FieldRule]:
    return load_rules(spark, table_path(tables, "field_rules"))

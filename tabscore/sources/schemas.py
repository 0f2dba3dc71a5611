"""Explicit schemas for streaming sources, which cannot infer them before the files arrive."""

from tabscore.functions.sql_text import quoted
from tabscore.spec import TableSpec

LEDGER_SCHEMA = """entry_id bigint, business_id bigint, occurred_at timestamp_ntz,
    received_at timestamp_ntz, amount bigint, channel string, on_credit boolean, payer_ref string"""

PREDICTION_LOG_SCHEMA = """log_id bigint, model_name string, survey_id bigint,
    scored_at timestamp_ntz, prediction int, probability double, estimated_sales double"""


def _answer_columns_ddl(spec: TableSpec) -> str:
    types = dict.fromkeys(spec.measures, "double") | dict.fromkeys(
        spec.categories, "string"
    )
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())


def survey_schema(spec: TableSpec) -> str:
    return f"""survey_id bigint, business_id bigint, submitted_at timestamp_ntz,
        {_answer_columns_ddl(spec)}, remarks string"""


def application_schema(spec: TableSpec) -> str:
    return f"""application_id bigint, business_id bigint, submitted_at timestamp_ntz,
        received_at timestamp_ntz, {_answer_columns_ddl(spec)}"""

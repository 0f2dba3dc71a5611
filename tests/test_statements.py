"""Check that every query with a reference SQL statement returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabscore.queries import (
    evaluation,
    explanation,
    features,
    ingestion,
    preparation,
    scoring,
    statistics,
    streams,
    training,
    validation,
)
from tabscore.queries.statements import load_statements
from tests.comparison import assert_same_rows, run_sql

MODULES = (
    evaluation,
    explanation,
    features,
    ingestion,
    preparation,
    scoring,
    statistics,
    streams,
    training,
    validation,
)
STATEMENTS = load_statements()
QUERIES = {
    name: query
    for module in MODULES
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
}

# Synthetic dirty data: constant and all-null columns, hot keys, and more duplicates than originals.
DIRTY_DATA_SQL = {
    "surveys": """SELECT * REPLACE (
        0.1::DOUBLE AS age, NULL::DOUBLE AS years_location, 'NaN'::DOUBLE AS weekend_hours,
        NULL::VARCHAR AS location_type,
        if(survey_id % 3 = 0, NULL, submitted_at) AS submitted_at,
        if(survey_id % 2 = 0, (SELECT min(business_id) FROM businesses), business_id) AS business_id
    ) FROM surveys ORDER BY survey_id LIMIT 300""",
    "applications": "SELECT * EXCLUDE (n) FROM (SELECT *, unnest([1, 2, 3]) n FROM applications)",
    "businesses": "SELECT * REPLACE (NULL::VARCHAR AS customer_segments) FROM businesses",
    "ledger_entries": """SELECT * REPLACE (
        if(entry_id % 3 = 0, (SELECT min(business_id) FROM businesses), business_id) AS business_id,
        if(entry_id % 3 = 1, NULL, amount) AS amount
    ) FROM ledger_entries""",
    "field_rules": "SELECT * REPLACE (NULL::DOUBLE AS max_value) FROM field_rules",
    "column_aliases": "SELECT * FROM column_aliases LIMIT 0",
}


@pytest.fixture(scope="module")
def folders(small_tables, tmp_path_factory) -> dict[str, str]:
    dirty_dir = tmp_path_factory.mktemp("damaged")
    for path in Path(small_tables).glob("*.parquet"):
        sql = DIRTY_DATA_SQL.get(path.stem, f"SELECT * FROM {path.stem}")
        pq.write_table(run_sql(sql, small_tables), dirty_dir / path.name)
    return {"given": small_tables, "damaged": str(dirty_dir)}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected queries concurrently, since a single query would leave most cores idle."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]

    def run_query(name: str, tables: str) -> pa.Table:
        return QUERIES[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "damaged"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_sql(STATEMENTS[name], folders[tables])
    )

"""Test every streaming job across restarts with new input, late rows and duplicate deliveries."""

import shutil
from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from tabscore.models.linear import LogisticModel
from tabscore.models.model import Model
from tabscore.operators.cleaning import drop_duplicate_deliveries
from tabscore.operators.features import Feature, FeatureList
from tabscore.sources.tables import read_table
from tabscore.spec import TableSpec
from tabscore.streaming import aggregates, feeds, ingestion, scoring
from tabscore.streaming.running import start
from tests.builders import collect_sorted_tuples

MONDAY = datetime(2024, 1, 1)
FRIDAY = datetime(2024, 1, 5)
KIND_FEATURE = Feature("kind", "encode", ("kind",), vocabulary=("a",))
MODEL = Model(
    FeatureList((Feature("x", "scale", ("x",)), KIND_FEATURE)),
    LogisticModel(0.0, {"x": 1.0, "kind": 0.0}),
)
APPLICATION_SCHEMA = """application_id bigint, business_id bigint, submitted_at timestamp_ntz,
    received_at timestamp_ntz, x double, kind string"""


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    last_commit = max(output_dir.glob("_progress/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Run a job once per input batch, simulating a crash after each, and return the final rows."""

    def run_job(job: Callable, schema: str, *batches: list) -> list[tuple]:
        for rows in batches:
            table(schema, rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "in")
            )
            stream = feeds.read_row_stream(spark, str(tmp_path / "in"), schema)
            result = job(spark, stream, output=str(tmp_path / "out")).result().collect()
            delete_last_commit(tmp_path / "out")
        return sorted(result, key=lambda row: row[:2])

    return run_job


def test_applications_are_scored_exactly_once(deliver):
    valid_row = (1, 7, MONDAY, MONDAY, 0.0, "a")
    unseen_category_row = (2, 7, MONDAY, MONDAY, 1.0, "new")
    job = partial(scoring.score_applications, model=MODEL)
    actual = deliver(
        job,
        APPLICATION_SCHEMA,
        [valid_row, valid_row],
        [unseen_category_row, valid_row, unseen_category_row],
    )
    assert [row[3:] for row in actual] == [
        ("scored", 0.5, 0, None),
        ("quarantined", None, None, (1.0, "new")),
    ]


def test_late_application_does_not_overwrite_newer_score(deliver):
    first_batch = [(1, 7, FRIDAY, FRIDAY, 1.0, "a"), (2, 8, None, MONDAY, 1.0, "a")]
    late_batch = [
        (3, 7, MONDAY, FRIDAY, 1.0, "a"),
        (4, 8, MONDAY, FRIDAY, -1.0, "a"),
        (5, 8, FRIDAY, FRIDAY, 1.0, "unseen"),
        (6, None, FRIDAY, FRIDAY, 1.0, "a"),
    ]
    actual = deliver(
        partial(scoring.track_latest_scores, model=MODEL),
        APPLICATION_SCHEMA,
        first_batch,
        late_batch,
    )
    assert [(*row[:2], row.prediction) for row in actual] == [(7, 1, 1), (8, 4, 0)]


def test_rollups_deduplicate_redelivered_entries(deliver):
    schema = "entry_id bigint, business_id bigint, amount bigint, on_credit boolean"
    first_batch = [(1, 7, 10, True), (2, 8, None, None)]
    second_batch = [(1, 7, 10, True), (3, 7, -4, None)]
    assert deliver(
        aggregates.track_ledger_rollups, schema, first_batch, second_batch
    ) == [
        (7, 2, 6, 3.0, 7.0, -4, 10, 0.5),
        (8, 1, 0, None, None, None, None, 0.0),
    ]


def test_incremental_scaler_state_matches_batch_fit(deliver):
    job = partial(aggregates.track_scaler_state, spec=TableSpec(measures=("x",)))
    actual = deliver(job, "x double", [(1.0,), (None,)], [(5.0,), (float("nan"),)])
    assert actual == [("x", 4, 2, 3.0, pytest.approx(np.std([1, 3, 5, 3])))]


def test_late_predictions_are_aggregated_by_event_date(table, deliver):
    surveys_df = table("survey_id bigint, daily_sales double", [(1, 9000.0), (2, None)])
    schema = (
        "model_name string, survey_id bigint, scored_at timestamp_ntz, prediction int"
    )
    first_batch = [("m", 1, MONDAY, 1), ("m", 2, FRIDAY, 0)]
    late_batch = [("m", 2, MONDAY, 1), ("m", 9, MONDAY, 1)]
    job = partial(aggregates.track_model_metrics, surveys=surveys_df)
    assert deliver(job, schema, first_batch, late_batch) == [
        ("m", MONDAY.date(), 1, 1, 0, 0, 0.5, 2 / 3),
        ("m", FRIDAY.date(), 0, 0, 0, 1, 1.0, 0.0),
    ]


def test_stream_with_lost_checkpoint_cannot_write_to_existing_table(
    spark, table, tmp_path
):
    table("x double", [(1.0,)]).write.parquet(str(tmp_path / "in"))
    stream = feeds.read_row_stream(spark, str(tmp_path / "in"), "x double")
    job = partial(
        aggregates.track_scaler_state, spark, stream, spec=TableSpec(measures=("x",))
    )
    job(str(tmp_path / "first")).result()
    shutil.copytree(tmp_path / "first/scaler_state", tmp_path / "reset/scaler_state")
    with pytest.raises(Exception, match="Restore its progress"):
        job(str(tmp_path / "reset")).result()


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    spark.range(5000, numPartitions=1).selectExpr("7L AS id").write.parquet(
        str(tmp_path / "in")
    )
    stream = drop_duplicate_deliveries(
        feeds.read_row_stream(spark, str(tmp_path / "in"), "id bigint"), ["id"]
    )
    query = start(stream.writeStream.format("noop"), str(tmp_path), "flood", None)
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )


def test_uploads_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    spec = TableSpec(measures=("daily_sales",), categories=("kind",))
    renames = {"sales": "daily_sales"}
    # Synthetic uploads: one with a missing value and a row with too many fields, one header-only.
    for name, text in {
        "a": "kind,sales\nx,6000\nx,\nx,1,2\ny,1\n",
        "b": "kind\n",
    }.items():
        (input_dir / f"{name}.csv").write_text(text)
        report_df = ingestion.ingest_uploads(
            spark, str(input_dir), str(output_dir), renames, spec
        ).result()
        delete_last_commit(output_dir)
    assert [row[1:] for row in collect_sorted_tuples(report_df)] == [
        (1, 1, 2, 1),
        (0, 0, 0, 0),
    ]
    assert read_table(spark, str(output_dir), "labelled").count() == 2


def test_replay_emits_all_rows_in_order(table, tmp_path):
    rows = [(datetime(2024, 3, 10, hour, 30),) for hour in range(12)]
    batches = []
    schema = "at timestamp_ntz"
    stream = feeds.replay_as_stream(
        table(schema, reversed(rows)).coalesce(1), "at", schema
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df))
    )
    start(writer, str(tmp_path), "replay", None).awaitTermination()
    assert batches == [rows[:4], rows[4:8], rows[8:]]

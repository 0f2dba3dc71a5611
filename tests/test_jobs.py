"""End-to-end tests that run the batch jobs through the CLI, from input files to output files."""

import csv
import json
import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore import cli
from tabscore.plans.evaluation import evaluate_model
from tabscore.sources.outputs import read_exported_csv
from tabscore.sources.tables import read_table, table_path
from tests.builders import SHOP_SPEC, make_shop_rows, collect_sorted_tuples

CONFIG_TOML = """
max_features = 6
n_selected = 2

[spec]
keys = ["file_id", "line_no"]
measures = ["stock", "staff", "noise", "daily_sales"]
categories = ["kind"]

[application_spec]
keys = ["id"]
measures = ["stock", "staff", "noise", "daily_sales"]
categories = ["kind"]

[renames]
"Stock, total" = "stock"

[rules]
stock = { min = -1 }
kind = ["kiosk", "mall"]

[tuning]
n_folds = 2
grid = { max_depth = [2, 4], n_trees = [10] }
"""


def write_csv(path: Path, header: list[str], rows: list) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


@pytest.fixture(scope="module")
def home(tmp_path_factory) -> Path:
    """Create a directory with a config, two synthetic uploads with different headers, and applications."""
    base_dir = tmp_path_factory.mktemp("jobs")
    rows = make_shop_rows(400)
    header = ["id", *SHOP_SPEC.answers]
    (base_dir / "settings.toml").write_text(CONFIG_TOML)
    write_csv(base_dir / "uploads/a.csv", header, [*rows[:150], range(9)])
    legacy_header = [name.replace("stock", "Stock, total") for name in reversed(header)]
    write_csv(
        base_dir / "uploads/b.csv", legacy_header, [row[::-1] for row in rows[150:]]
    )
    applications = [
        *make_shop_rows(100, seed=1),
        (100, 1.0, 1.0, 1.0, 9000.0, "spaceport"),
    ]
    pq.write_table(
        pa.table(list(zip(*applications, *applications[:5])), header),
        base_dir / "applications.parquet",
    )
    return base_dir


def run_cli_job(home: Path, job: str, **paths: str) -> Path:
    args = [
        arg for name, path in paths.items() for arg in (f"--{name}", str(home / path))
    ]
    args += ["--settings", str(home / "settings.toml"), "--output", str(home / job)]
    cli.main([job, *args])
    return home / job


@pytest.fixture(scope="module")
def whole_run(spark, home) -> Path:
    return run_cli_job(
        home, "train-and-score", uploads="uploads", applications="applications.parquet"
    )


def test_pipeline_scores_every_application_despite_validation_failures(
    spark, whole_run
):
    assert not spark.read.json(str(whole_run / "validation/verdict")).first().passed
    schema = "id bigint, predicted_class int, probability double"
    predictions = collect_sorted_tuples(
        read_exported_csv(spark, str(whole_run / "predictions"), schema)
    )
    assert [row[0] for row in predictions] == list(range(101))
    labels = [row[4] >= 5000 for row in make_shop_rows(100, seed=1)]
    assert np.mean([row[1] == label for row, label in zip(predictions, labels)]) > 0.8


def test_pipeline_evaluates_and_explains_holdout_set(spark, whole_run):
    def read_report(name: str) -> DataFrame:
        return spark.read.json(str(whole_run / "evaluation" / name))

    metrics = read_report("metrics").first()
    explanations = read_report("explanations").first()
    assert metrics.n_samples == 80 and metrics.roc_auc > 0.85
    assert (
        explanations.feature_names == metrics.feature_names
        and len(metrics.feature_names) == 6
    )
    assert explanations.mean_contributions[0].feature == "stock"
    assert explanations.mean_contributions[0].n_explained == 80
    assert all(
        step.feature in step.condition for step in explanations.local_explanation
    )
    assert read_report("feature_importance").agg(F.sum("importance")).first()[
        0
    ] == pytest.approx(1)
    assert (
        spark.read.csv(str(whole_run / "features/correlations"), header=True).count()
        == 36
    )
    assert (
        read_table(spark, str(whole_run / "validation"), "rejected_lines").count() == 1
    )


def test_scoring_job_uses_trained_model(spark, home, whole_run):
    model_path = "train-and-score/model"
    output_dir = run_cli_job(
        home, "score", applications="applications.parquet", model=model_path
    )
    predictions_df = spark.read.csv(str(output_dir / "predictions"), header=True)
    assert predictions_df.count() == 100
    assert " mall " in {row.original_kind for row in predictions_df.collect()}
    assert (
        read_table(spark, str(output_dir), "quarantine").first().original_kind
        == "spaceport"
    )


@pytest.mark.parametrize(
    ("job", "written", "column"),
    [
        ("rollup-features", "rollup_features", "channel_mode"),
        ("domain-features", "segment_indicators", "customer_segment_retail"),
        ("score", "quarantine", "original_business_type"),
        ("watch-surveys", "surveys", "failed_fields"),
    ],
)
def test_jobs_read_input_paths_from_config_file(
    spark, small_tables, tmp_path, job, written, column
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(small_tables, "surveys"), tmp_path / "inbox")
    config = {
        "businesses": table_path(small_tables, "businesses"),
        "ledger": table_path(small_tables, "ledger_entries"),
        "surveys": str(tmp_path / "inbox"),
        "applications": table_path(small_tables, "applications"),
        "model": small_tables,
        "output": str(tmp_path),
        "as_of": "2025-03-27",
        "with_indicators": True,
    }
    (tmp_path / "settings.json").write_text(json.dumps(config))
    cli.main([job, "--settings", str(tmp_path / "settings.json")])
    assert (
        not read_table(spark, str(tmp_path), written).select(column).dropna().isEmpty()
    )


def test_cli_exits_on_unknown_or_missing_setting(tmp_path, capsys):
    (tmp_path / "settings.json").write_text(json.dumps({"test_shar": 0.5}))
    with pytest.raises(SystemExit):
        cli.main(["split", "--settings", str(tmp_path / "settings.json")])
    assert "unknown settings: test_shar" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(["split", "--output", str(tmp_path)])
    assert "missing settings: surveys" in capsys.readouterr().err

"""Command-line interface: ``python -m tabscore JOB [--settings FILE] [--uploads PATH] ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tabscore.plans import (
    audits,
    end_to_end,
    evaluation,
    explanation,
    features,
    ingestion,
    ledger,
    neighbours,
    scoring,
    training,
    validation,
)
from tabscore.session import session_builder
from tabscore.settings import DEFAULT_SETTINGS, load_settings, parameters_of, run_job
from tabscore.streaming import aggregates
from tabscore.streaming import ingestion as arriving
from tabscore.streaming import scoring as live_scoring
from tabscore.streaming.running import StreamingJob

JOBS = {
    "train-and-score": end_to_end.train_and_score,
    "ingest": ingestion.ingest_uploads,
    "export": ingestion.export_labelled,
    "split": ingestion.split_table,
    "split-csv": ingestion.split_to_csv,
    "validate-uploads": validation.validate_uploads,
    "validate": validation.validate_table,
    "quarantine": validation.quarantine_invalid,
    "transform": features.transform_table,
    "domain-features": features.build_domain_features,
    "rollup-features": ledger.build_rollup_features,
    "generate-features": features.generate_features,
    "train": training.train_model,
    "fit": training.fit_models,
    "fit-estimate": training.fit_estimate,
    "tune": training.tune_model,
    "tune-all-rows": training.tune_on_all_rows,
    "tune-neighbours": neighbours.tune_neighbours,
    "cross-validate": training.cross_validate,
    "compare": training.compare_learners,
    "evaluate": evaluation.evaluate_model,
    "evaluate-splits": evaluation.evaluate_splits,
    "audit": evaluation.audit_model,
    "audit-reliance": audits.audit_reliance,
    "audit-forest": audits.audit_forest,
    "audit-estimate": audits.audit_estimate,
    "dashboard": evaluation.refresh_dashboard,
    "explain": explanation.explain_model,
    "score": scoring.score_applications,
    "score-by-neighbours": neighbours.classify_by_neighbours,
    "watch-uploads": arriving.ingest_uploads,
    "watch-surveys": arriving.ingest_surveys,
    "watch-applications": live_scoring.score_applications,
    "track-latest-scores": live_scoring.track_latest_scores,
    "track-rollups": aggregates.track_ledger_rollups,
    "track-scaler": aggregates.track_scaler_state,
    "track-metrics": aggregates.track_model_metrics,
}

# Help text for the settings that can also be passed as command-line options.
PATH_ARG_HELP = {
    "uploads": "survey CSV files: a file, a folder or a glob",
    "renames": "CSV file of old and new header names",
    "surveys": "table of surveys, in Parquet or CSV",
    "splits": "folder with the tables train and test",
    "businesses": "table of business profiles",
    "applications": "table of applications to score",
    "prediction_log": "table of logged predictions",
    "ledger": "table of ledger entries",
    "model": "folder of a saved model",
    "output": "folder for the job's results",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabscore", description="Credit scoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("--settings", help="TOML, JSON or YAML file")
        for param in parameters_of(job):
            if param in PATH_ARG_HELP:
                subparser.add_argument(
                    f"--{param.replace('_', '-')}", help=PATH_ARG_HELP[param]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    settings_file = options.pop("settings")

    settings = load_settings(DEFAULT_SETTINGS)
    settings |= load_settings(settings_file) if settings_file else {}
    settings |= {name: value for name, value in options.items() if value is not None}
    known_keys = {name for job_fn in JOBS.values() for name in parameters_of(job_fn)}
    if unknown_keys := sorted(settings.keys() - known_keys):
        parser.error(f"unknown settings: {', '.join(unknown_keys)}")
    required_keys = [
        name for name, is_required in parameters_of(job).items() if is_required
    ]
    if missing_keys := [name for name in required_keys if name not in settings]:
        parser.error(f"missing settings: {', '.join(missing_keys)}")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = run_job(session_builder().getOrCreate(), job, settings)
    if isinstance(result, StreamingJob):
        result.query.awaitTermination()
    print(f"Results are in {settings['output']}")

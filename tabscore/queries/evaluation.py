"""Queries that evaluate the saved models and those in ``prediction_log`` against survey labels."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.functions.missing import text_or_null
from tabscore.models.forest import Forest
from tabscore.models.learners import RandomForest
from tabscore.models.tuning import SCORINGS
from tabscore.operators import metrics, roc
from tabscore.operators.joins import join_lookup
from tabscore.plans import evaluation, ingestion
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import read_table, table_path
from tabscore.sources.workspace import checkpoint, new_scratch_path
from tabscore.spec import SURVEYS

BY_MODEL = ["model_name"]


def _load_labelled_predictions(
    spark: SparkSession, tables: str, *columns: str
) -> DataFrame:
    """Load the log's model name, survey ID and ``columns``, joined to the actual class."""
    log_df = read_table(spark, tables, "prediction_log").selectExpr(
        *BY_MODEL, "survey_id", *columns
    )
    return evaluation.join_predictions_to_labels(
        log_df, read_table(spark, tables, "surveys")
    )


def _compute_confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.confusion_counts(
        _load_labelled_predictions(spark, tables, "prediction"), BY_MODEL
    )


def _compute_roc_steps(spark: SparkSession, tables: str) -> DataFrame:
    return roc.roc_steps(
        _load_labelled_predictions(spark, tables, "probability AS score"), BY_MODEL
    )


def model_evaluation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the saved forest on all scorable surveys and return its metrics."""
    surveys = read_table(spark, tables, "surveys")
    output = new_scratch_path(spark, "evaluation")
    return evaluation.evaluate_model(
        spark, surveys, tables, output, model_name=RandomForest.name, stored_as=Forest
    )


def export_to_evaluation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Export the surveys to CSV, split them, and score every row with the saved forest."""
    run_folder = OutputFolder(new_scratch_path(spark, "stages"))
    export_folder = run_folder.subfolder("export")
    splits_path = run_folder.location("splits")
    ingestion.export_labelled(spark, table_path(tables, "surveys"), export_folder.path)
    ingestion.split_to_csv(spark, export_folder.location("labelled"), splits_path)
    scores = evaluation.evaluate_splits(
        spark,
        splits_path,
        tables,
        run_folder.location("evaluation"),
        SURVEYS,
        RandomForest.name,
        Forest,
    )
    output_cols = (
        "survey_id",
        "split",
        "remarks",
        SURVEYS.label.name,
        "probability",
        "prediction",
    )
    return scores.select(*output_cols)


def model_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return the saved logistic model's weighted metrics and mean absolute contributions."""
    surveys = read_table(spark, tables, "surveys")
    return evaluation.audit_model(
        spark, surveys, tables, new_scratch_path(spark, "audit")
    )


def dashboard_tables_job(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh all dashboard tables and return the overview of every logged model."""
    log_df = read_table(spark, tables, "prediction_log")
    surveys = read_table(spark, tables, "surveys")
    return evaluation.refresh_dashboard(
        spark, log_df, surveys, tables, new_scratch_path(spark, "dashboard")
    )


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_compute_confusion_counts(spark, tables))


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return each model's precision, recall and F1, per class and averaged."""
    report = metrics.classification_report(_compute_confusion_counts(spark, tables))
    return OutputFolder(new_scratch_path(spark, "reports")).csv(
        "classification_report", report
    )


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return every point on each model's ROC curve."""
    return roc.roc_curve(_compute_roc_steps(spark, tables), BY_MODEL)


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return roc.roc_area(_compute_roc_steps(spark, tables), BY_MODEL)


def roc_auc_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each model's monthly ROC AUC to within 0.002."""
    month_expr = "trunc(date(scored_at), 'month') AS month_start"
    scored_df = _load_labelled_predictions(
        spark, tables, month_expr, "probability AS score"
    )
    auc_df = roc.approximate_roc_area(scored_df, [*BY_MODEL, "month_start"])
    return auc_df.withColumnRenamed("roc_auc", "approx_auc")


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute regression metrics for the models that estimate daily sales."""
    log_df = read_table(spark, tables, "prediction_log")
    predictions = log_df.select(*BY_MODEL, "survey_id", "estimated_sales").dropna()
    actual_sales = read_table(spark, tables, "surveys").select(
        "survey_id", "daily_sales"
    )
    joined_df = join_lookup(predictions, actual_sales, SURVEYS.keys, "inner")
    return metrics.regression_metrics(
        joined_df, "daily_sales", "estimated_sales", BY_MODEL
    )


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's value and rank for each of the five metrics."""
    scored_df = _load_labelled_predictions(
        spark, tables, "prediction", "probability AS score"
    )
    metrics_df = evaluation.compute_classification_metrics(
        scored_df.where("prediction IN (0, 1)"), BY_MODEL
    )
    return metrics.rank_models(metrics_df, "model_name", SCORINGS)


def score_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 20-bin histogram of each model's predicted probabilities."""
    return metrics.score_histogram(
        read_table(spark, tables, "prediction_log"), BY_MODEL
    )


def district_weighted_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute accuracy and class-weighted metrics per model and district."""
    group_cols = [*BY_MODEL, "district"]
    districts = read_table(spark, tables, "businesses").select(
        "business_id", text_or_null("district").alias("district")
    )
    surveys = evaluation.with_actual_label(
        read_table(spark, tables, "surveys"), SURVEYS
    )
    labels = surveys.select("survey_id", "business_id", "actual")
    district_labels = join_lookup(labels, districts, ["business_id"])
    log_df = read_table(spark, tables, "prediction_log").select(
        *BY_MODEL, "survey_id", "prediction"
    )
    labelled_df = join_lookup(
        log_df, checkpoint(district_labels.drop("business_id")), SURVEYS.keys, "inner"
    )
    counts = metrics.confusion_counts(labelled_df, group_cols)
    return metrics.weighted_metrics(counts).drop(*metrics.CONFUSION_COLUMNS)

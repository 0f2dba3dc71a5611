"""Jobs that evaluate a saved model or logged predictions against ground-truth labels."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tabscore.explain.contributions import (
    add_linear_contributions,
    mean_absolute_contributions,
)
from tabscore.explain.importance import impurity_importance
from tabscore.explain.permutation import permutation_importance
from tabscore.functions.sql_text import as_number, quoted
from tabscore.models.classifier import Classifier
from tabscore.models.forest import TREES_TABLE
from tabscore.models.linear import LogisticModel
from tabscore.models.model import Model
from tabscore.operators import metrics, roc
from tabscore.operators.joins import join_lookup
from tabscore.operators.sampling import SPLITS
from tabscore.operators.selection import sort_scores_for_output
from tabscore.session import run_concurrently
from tabscore.sources.feature_store import load_features
from tabscore.sources.inputs import Source, load_rows, load_table
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import checkpoint, stage
from tabscore.spec import SURVEYS, TableSpec

N_TOP_FEATURES = 10


def with_actual_label(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the label as ``actual``, the column name that the metrics expect."""
    return df.withColumn("actual", spec.label.column())


def with_actual_amount(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the label's numeric source value as ``actual`` and drop rows where it is null."""
    amount = expr(as_number(spec.label.source))
    return df.withColumn("actual", amount).where("actual IS NOT NULL")


def join_predictions_to_labels(
    predictions: DataFrame, surveys: DataFrame, spec: TableSpec = SURVEYS
) -> DataFrame:
    """Inner join logged predictions to their surveys to add the ``actual`` class."""
    return join_lookup(
        predictions,
        with_actual_label(surveys, spec).select(*spec.keys, "actual"),
        spec.keys,
        "inner",
    )


def with_roc_auc(
    metrics_df: DataFrame, roc_steps: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``roc_auc`` to a metrics DataFrame that has one row per group."""
    auc_df = roc.roc_area(roc_steps, group_cols).select(*group_cols, "roc_auc")
    if group_cols:
        return metrics_df.join(auc_df, list(group_cols), "left")
    return metrics_df.withColumn("roc_auc", auc_df.scalar())


def compute_classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, positive-class metrics and ROC AUC for each group."""
    scored_df = checkpoint(
        scored_df.select(*group_cols, "actual", "score", "prediction")
    )
    metrics_df = metrics.binary_metrics(metrics.confusion_counts(scored_df, group_cols))
    return with_roc_auc(metrics_df, roc.roc_steps(scored_df, group_cols), group_cols)


def write_reports(
    scored_df: DataFrame, folder: OutputFolder, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Write ``confusion_matrix``, ``classification_report`` and ``roc_points``, scoring only once.

    Returns the confusion counts and ROC steps so that callers can derive further metrics.
    """
    spark = scored_df.sparkSession
    scored_df = checkpoint(
        scored_df.select(*group_cols, "actual", "score", "prediction")
    )

    def write_confusion_reports() -> DataFrame:
        counts = checkpoint(metrics.confusion_counts(scored_df, group_cols))
        folder.csv("confusion_matrix", metrics.confusion_matrix(counts))
        folder.csv("classification_report", metrics.classification_report(counts))
        return counts

    def write_roc_curve() -> DataFrame:
        roc_steps = roc.roc_steps(scored_df, group_cols)
        folder.parquet("roc_points", roc.roc_curve(roc_steps, group_cols))
        return roc_steps

    return tuple(run_concurrently(spark, [write_confusion_reports, write_roc_curve]))


def _write_evaluation(
    scored_df: DataFrame, input_df: DataFrame, model_name: str, folder: OutputFolder
) -> DataFrame:
    """Write the reports and ``metrics`` for ``scored_df``, the scorable subset of ``input_df``."""
    counts, roc_steps = write_reports(scored_df, folder)
    metrics_df = with_roc_auc(metrics.binary_metrics(counts), roc_steps).select(
        lit(model_name).alias("model_name"),
        "n_samples",
        (input_df.selectExpr("count(*)").scalar() - col("n_samples")).alias(
            "n_unscorable"
        ),
        "accuracy",
        *metrics.CLASS_METRIC_NAMES,
        "roc_auc",
    )
    return folder.json("metrics", metrics_df)


def evaluate_model(
    spark: SparkSession,
    surveys: Source,
    model: str,
    output: str,
    spec: TableSpec = SURVEYS,
    model_name: str | None = None,
    stored_as: type[Classifier] | None = None,
) -> DataFrame:
    """Score labelled rows with a saved model and write its reports and one row of ``metrics``.

    Rows with an unseen category value are not scored and are counted in ``n_unscorable``.
    """
    folder = OutputFolder(output)
    df = load_rows(spark, surveys, spec)
    saved_model = Model.load(spark, model, stored_as)
    scored_df = saved_model.score(with_actual_label(df, spec), unseen="null")
    return _write_evaluation(
        scored_df, df, model_name or saved_model.model_type or model, folder
    )


def evaluate_splits(
    spark: SparkSession,
    splits: str,
    model: str,
    output: str,
    spec: TableSpec = SURVEYS,
    model_name: str | None = None,
    stored_as: type[Classifier] | None = None,
) -> DataFrame:
    """Score a folder's ``train`` and ``test`` tables and evaluate the model on the test set.

    Writes the reports, ``metrics`` and ``scores``. Returns ``scores``: every input row with its
    ``split``, plus a ``probability`` and ``prediction`` unless it has an unseen category value.
    """
    folder = OutputFolder(output)
    saved_model = Model.load(spark, model, stored_as)
    output_cols = ("score", "probability", "prediction")

    def read_split(split: str) -> DataFrame:
        df = load_rows(spark, OutputFolder(splits).location(split), spec)
        return df.drop(*output_cols).withColumn("split", lit(split))

    df = DataFrame.unionByName(
        *run_concurrently(spark, [partial(read_split, split) for split in SPLITS])
    )
    prepared_df = saved_model.features.apply(
        df.withColumn("_given", struct(*map(quoted, df.columns)))
    )
    is_scorable = saved_model.features.is_scorable()
    scored_df = saved_model.classifier.transform(prepared_df.where(is_scorable))
    combined_df = scored_df.unionByName(
        prepared_df.where(~is_scorable), allowMissingColumns=True
    )
    scores = folder.parquet("scores", combined_df.select("_given.*", *output_cols))

    test_df = with_actual_label(scores.where("split = 'test'"), spec)
    model_name = model_name or saved_model.model_type or model
    _write_evaluation(test_df.where("score IS NOT NULL"), test_df, model_name, folder)
    return scores


def audit_model(
    spark: SparkSession,
    surveys: Source,
    model: str,
    output: str,
    spec: TableSpec = SURVEYS,
) -> DataFrame:
    """Audit a saved logistic model's performance on both classes and its feature importance.

    Writes the reports, ``permutation_importance`` and ``audit``. Returns ``audit``, which holds the
    weighted metrics and each feature's mean absolute contribution.
    """
    folder = OutputFolder(output)
    saved_model = Model.load(spark, model, LogisticModel)
    feature_names = saved_model.features.names
    classifier = saved_model.classifier
    labelled_df = with_actual_label(load_rows(spark, surveys, spec), spec)
    df = stage(
        saved_model.features.scorable_rows(labelled_df).select(
            *spec.keys, "actual", *feature_names
        )
    )

    def write_importances() -> None:
        importances = permutation_importance(df, classifier, feature_names, spec.keys)
        folder.json(
            "permutation_importance", sort_scores_for_output(importances, "importance")
        )

    (counts, roc_steps), contributions_df, _ = run_concurrently(
        spark,
        [
            lambda: write_reports(classifier.transform(df), folder),
            lambda: add_linear_contributions(df, classifier, df),
            write_importances,
        ],
    )
    metrics_df = with_roc_auc(metrics.weighted_metrics(counts), roc_steps).selectExpr(
        "'metric' AS section",
        """stack(5, 'accuracy', accuracy, 'precision', weighted_precision, 'recall',
            weighted_recall, 'f1', weighted_f1, 'roc_auc', roc_auc) AS (name, value)""",
    )
    mean_contributions = mean_absolute_contributions(contributions_df, feature_names)
    mean_contributions = mean_contributions.selectExpr(
        "'contribution'", "feature", "if(n_explained > 0, mean_abs_contribution, NULL)"
    )
    return folder.json("audit", metrics_df.union(mean_contributions))


def load_forest_importance(spark: SparkSession, model: str) -> DataFrame:
    """Load the forest saved in the ``model`` folder and compute its impurity importances."""
    nodes = read_table(spark, model, TREES_TABLE)
    return impurity_importance(nodes, load_features(spark, model).names)


def refresh_dashboard(
    spark: SparkSession,
    prediction_log: Source,
    surveys: Source,
    model: str,
    output: str,
    spec: TableSpec = SURVEYS,
) -> DataFrame:
    """Overwrite the model dashboard's tables and return ``overview``, one row per logged model.

    The other tables are the reports, ``roc_area``, ``score_histogram`` and the saved forest's
    ``top_features``.
    """
    folder = OutputFolder(output)
    log_df = load_table(spark, prediction_log)
    group_cols = ["model_name"]
    predictions = log_df.selectExpr(
        *group_cols, *spec.keys, "prediction", "probability AS score"
    )

    def write_metrics() -> DataFrame:
        labelled_df = join_predictions_to_labels(
            predictions, load_table(spark, surveys), spec
        )
        counts, roc_steps = write_reports(labelled_df, folder, group_cols)
        folder.parquet("roc_area", roc.roc_area(roc_steps, group_cols))
        overview = metrics.binary_metrics(counts).selectExpr(
            *group_cols,
            "n_samples",
            "tp + fp AS n_predicted_qualified",
            "accuracy",
            *metrics.CLASS_METRIC_NAMES,
        )
        return folder.parquet("overview", overview)

    def write_top_features() -> None:
        importances = load_forest_importance(spark, model)
        folder.parquet(
            "top_features", importances.where(col("importance_rank") <= N_TOP_FEATURES)
        )

    overview, *_ = run_concurrently(
        spark,
        [
            write_metrics,
            write_top_features,
            lambda: folder.parquet(
                "score_histogram", metrics.score_histogram(log_df, group_cols)
            ),
        ],
    )
    return overview

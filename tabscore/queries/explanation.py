"""Queries that explain the saved models' predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabscore.explain import contributions, permutation
from tabscore.explain.surrogate import LocalSurrogate
from tabscore.models.forest import Forest
from tabscore.models.linear import LogisticModel
from tabscore.models.model import Model
from tabscore.plans.evaluation import (
    N_TOP_FEATURES,
    load_forest_importance,
    with_actual_label,
)
from tabscore.plans.explanation import explain_model, rows_to_explain
from tabscore.queries.given import read_surveys, read_deduplicated_applications
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_scratch_path
from tabscore.spec import APPLICATIONS, SURVEYS


def _load_scorable_applications(
    spark: SparkSession, tables: str, model: Model
) -> DataFrame:
    return model.features.scorable_rows(read_deduplicated_applications(spark, tables))


def _load_scorable_surveys(spark: SparkSession, tables: str, model: Model) -> DataFrame:
    return model.features.scorable_rows(
        with_actual_label(read_surveys(spark, tables), SURVEYS)
    )


def explanation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the forest's features by mean absolute contribution over all applications."""
    applications = read_table(spark, tables, "applications")
    return explain_model(
        spark, applications, tables, new_scratch_path(spark, "explanation")
    )


def impurity_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the forest's features by their impurity decrease on the training data."""
    importances = load_forest_importance(spark, tables)
    return importances.withColumn(
        "in_top_ten", col("importance_rank") <= N_TOP_FEATURES
    )


def permutation_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the drop in the forest's accuracy on the surveys when each feature is permuted."""
    model = Model.load(spark, tables, Forest)
    surveys = _load_scorable_surveys(spark, tables, model)
    feature_names = model.features.names
    return permutation.permutation_importance(
        surveys, model.classifier, feature_names, SURVEYS.keys
    )


def tree_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's contribution to the forest's probability for each application."""
    model = Model.load(spark, tables, Forest)
    applications = _load_scorable_applications(spark, tables, model)
    contributions_df = contributions.add_forest_contributions(
        applications, model.classifier
    )
    return contributions.contribution_rows(
        contributions_df, model.features.names, APPLICATIONS.keys
    )


def background_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Like ``tree_contributions``, but relative to the current surveys, not the training data."""
    model = Model.load(spark, tables, Forest)
    contributions_df = contributions.add_background_contributions(
        _load_scorable_applications(spark, tables, model),
        model.classifier,
        _load_scorable_surveys(spark, tables, model),
    )
    return contributions.contribution_rows(
        contributions_df, model.features.names, APPLICATIONS.keys
    )


def linear_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each application's logistic log-odds contributions, with surveys as background."""
    model = Model.load(spark, tables, LogisticModel)
    contributions_df = contributions.add_linear_contributions(
        _load_scorable_applications(spark, tables, model),
        model.classifier,
        _load_scorable_surveys(spark, tables, model),
    )
    return contributions.contribution_rows(
        contributions_df, model.features.names, APPLICATIONS.keys
    )


def local_surrogate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how each application's quartile for each feature affects the forest's prediction."""
    model = Model.load(spark, tables, Forest)
    feature_names = model.features.names
    keys = APPLICATIONS.keys
    df = rows_to_explain(
        _load_scorable_applications(spark, tables, model), feature_names, keys
    )
    return (
        LocalSurrogate.fit(df, model.classifier, feature_names)
        .explain(df, keys)
        .drop("condition")
    )


def decline_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three features that contribute most negatively to each declined application."""
    model = Model.load(spark, tables, Forest)
    scored_df = model.classifier.transform(
        _load_scorable_applications(spark, tables, model)
    )
    declined_df = scored_df.where("prediction = 0")
    contributions_df = contributions.add_forest_contributions(
        declined_df, model.classifier
    )
    passthrough_cols = ["application_id", "probability"]
    return contributions.adverse_reasons(
        contributions_df, model.features.names, passthrough_cols
    ).select(
        "application_id",
        "reason_no",
        "feature",
        "feature_value",
        "contribution",
        "probability",
    )

"""Descriptive statistics, correlation and mutual information queries over the surveys."""

from pyspark.sql import DataFrame, SparkSession

from tabscore.functions.labels import LabelRule
from tabscore.functions.missing import filled_category
from tabscore.operators import correlation, information, statistics
from tabscore.operators.preparation import fit_encoders
from tabscore.operators.selection import rank_features
from tabscore.plans.features import fit_generated_features
from tabscore.queries.given import read_surveys
from tabscore.sources.tables import read_table
from tabscore.spec import CATEGORIES, MEASURES, QUALIFIED, SURVEYS

# Daily sales thresholds used for labelling.
LABEL_RULES = (
    LabelRule("at_least_5000", "daily_sales", 5_000),
    LabelRule("at_least_100000", "daily_sales", 100_000),
    LabelRule("above_100000", "daily_sales", 100_000, inclusive=False),
)


def _load_labelled_surveys(spark: SparkSession, tables: str) -> DataFrame:
    return QUALIFIED.apply(read_surveys(spark, tables))


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count the surveys that qualify under each label rule."""
    return statistics.compare_label_rules(
        read_table(spark, tables, "surveys"), LABEL_RULES
    )


def describe_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each measure and the label."""
    return statistics.describe(
        _load_labelled_surveys(spark, tables), [*MEASURES, QUALIFIED.name]
    )


def quartiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quartiles of each measure by business type."""
    surveys = read_surveys(spark, tables)
    imputed = surveys.withColumn("business_type", filled_category("business_type"))
    return statistics.approximate_quartiles(imputed, MEASURES, ["business_type"])


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of the measures, using pairwise-complete observations."""
    return correlation.correlation_matrix(read_surveys(spark, tables), MEASURES)


def feature_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of the 50 training features."""
    surveys = read_surveys(spark, tables)
    features = fit_generated_features(surveys, SURVEYS)
    return correlation.dense_correlation_matrix(features.apply(surveys), features.names)


def mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the raw answer columns by binned mutual information with the label."""
    surveys = _load_labelled_surveys(spark, tables)
    scores = information.binned_mutual_information(
        surveys, QUALIFIED.name, MEASURES, CATEGORIES
    )
    return rank_features(scores, "score", "field_name", "score_rank")


def mutual_information_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the categories, then rank the answer columns by k-NN mutual information with the label."""
    surveys = _load_labelled_surveys(spark, tables)
    encoded = fit_encoders(surveys, CATEGORIES).apply(surveys)
    scores = information.knn_mutual_information(
        encoded, QUALIFIED.name, SURVEYS.answers
    )
    return rank_features(scores, "score", "field_name", "score_rank")

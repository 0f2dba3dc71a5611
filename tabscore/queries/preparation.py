"""Imputation, scaling and encoding queries, using newly fitted or previously saved state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tabscore.operators import preparation
from tabscore.operators.cleaning import drop_duplicate_deliveries
from tabscore.operators.encoding import encode
from tabscore.plans.features import publish_codes, publish_features, transform_table
from tabscore.queries.given import (
    read_surveys,
    read_raw_ledger_entries,
    read_deduplicated_applications,
)
from tabscore.sources.feature_store import load_features
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_scratch_path
from tabscore.spec import CATEGORIES, MEASURES, SURVEYS


def survey_transform_job(spark: SparkSession, tables: str) -> DataFrame:
    """Transform all surveys into a labelled table of numeric features."""
    surveys = read_table(spark, tables, "surveys")
    return transform_table(spark, surveys, new_scratch_path(spark, "transform"))


def impute_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing answers and count the imputed values per survey."""
    answers = read_table(spark, tables, "surveys").select("survey_id", *SURVEYS.answers)
    return preparation.fill_missing(answers, SURVEYS)


def standard_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise the measures without imputing missing values."""
    measures = read_table(spark, tables, "surveys").select("survey_id", *MEASURES)
    return preparation.standardize(measures, MEASURES)


def category_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Save and return the value-to-code lookup table for the categorical columns."""
    surveys = read_surveys(spark, tables)
    codes = publish_codes(surveys, CATEGORIES, new_scratch_path(spark, "vocabulary"))
    return codes.withColumn("code", col("code").cast("int"))


def encode_high_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Label-encode each ledger entry's payer, a column that may have billions of distinct values."""
    payers = read_raw_ledger_entries(spark, tables).select("entry_id", "payer_ref")
    codes = publish_codes(payers, ["payer_ref"], new_scratch_path(spark, "payers"))
    return encode(
        drop_duplicate_deliveries(payers, ["entry_id"]),
        "payer_ref",
        codes,
        "payer_code",
    )


def transform_new_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Fit preprocessing on the surveys, save and reload it, then apply it to the applications."""
    fitted = preparation.fit_preparation(read_surveys(spark, tables), SURVEYS)
    features = publish_features(spark, fitted, new_scratch_path(spark, "preparation"))
    return features.apply(read_deduplicated_applications(spark, tables)).select(
        "application_id", *features.names, (~features.is_scorable()).alias("has_unseen")
    )


def unseen_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the category values in applications that are not in the saved model's vocabulary."""
    applications = read_deduplicated_applications(spark, tables)
    features = load_features(spark, tables)
    unseen = preparation.find_unseen_categories(applications, features, ["received_at"])
    return unseen.groupBy("feature", "value").agg(
        count("*").alias("n_applications"),
        F.min("received_at").alias("first_received_at"),
    )


def align_model_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build each application's feature vector to match the saved model's training features."""
    features = load_features(spark, tables)
    return features.apply(read_deduplicated_applications(spark, tables)).select(
        "application_id",
        features.as_array().alias("features"),
        features.is_scorable().alias("scorable"),
    )

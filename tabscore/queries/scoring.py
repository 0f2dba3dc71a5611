"""Queries that batch-score applications with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.models.forest import Forest
from tabscore.models.linear import LogisticModel
from tabscore.models.model import Model
from tabscore.plans import scoring
from tabscore.queries.given import read_deduplicated_applications
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_scratch_path
from tabscore.spec import APPLICATIONS


def batch_scoring_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return each scorable application's original answers with the saved forest's prediction."""
    applications = read_table(spark, tables, "applications")
    output = new_scratch_path(spark, "scoring")
    return scoring.score_applications(
        spark, applications, tables, output, stored_as=Forest
    )


def class_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Predict class probabilities for each scorable application with the saved logistic model."""
    model = Model.load(spark, tables, LogisticModel)
    scored = model.score(read_deduplicated_applications(spark, tables), unseen="null")
    probabilities = scoring.class_probabilities(scored, APPLICATIONS.keys)
    return probabilities.withColumn("probability", F.round("probability", 9))

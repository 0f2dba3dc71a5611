"""Score new applications with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabscore.functions.sql_text import as_number, quoted
from tabscore.models.classifier import Classifier
from tabscore.models.model import Model
from tabscore.operators.cleaning import drop_duplicate_deliveries
from tabscore.session import run_concurrently
from tabscore.sources.inputs import Source, load_rows
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.workspace import checkpoint
from tabscore.spec import APPLICATIONS, TableSpec

ORIGINAL_PREFIX = "original_"


def load_applications(
    spark: SparkSession, source: Source, spec: TableSpec = APPLICATIONS
) -> DataFrame:
    """Load applications and deduplicate them by key, since the feed may redeliver them."""
    return drop_duplicate_deliveries(load_rows(spark, source, spec), spec.keys)


def class_probabilities(scored_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Unpivot each scored row into one row per class, with its probability and ``is_predicted``."""
    stack_expr = (
        "stack(2, 0, 1 - probability, 1, probability) AS (class_label, probability)"
    )
    return scored_df.selectExpr(*keys, "prediction", stack_expr).selectExpr(
        *keys, "class_label", "probability", "class_label = prediction AS is_predicted"
    )


def score_applications(
    spark: SparkSession,
    applications: Source,
    model: str,
    output: str,
    application_spec: TableSpec = APPLICATIONS,
    stored_as: type[Classifier] | None = None,
) -> DataFrame:
    """Write ``predictions`` as CSV, including the original input values, and return them.

    Applications with an unseen category value are written to ``quarantine`` instead.
    """
    folder = OutputFolder(output)
    spec = application_spec
    saved_model = Model.load(spark, model, stored_as)
    df = load_applications(spark, applications, spec)
    original_exprs = {
        ORIGINAL_PREFIX
        + name: expr(as_number(name) if name in spec.measures else quoted(name))
        for name in spec.answers
        if name in df.columns
    }
    prepared_df = checkpoint(saved_model.features.apply(df.withColumns(original_exprs)))
    is_scorable = saved_model.features.is_scorable()
    original_cols = [quoted(name) for name in original_exprs]

    scored_df = saved_model.classifier.transform(prepared_df.where(is_scorable))
    predictions = scored_df.select(
        *spec.keys, "prediction", "probability", *original_cols
    )
    quarantined_df = prepared_df.where(~is_scorable).select(*spec.keys, *original_cols)
    written_predictions, _ = run_concurrently(
        spark,
        [
            lambda: folder.csv("predictions", predictions),
            lambda: folder.parquet("quarantine", quarantined_df),
        ],
    )
    return written_predictions

"""Save and load feature lists as engine-agnostic Parquet tables."""

from pyspark.sql import DataFrame, Row, SparkSession

from tabscore.operators.features import Feature, FeatureList
from tabscore.sources.outputs import OutputFolder
from tabscore.sources.tables import collect_at_most, read_table, create_small_dataframe

FEATURES_TABLE = "saved_features"
CODES_TABLE = "saved_codes"
MAX_FEATURES = 10_000

_FEATURES_SCHEMA = """feature string, feature_no int, primitive string, inputs array<string>,
    center double, spread double, vocabulary array<string>, n_table_codes bigint"""


def features_to_dataframe(spark: SparkSession, features: FeatureList) -> DataFrame:
    """Return one row per feature with its 1-based position, definition and fitted state."""
    rows = [
        (
            f.name,
            position,
            f.primitive,
            f.inputs,
            f.center,
            f.spread,
            f.vocabulary,
            f.n_table_codes,
        )
        for position, f in enumerate(features, start=1)
    ]
    return create_small_dataframe(spark, rows, _FEATURES_SCHEMA)


def save_features(spark: SparkSession, features: FeatureList, folder: str) -> None:
    output = OutputFolder(folder)
    if features.codes is not None:
        output.parquet(CODES_TABLE, features.codes)
    output.parquet(FEATURES_TABLE, features_to_dataframe(spark, features).coalesce(1))


def load_features(spark: SparkSession, folder: str) -> FeatureList:
    """Load the feature list saved in ``folder``, raising an error if it is missing or empty."""
    rows = collect_at_most(
        read_table(spark, folder, FEATURES_TABLE), MAX_FEATURES, "features"
    )
    if not rows:
        raise ValueError(f"The feature list in {folder} is empty")
    features = tuple(map(_row_to_feature, sorted(rows, key=lambda row: row.feature_no)))
    has_codes = any(feature.n_table_codes for feature in features)
    return FeatureList(
        features, read_table(spark, folder, CODES_TABLE) if has_codes else None
    )


def _row_to_feature(row: Row) -> Feature:
    return Feature(
        name=row.feature,
        primitive=row.primitive,
        inputs=tuple(row.inputs),
        center=row.center,
        spread=row.spread,
        vocabulary=tuple(row.vocabulary),
        n_table_codes=getattr(row, "n_table_codes", 0),
    )

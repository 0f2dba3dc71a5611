"""Feature engineering queries over business profiles, measure pairs, timestamps and the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators.cleaning import clean_values, drop_duplicate_deliveries
from tabscore.operators.encoding import one_hot_array
from tabscore.operators.joins import merge_feature_tables
from tabscore.operators.profiles import segment_shares
from tabscore.operators.rollups import approximate_num_unique
from tabscore.operators.synthesis import date_features, raw_numbers, synthesize
from tabscore.plans import features, ledger
from tabscore.queries.given import read_surveys, read_raw_ledger_entries
from tabscore.sources.feature_store import features_to_dataframe
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_scratch_path
from tabscore.spec import MEASURES, SURVEYS

# Reference date for computing profile features.
AS_OF = date(2025, 3, 27)


def domain_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute owner age, years in business, hours, turnover, segment shares and label per business."""
    profiles = read_table(spark, tables, "businesses")
    enriched = features.build_domain_features(
        spark, profiles, new_scratch_path(spark, "profiles"), AS_OF
    )
    return enriched.drop(*(name for name in profiles.columns if name != "business_id"))


def one_hot_segments(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode each business's customer segment as an array, and also save it as columns."""
    profiles = read_table(spark, tables, "businesses")
    segments = profiles.selectExpr("business_id", "customer_segments AS segment")
    names = features.write_segment_indicators(
        segments, "segment", new_scratch_path(spark, "segments")
    )
    return one_hot_array(segments, "segment", names).select(
        "business_id", "segment", "indicators"
    )


def segment_ratios(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of businesses in each customer segment."""
    return segment_shares(read_table(spark, tables, "businesses"), "customer_segments")


def date_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the year, month, day and hour from both timestamps of each ledger entry."""
    entries = read_raw_ledger_entries(spark, tables).select(
        "entry_id", "occurred_at", "received_at"
    )
    timestamps = drop_duplicate_deliveries(entries, ["entry_id"])
    date_part_features = date_features(timestamps)
    return date_part_features.apply(timestamps).select(
        "entry_id", *date_part_features.names
    )


def _build_pairwise_arrays(
    surveys: DataFrame, primitive_by_column: dict[str, str], element_type: str
) -> DataFrame:
    """Apply each primitive to every pair of raw measures, giving one array column per primitive."""
    pairs = synthesize(raw_numbers(MEASURES), None, list(primitive_by_column.values()))
    return pairs.apply(surveys.select("survey_id", *MEASURES)).select(
        "survey_id",
        *(
            pairs.made_by(primitive).as_array(element_type).alias(name)
            for name, primitive in primitive_by_column.items()
        ),
    )


def pair_arithmetic(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sum, difference and product of every pair of measures."""
    primitive_by_column = {
        "sums": "add",
        "differences": "subtract",
        "products": "multiply",
    }
    return _build_pairwise_arrays(
        read_surveys(spark, tables), primitive_by_column, "double"
    )


def pair_comparisons(spark: SparkSession, tables: str) -> DataFrame:
    """Compute greater-than and less-than flags for every ordered pair of measures."""
    primitive_by_column = {"is_greater": "greater_than", "is_less": "less_than"}
    return _build_pairwise_arrays(
        read_surveys(spark, tables), primitive_by_column, "boolean"
    )


def synthesize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build each survey's 50 training features from the saved and reloaded feature list."""
    surveys = read_surveys(spark, tables)
    fitted = features.fit_generated_features(surveys, SURVEYS)
    saved = features.publish_features(
        spark, fitted, new_scratch_path(spark, "features")
    )
    return saved.apply(surveys).select("survey_id", saved.as_array().alias("features"))


def feature_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """List the 50 training features in order, with their definitions and fitted state."""
    fitted = features.fit_generated_features(read_surveys(spark, tables), SURVEYS)
    return features_to_dataframe(spark, fitted).selectExpr(
        "* EXCEPT (vocabulary, n_table_codes)",
        "size(vocabulary) + n_table_codes AS n_codes",
    )


def auto_features_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the 50 generated features by relevance to the label and flag the top 20."""
    surveys = read_table(spark, tables, "surveys")
    return features.generate_features(
        spark, surveys, new_scratch_path(spark, "selection")
    )


def select_k_best(spark: SparkSession, tables: str) -> DataFrame:
    """Return the surveys with the 20 highest-ranked generated features and the label."""
    output = new_scratch_path(spark, "selection")
    features.generate_features(spark, read_table(spark, tables, "surveys"), output)
    return read_table(spark, output, "selected_features")


def ledger_rollups(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the nine ledger aggregates for every business."""
    businesses = read_table(spark, tables, "businesses").select("business_id")
    return ledger.with_ledger_rollups(
        businesses, read_raw_ledger_entries(spark, tables)
    )


def stacked_rollups(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up the per-business ledger aggregates by district."""
    businesses = read_table(spark, tables, "businesses")
    return ledger.compute_district_rollups(
        businesses, read_raw_ledger_entries(spark, tables)
    )


def distinct_payers_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the approximate distinct payer count for each business in the ledger."""
    entries = read_table(spark, tables, "ledger_entries").where(
        "business_id IS NOT NULL"
    )
    return approximate_num_unique(entries, "business_id", "payer_ref", "approx_payers")


def combine_features(spark: SparkSession, tables: str) -> DataFrame:
    """Combine survey measures and profile metrics with a full outer join on ``business_id``."""
    profile_columns = ("days_open", "monthly_sales", "inventory_value")
    surveys = read_table(spark, tables, "surveys").select(
        "survey_id", "business_id", *MEASURES
    )
    businesses = read_table(spark, tables, "businesses")
    profiles = businesses.select("business_id", "daily_sales", *profile_columns)
    merged = merge_feature_tables(
        clean_values(surveys), profiles, "business_id", ("survey", "business")
    )
    return merged.select(*surveys.columns, *profile_columns, "origin")

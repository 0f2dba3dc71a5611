"""Features aggregated from the ledger of business revenue, per business and per district."""

import math
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabscore.functions.missing import text_or_null
from tabscore.functions.sql_text import quoted
from tabscore.operators.cleaning import clean_values, drop_duplicate_deliveries
from tabscore.operators.profiles import add_domain_features
from tabscore.operators.rollups import Rollup, attach_rollups, possible_rollups, roll_up
from tabscore.sources.inputs import Source, load_table
from tabscore.sources.outputs import OutputFolder
from tabscore.spec import HIGH_VALUE, TableSpec

# A task needs about 500 bytes of memory per entry that it aggregates. Spark would size partitions
# by shuffle bytes, which are only a twentieth of that.
ENTRIES_PER_TASK = 250_000

BUSINESS_ROLLUPS = (
    Rollup("n_entries", "count"),
    Rollup("amount_sum", "sum", "amount"),
    Rollup("amount_mean", "mean", "amount"),
    Rollup("amount_std", "std", "amount"),
    Rollup("amount_min", "min", "amount"),
    Rollup("amount_max", "max", "amount"),
    Rollup("credit_share", "percent_true", "on_credit"),
    Rollup("n_payers", "num_unique", "payer_ref"),
    Rollup("top_channel", "mode", "channel"),
)

DISTRICT_ROLLUPS = (
    Rollup("n_businesses", "count"),
    Rollup("mean_entries", "mean", "n_entries"),
    Rollup("mean_of_sums", "mean", "amount_sum"),
    Rollup("std_of_sums", "std", "amount_sum"),
    Rollup("max_of_sums", "max", "amount_sum"),
    Rollup("mean_of_means", "mean", "amount_mean"),
    Rollup("top_channel", "mode", "top_channel"),
)

# Features for predicting high-value businesses. Declared sales are excluded to avoid label leakage.
BUSINESS_VALUE = TableSpec(
    keys=("business_id",),
    measures=(
        "inventory_value",
        "age",
        "business_operation_years",
        "total_business_hours",
        *(rollup.name for rollup in BUSINESS_ROLLUPS if rollup.primitive != "mode"),
    ),
    categories=(),
    label=HIGH_VALUE,
)


def with_ledger_rollups(
    businesses: DataFrame,
    ledger: DataFrame,
    rollups: Sequence[Rollup] = BUSINESS_ROLLUPS,
) -> DataFrame:
    """Add ledger rollups to every business, deduplicating entries by ``entry_id`` first."""
    required_cols = dict.fromkeys(
        ["entry_id", "business_id", *(r.column for r in rollups if r.column)]
    )
    entries = ledger.where("business_id IS NOT NULL").select(
        *map(quoted, required_cols)
    )
    entries = drop_duplicate_deliveries(entries, ["entry_id"])
    if not ledger.isStreaming and (n_entries := ledger.count()) > ENTRIES_PER_TASK:
        entries = entries.repartition(
            math.ceil(n_entries / ENTRIES_PER_TASK), "entry_id"
        )
    return attach_rollups(businesses, clean_values(entries), "business_id", rollups)


def _select_business_rollups(names: Collection[str]) -> list[Rollup]:
    return [rollup for rollup in BUSINESS_ROLLUPS if rollup.name in names]


def compute_district_rollups(businesses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate the per-business rollups by district, weighting each business equally."""
    business_districts = businesses.select(
        "business_id", text_or_null("district").alias("district")
    )
    required_rollups = _select_business_rollups(
        {rollup.column for rollup in DISTRICT_ROLLUPS}
    )
    return roll_up(
        with_ledger_rollups(business_districts, ledger, required_rollups),
        "district",
        DISTRICT_ROLLUPS,
    )


def build_business_value_table(
    businesses: DataFrame, ledger: DataFrame, as_of: date
) -> DataFrame:
    """Build the ``BUSINESS_VALUE`` table from domain features and ledger rollups."""
    spec = BUSINESS_VALUE
    profiles = add_domain_features(businesses, as_of)
    features_df = with_ledger_rollups(
        profiles, ledger, _select_business_rollups(spec.measures)
    )
    return features_df.select(*spec.keys, *spec.measures, spec.label.source)


def build_rollup_features(
    spark: SparkSession,
    businesses: Source,
    ledger: Source,
    output: str,
    rollups: Sequence[Rollup] | None = None,
) -> DataFrame:
    """Write ``rollup_features`` per business, defaulting to every aggregate the ledger supports."""
    entries = load_table(spark, ledger)
    business_ids = load_table(spark, businesses).select("business_id")
    rollups = rollups or possible_rollups(entries, ["entry_id", "business_id"])
    features_df = with_ledger_rollups(business_ids, entries, rollups)
    return OutputFolder(output).parquet("rollup_features", features_df)

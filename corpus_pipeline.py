"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve their input columns. See each operator for how it
handles nulls, duplicate rows and empty tables.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabscore.llm.decontamination import drop_contaminated
from tabscore.llm.documents import stage_and_cleanup_shuffle
from tabscore.llm.near_duplicates import drop_near_duplicates
from tabscore.llm.packing import assemble_sequences, pack_documents
from tabscore.llm.quality import fit_cutoffs, evaluate_quality
from tabscore.llm.secrets import redact_secrets
from tabscore.session import session_builder
from tabscore.sources.tables import read_table, table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules calibrated on ``labels``; drop rows with null text."""
    cutoffs = fit_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return evaluate_quality(docs, cutoffs).where("kept").select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces and pack them into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_and_cleanup_shuffle(apply_stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write the ``pieces`` and padded ``sequences`` tables; fail if either already exists."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="folder for pieces.parquet and sequences.parquet"
    )
    args = parser.parse_args(argv)
    spark = session_builder("corpus pipeline").getOrCreate()
    pieces_df = run_pipeline(spark, args.tables)
    pieces_df.drop("ids").write.parquet(table_path(args.output, "pieces"))
    assemble_sequences(pieces_df).write.parquet(table_path(args.output, "sequences"))


if __name__ == "__main__":
    main()

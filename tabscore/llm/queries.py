"""Queries that run each operator with its default settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Large outputs are reported as
digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tabscore.llm.decontamination import contamination_report
from tabscore.llm.extraction import extract_main_text
from tabscore.llm.near_duplicates import find_near_duplicate_groups
from tabscore.llm.packing import pack_documents
from tabscore.llm.quality import fit_cutoffs, evaluate_quality
from tabscore.llm.secrets import BASE_RULES, scan_secrets
from tabscore.llm.signals import SIGNAL_COLUMNS
from tabscore.llm.substring_dedup import remove_repeated_passages
from tabscore.llm.suffix_dedup import remove_repeated_bytes
from tabscore.llm.token_counts import length_histogram
from tabscore.llm.warc import records_to_pages, read_warc, write_warc
from tabscore.sources.tables import read_table
from tabscore.sources.workspace import new_scratch_path

_N_REMOVED_SQL = (
    "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the token length histogram, with totals, shares and truncated totals per length."""
    return length_histogram(read_table(spark, tables_dir, "documents"))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that match 13 words of a benchmark item, with a tolerance of two words."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    chunks = pack_documents(read_table(spark, tables_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the three base kinds, and all spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(formatted, ",")

    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared scratch directory and read them back."""
    archives = write_warc(
        read_table(spark, tables_dir, "pages"), new_scratch_path(spark, "archives")
    )
    return records_to_pages(read_warc(archives)).drop("url", "html")


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    articles = extract_main_text(read_table(spark, tables_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using per-language cutoffs."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    evaluated = evaluate_quality(docs, fit_cutoffs(docs, labels))
    return evaluated.select(
        "doc.doc_id", *SIGNAL_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier, and report per-document statistics."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED_SQL,
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 13-word passages found in an earlier document, and report per-document statistics."""
    normalized_sql = (
        r"trim(regexp_replace(text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    return remove_repeated_passages(
        read_table(spark, tables_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        _N_REMOVED_SQL,
        f"sha2({normalized_sql}, 256) AS kept_sha256",
    )

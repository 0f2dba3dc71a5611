"""Shared helpers for cross-document operators: id handling, exact deduplication and filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, sha2, unhex

from tabscore.operators.joins import join_lookup
from tabscore.sources.workspace import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_and_cleanup_shuffle(df: DataFrame) -> DataFrame:
    """Stage the DataFrame and have Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    # A redundant alias would stop Spark from reusing one shuffle of the texts for two consumers.
    id_expr = (
        "doc_id" if ("doc_id", "bigint") in docs.dtypes else "bigint(doc_id) AS doc_id"
    )
    return docs.selectExpr(id_expr, "coalesce(text, '') AS text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the lexicographically greatest text."""
    docs_with_id = select_id_and_text(docs).where("doc_id IS NOT NULL")
    return docs_with_id.groupBy("doc_id").agg(F.max("text").alias("text"))


def find_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, int]:
    """Map each exact duplicate's ``doc_id`` to ``original_id``, the smallest id with the same text.

    Also returns the corpus size in bytes, computed in the same pass. Only digests are shuffled,
    and map-side partial aggregation shrinks large duplicate groups first.
    """
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = stage_and_cleanup_shuffle(
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .select("doc_id", digest, octet_length("text").alias("size"))
        .groupBy("doc_id")
        .agg(
            expr("if(min(digest) = max(digest), min(digest), NULL) AS digest"),
            F.max("size"),
        )
        .toDF("doc_id", "digest", "size")
    )
    valid_digests = digests.where("digest IS NOT NULL").drop("size")
    originals = stage_and_cleanup_shuffle(
        valid_digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    duplicates = join_lookup(valid_digests, originals, ["digest"], "inner").where(
        "doc_id > original_id"
    )
    return duplicates.drop("digest"), digests.agg(F.sum("size")).first()[0] or 0


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``excluded_docs``, using a null-safe anti join."""
    excluded_ids = excluded_docs.select(col("doc_id").alias("unwanted_id"))
    return docs.join(
        excluded_ids,
        docs["doc_id"].eqNullSafe(excluded_ids["unwanted_id"]),
        "left_anti",
    )

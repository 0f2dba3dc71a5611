"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tabscore.functions.sql_text import quoted
from tabscore.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20

# Minimum fraction of rows for a key to count as hot, which caps the hot keys at 1 / fraction.
HOT_KEY_SHARE = 0.002

# Hot keys cannot be detected up front on a stream, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 8


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if its measured size is small enough. Otherwise both sides are
    shuffled: hot keys (including null) are salted across all shuffle partitions, and their lookup
    rows are replicated once per salt.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is joined 'left' or 'inner', not {how!r}")
    if measure_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)

    n_salts = lit(STREAM_SALT_BUCKETS)
    if not df.isStreaming:
        key_hash = xxhash64(*keys)
        n_partitions = get_shuffle_partitions(df.sparkSession)
        hashes_df = df.select(key_hash.alias("key")).coalesce(n_partitions)
        hot_hashes = hashes_df.freqItems(["key"], HOT_KEY_SHARE).first()[0]
        n_salts = when(key_hash.isin(hot_hashes), n_partitions).otherwise(1)
    # The salt must not depend on row order, or a retried task would partition rows differently.
    hashable_cols = [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    salted_df = df.withColumn("_salt", pmod(row_hash, n_salts).cast("int"))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size by scanning ``df``: 8 bytes per field plus variable-length data."""
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json({quoted(name)})), 0)"
            )
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def merge_feature_tables(
    left: DataFrame,
    right: DataFrame,
    key: str,
    side_names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Full outer join two feature tables; ``right`` must have one row per join key.

    Non-key columns present on both sides are taken from ``left`` only. ``origin`` is ``both`` for
    matched rows, otherwise the name of the source side. A native full outer join cannot be salted
    or broadcast, so this unions a left lookup join with the unmatched right rows.
    """
    right = right.drop(*(name for name in left.columns if name != key))
    joined_df = join_lookup(left, right.withColumn("origin", lit("both")), [key])
    unmatched_df = right.join(left.select(key).distinct(), key, "left_anti")
    return joined_df.fillna({"origin": side_names[0]}).unionByName(
        unmatched_df.withColumn("origin", lit(side_names[1])), allowMissingColumns=True
    )

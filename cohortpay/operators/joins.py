"""Join a large, possibly skewed table with a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

BROADCAST_BYTES = 64 * 1024 * 1024
FIELD_BYTES = 16
SALT = "_salt"
# Bloom filter size in 64-bit words; gives a false positive rate of about 5% at ten million keys.
FILTER_WORDS = 2**20
FILTER_BITS = 4


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative (high) estimate of each row's in-memory size in bytes."""
    field_sizes = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return sum(field_sizes, F.lit(FIELD_BYTES * len(df.columns)).cast("long"))


def estimate_total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def can_broadcast(size: int) -> bool:
    return size <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` without sending all rows of a skewed join key to one task.

    Unless ``lookup_bytes`` is given, the lookup is scanned to estimate its size, so it should be
    materialized or cheap to compute. A small lookup is broadcast. Otherwise the join key is salted
    with a hash of the ``spread_by`` columns, which should distinguish rows sharing a key, and each
    lookup row is replicated only for the salt values that occur with its key.
    """
    size = estimate_total_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    if can_broadcast(size):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(SALT, F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    salted_keys_df = salted_df.select(*keys, SALT).distinct()
    replicated_df = salted_keys_df.join(lookup_df.hint("merge"), list(keys))
    return salted_df.join(replicated_df.hint("merge"), [*keys, SALT], how).drop(SALT)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop rows whose key is not in ``wanted`` before they are shuffled.

    This is only an optimization: when ``wanted`` is too large to broadcast, a Bloom filter is used
    and the result may include false positives.
    """
    if can_broadcast(estimate_total_bytes(wanted)):
        return df.join(F.broadcast(wanted), wanted.columns, "left_semi")
    return _split_by_bloom_filter(df, wanted)[0]


def anti_join_keys(
    df: DataFrame, excluded_keys_df: DataFrame, *, spread_by: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose key is not in ``excluded_keys_df``, shuffling only possible matches."""
    size = estimate_total_bytes(excluded_keys_df)

    def anti_join(left_df: DataFrame) -> DataFrame:
        keys = excluded_keys_df.columns
        return join_lookup(
            left_df,
            excluded_keys_df,
            keys,
            spread_by=spread_by,
            how="left_anti",
            lookup_bytes=size,
        )

    if can_broadcast(size):
        return anti_join(df)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, excluded_keys_df)
    return anti_join(candidates_df).unionByName(unmatched_df)


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``keys``, using a bounded-size Bloom filter."""
    # Cast both sides to a common type, since the hash of a value depends on its type.
    common_schema = df.select(*keys.columns).union(keys).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(FILTER_WORDS)).alias("_word")
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(FILTER_BITS)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).alias("_mask")
    bloom_filter_df = (
        keys.select(word_index, mask)
        .groupBy("_word")
        .agg(F.bit_or("_mask").alias("_set"))
    )
    joined_df = df.select("*", word_index, mask).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    might_match = F.col("_set").bitwiseAND(F.col("_mask")).eqNullSafe(F.col("_mask"))
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)

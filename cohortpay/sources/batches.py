"""Split a stored table into batches so it can be replayed as an incremental load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
DEFAULT_BATCH_COUNT = 3


def assign_batches(
    df: DataFrame, key: str, num_batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Add a zero-based ``batch`` column by hashing ``key``, so rows with the same key share a batch."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, got {num_batches}")
    return df.withColumn(BATCH_COLUMN, F.pmod(F.xxhash64(key), F.lit(num_batches)))


def write_batches(df: DataFrame, key: str, folder: str) -> None:
    """Write each non-empty batch to a subfolder. ``df`` is scanned once per batch and should be materialized.

    A single partitioned write would sort every input split by batch, in memory.
    """
    batched_df = assign_batches(df, key)
    for (batch_id,) in sorted(batched_df.select(BATCH_COLUMN).distinct().collect()):
        batched_df.filter(F.col(BATCH_COLUMN) == batch_id).drop(
            BATCH_COLUMN
        ).write.parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")

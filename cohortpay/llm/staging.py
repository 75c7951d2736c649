"""Staging tables for the corpus jobs, materialised to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.operators.joins import join_lookup, estimate_row_bytes
from cohortpay.sources.scratch import (
    materialize,
    materialize_with_totals,
    create_scratch_folder,
    scratch_scope,
)

LEAN_SETTINGS = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size: executors and Python workers retain buffers as large as their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Apply ``LEAN_SETTINGS`` to writes inside the block, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name) for name in LEAN_SETTINGS}
    try:
        for name, value in LEAN_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def stage(df: DataFrame, name: str) -> DataFrame:
    with lean_execution(df.sparkSession):
        return materialize(df, name)


def stage_with_totals(
    df: DataFrame, name: str, *sum_cols: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    with lean_execution(df.sparkSession):
        return materialize_with_totals(df, name, *sum_cols)


def stage_result(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute`` and clean up the intermediate tables it staged."""
    path = f"{create_scratch_folder(spark, name)}/rows"
    with scratch_scope():
        df = compute()
        with lean_execution(spark):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class LookupTable:
    """A materialised table of known size. Uses a broadcast join if small and a salted join otherwise."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame, name: str) -> LookupTable:
        return cls(*stage_with_totals(df, name, F.lit(1), estimate_row_bytes(df)))

    def join_to(
        self, df: DataFrame, keys: Sequence[str], salt_col: str, how: str = "inner"
    ) -> DataFrame:
        return join_lookup(
            df, self.rows, keys, spread_by=[salt_col], how=how, lookup_bytes=self.size
        )


def shard_count(spark: SparkSession, num_items: int, items_per_shard: int) -> int:
    """Return the shards needed at ``items_per_shard`` each, but at least enough to use every core."""
    return max(-(-num_items // items_per_shard), spark.sparkContext.defaultParallelism)

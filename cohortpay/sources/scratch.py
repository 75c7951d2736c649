"""Materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortpay.sources import files

_scoped_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("made_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortpay-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = files.TemporaryFolder(
        spark, get_checkpoint_root(spark), f"cohortpay-{label}"
    )
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. DataFrames that read them must not outlive it."""
    folders: list[files.TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the result survives executor loss, and later scans benefit from column
    pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_totals(
    df: DataFrame, label: str, *sum_cols: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the materialized ``df`` followed by the sum of each of ``sum_cols``, observed during the write."""
    observation = Observation()
    sum_exprs = [
        F.sum(column.cast("long")).alias(str(i)) for i, column in enumerate(sum_cols)
    ]
    materialized_df = materialize(df.observe(observation, *sum_exprs), label)
    totals = observation.get
    return materialized_df, *(totals[str(i)] or 0 for i in range(len(sum_cols)))

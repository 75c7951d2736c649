"""Row numbering and top-N selection within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpay.operators.joins import can_broadcast, join_lookup, estimate_row_bytes
from cohortpay.sources.scratch import materialize, materialize_with_totals

# Up to this threshold, Spark applies the window group limit to each input partition before the shuffle.
WINDOW_LIMIT = 1000


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group. The ``group_by`` columns must not contain nulls.

    A range-partitioned sort distributes a large group across partitions, each numbered as a sorted run.
    """
    sorted_df = df.orderBy(*group_by, *order).withColumn(
        "_partition", F.spark_partition_id()
    )
    return with_row_number_from_runs(sorted_df, group_by, "_partition", name)


def with_row_number_from_runs(
    df: DataFrame, group_by: Sequence[str], run_column: str, name: str
) -> DataFrame:
    """Add row numbers to data already arranged in sorted runs, each contiguous within one partition.

    ``run_column`` orders the runs of a group and is dropped. A row's number is its position in its
    run plus the group's row count in earlier runs, so the window processes only one row per run.
    """
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    indexed_df, size = materialize_with_totals(
        indexed_df,
        "keyed",
        estimate_row_bytes(indexed_df.select(*group_by, run_column, "_place")),
    )
    runs_df = indexed_df.groupBy(*group_by, run_column).agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy(run_column)
    )
    offsets_df = runs_df.select(
        *group_by, run_column, (cumulative_count - F.col("_last")).alias("_shift")
    )
    # Runs never outnumber rows, so estimate the size of the offsets only if that bound is too large to broadcast.
    if not can_broadcast(size):
        offsets_df, size = materialize_with_totals(
            offsets_df, "shifts", estimate_row_bytes(offsets_df)
        )
    joined_df = join_lookup(
        indexed_df,
        offsets_df,
        [*group_by, run_column],
        spread_by=["_place"],
        lookup_bytes=size,
    )
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(name)
    ).drop(run_column)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in the int column ``name``."""
    if limit < 0:
        raise ValueError(
            f"the number of rows to keep must not be negative, got {limit}"
        )
    if limit <= WINDOW_LIMIT:
        numbered_df = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
        )
    else:
        numbered_df = with_row_number(df, group_by, order, name)
    return numbered_df.filter(F.col(name) <= limit).withColumn(
        name, F.col(name).cast("int")
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Nulls in ``group_by`` are grouped like any other value."""
    return top_n_per_group(df, group_by, order, 1, "_position").drop("_position")


def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Add a unique bigint key, materialized so that it is stable across task retries and recomputation."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "keyed")

"""Load and query the prediction log and the metric table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.conditions import any_of
from cohortpay.functions.numbers import parse_number
from cohortpay.operators.ordering import top_n_per_group
from cohortpay.session import run_concurrently
from cohortpay.sources.scratch import materialize
from cohortpay.sources.store import Store, Table

DEFAULT_MODEL_VERSION = "1.0"
HISTORY_LENGTH = 100
ID_RANGE_COUNT = 16


def append_new_rows(
    table: Table, df: DataFrame, id_column: str, **metadata: Any
) -> DataFrame:
    """Append and return the rows whose id is not yet in the table, making the load idempotent.

    ``df`` must have unique ids and should be materialized. Only row groups that overlap its id
    ranges are scanned, so redelivering an old batch does not read everything appended since.
    """
    if table.exists():
        df = df.join(
            table.read().filter(build_id_range_filter(df, id_column)),
            id_column,
            "left_anti",
        )
    return table.append(
        df.sortWithinPartitions(id_column), order_by=[id_column], **metadata
    )


def build_id_range_filter(df: DataFrame, id_column: str) -> Column:
    """Build a predicate covering all ids in ``df`` with a few ranges, enabling Parquet row group pruning."""
    ids = F.col(id_column)
    min_id, max_id = df.agg(F.min(ids), F.max(ids)).first()
    shift = (
        ((max_id - min_id) // ID_RANGE_COUNT).bit_length() if min_id is not None else 0
    )
    ranges = df.groupBy(F.shiftright(ids, shift)).agg(F.min(ids), F.max(ids)).collect()
    return any_of(ids.between(low, high) for _, low, high in ranges)


def log_predictions(store: Store, scored_df: DataFrame) -> None:
    """Append usable, scored requests to ``predictions`` and the rest to ``rejected_requests``."""
    predictions_df = scored_df.filter("usable").select(
        F.col("request_id").alias("id"),
        F.col("received_at").alias("logged_at"),
        F.to_json("features").alias("input_features"),
        "prediction",
        "confidence",
        "model_version",
        "user_id",
    )
    rejected_df = scored_df.filter(~F.col("usable")).select(
        "request_id", "received_at", "user_id", "body"
    )
    run_concurrently(
        store.spark,
        lambda: append_new_rows(store.table("predictions"), predictions_df, "id"),
        lambda: append_new_rows(
            store.table("rejected_requests"), rejected_df, "request_id"
        ),
    )


def validate_metric_posts(posts_df: DataFrame) -> DataFrame:
    """Deduplicate metric posts and add ``number``, which is null unless the post has a name and a numeric value."""
    parsed_value = F.when(
        F.col("metric_name").isNotNull(), parse_number(F.col("metric_value"))
    )
    return materialize(posts_df.distinct().withColumn("number", parsed_value), "posts")


def to_metric_readings(validated_df: DataFrame) -> DataFrame:
    """Convert the valid posts to the metric table's schema."""
    return validated_df.filter(F.col("number").isNotNull()).select(
        F.col("post_id").alias("id"),
        F.col("received_at").alias("logged_at"),
        "metric_name",
        F.col("number").alias("metric_value"),
        F.coalesce("model_version", F.lit(DEFAULT_MODEL_VERSION)).alias(
            "model_version"
        ),
    )


def store_metric_posts(store: Store, validated_df: DataFrame) -> DataFrame:
    """Append valid posts to ``model_metrics`` and the rest to ``rejected_posts``; return the new readings."""
    invalid_df = validated_df.filter(F.isnull("number")).drop("number")
    appended_df, _ = run_concurrently(
        store.spark,
        lambda: append_new_rows(
            store.table("model_metrics"), to_metric_readings(validated_df), "id"
        ),
        lambda: append_new_rows(store.table("rejected_posts"), invalid_df, "post_id"),
    )
    return appended_df


def get_latest_readings(
    readings_df: DataFrame, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each metric's latest readings with their ``position``; null timestamps last, ties by highest id."""
    order = [F.desc_nulls_last("logged_at"), F.desc("id")]
    return top_n_per_group(readings_df, ["metric_name"], order, limit, "position")

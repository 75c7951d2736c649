"""Streaming jobs for scoring requests, logged predictions and metric posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.functions.labels import class_name
from cohortpay.models.registry import ModelRegistry
from cohortpay.operators import records
from cohortpay.plans.scoring import (
    DEFAULT_MODEL,
    score_requests,
    load_registered_classifier,
)
from cohortpay.sources.store import Store
from cohortpay.streaming.feeds import StreamJob


def stream_prediction_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
    model_version: str = records.DEFAULT_MODEL_VERSION,
) -> DataFrame:
    """Score incoming requests and log them to ``predictions``; invalid ones go to ``rejected_requests``.

    Request ids are deduplicated against the log itself, so redeliveries are detected however late they arrive.
    Without ``model_dir`` the first run trains the model and later runs reuse it.
    """
    store = Store.at(spark, output_dir)
    if model_dir is None and ModelRegistry(store).find(model_name):
        model_dir = store.path
    classifier, _ = load_registered_classifier(store, data_dir, model_name, model_dir)

    def score_batch(requests_df: DataFrame, _: int | None) -> None:
        records.log_predictions(
            store, score_requests(requests_df.distinct(), classifier, model_version)
        )

    StreamJob(store, "prediction_scoring", score_batch).feed(
        "predict_requests", data_dir, inbox
    )
    return store.table("predictions").read()


def hourly_calls(predictions: DataFrame) -> DataFrame:
    """Aggregate prediction count and mean confidence by hour and class name, excluding null timestamps."""
    grouped = predictions.groupBy(
        F.window("logged_at", "1 hour")["start"].alias("hour_start"),
        class_name(F.col("prediction")).alias("class_name"),
    )
    return grouped.agg(
        F.count("*").alias("calls"), F.avg("confidence").alias("mean_confidence")
    )


def stream_prediction_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert call count and mean confidence by hour and class into ``hourly_calls``; late rows update their hour."""
    store = Store.at(spark, output_dir)
    table = store.table("hourly_calls")

    def upsert_batch(updates_df: DataFrame, batch_id: int | None) -> None:
        table.upsert(updates_df, ["hour_start", "class_name"], batch_id)

    StreamJob(store, "prediction_hourly", upsert_batch, hourly_calls, "update").feed(
        "predictions", data_dir, inbox
    )
    return table.read()


def stream_metric_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    limit: int = records.HISTORY_LENGTH,
) -> DataFrame:
    """Append incoming posts to ``model_metrics`` and keep each metric's latest readings in ``metric_history``.

    A reading evicted from the history can never re-enter it, so each batch is merged with the history
    rather than the full metric table. Invalid posts go to ``rejected_posts``.
    """
    store = Store.at(spark, output_dir)
    history_table = store.table("metric_history")

    def update_history(posts_df: DataFrame, batch_id: int | None) -> None:
        validated_df = records.validate_metric_posts(posts_df)
        records.store_metric_posts(store, validated_df)
        candidates_df = records.to_metric_readings(validated_df)
        if history_table.exists():
            affected_metrics_df = candidates_df.select("metric_name").distinct()
            existing_df = (
                history_table.read()
                .drop("position")
                .join(affected_metrics_df, "metric_name", "left_semi")
            )
            candidates_df = existing_df.unionByName(candidates_df).distinct()
        history_table.upsert(
            records.get_latest_readings(candidates_df, limit), ["metric_name"], batch_id
        )

    StreamJob(store, "metric_history", update_history).feed(
        "metric_posts", data_dir, inbox
    )
    post_cols = [F.col("id").alias("post_id"), F.col("logged_at").alias("received_at")]
    return history_table.read().select(
        "metric_name", "position", *post_cols, "metric_value", "model_version"
    )

"""Prepare samples from features and labels, which are stored separately and joined by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.columns import FEATURE_COLUMNS
from cohortpay.functions.conditions import all_of
from cohortpay.functions.numbers import is_finite
from cohortpay.operators.imputation import replace_nan_with_null


def join_features_and_labels(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Full outer join on ``sample_id``, adding a ``status`` of ``paired``, ``no_label`` or ``no_features``."""
    flagged_features_df = replace_nan_with_null(features_df).withColumn(
        "_measured", F.lit(True)
    )
    joined_df = flagged_features_df.join(
        labels_df.withColumn("_labelled", F.lit(True)), "sample_id", "full"
    )
    unmatched_status = F.when(F.isnull("_labelled"), "no_label").when(
        F.isnull("_measured"), "no_features"
    )
    status = unmatched_status.otherwise("paired").alias("status")
    return joined_df.select(
        "sample_id", status, "dataset_type", *FEATURE_COLUMNS, "species"
    )


def is_complete() -> Column:
    """Check that a sample has four finite features and a species, as a classifier requires."""
    return all_of(map(is_finite, FEATURE_COLUMNS)) & F.col("species").isNotNull()


def filter_by_dataset_type(samples_df: DataFrame, *dataset_types: str) -> DataFrame:
    """Return the rows in the given splits: ``train``, ``val`` or ``test``."""
    return samples_df.filter(F.col("dataset_type").isin(*dataset_types))


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position: the id first, then the four features, and the label last."""
    if len(df.columns) < len(FEATURE_COLUMNS) + 2:
        raise ValueError(
            f"expected an id, {len(FEATURE_COLUMNS)} measurements and a label, got {df.columns}"
        )
    features = [
        df[index].cast("double").alias(name)
        for index, name in enumerate(FEATURE_COLUMNS, 1)
    ]
    return replace_nan_with_null(
        df.select(df[0].alias("specimen_id"), *features, df[-1].alias("label"))
    )

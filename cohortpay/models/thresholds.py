"""Candidate split thresholds for decision trees, computed from the full training set."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortpay.operators.ordering import with_row_number, top_n_per_group
from cohortpay.sources.scratch import materialize, materialize_with_totals

# Avoid the exact midpoint of two category codes: it may equal a third, whose branch would depend on rounding.
NEAR_MIDDLE = math.sqrt(0.24)
# Reserve 1 / GAP_SHARE of a high-cardinality feature's thresholds for its widest gaps.
GAP_SHARE = 8


def find_thresholds(df: DataFrame, width: int, max_bins: int) -> list[np.ndarray]:
    """Return sorted thresholds that divide each feature of ``point`` into at most ``max_bins`` bins.

    A feature with at most ``max_bins`` distinct values gets a threshold between each adjacent pair. Other
    features are split at quantiles of their distinct values and at the widest gaps, so that a small group of
    outliers can still be isolated. No sampling is used, so the result does not depend on the partitioning.
    """
    values_df = (
        df.select(F.posexplode("point").alias("feature", "value")).dropna().distinct()
    )
    feature_filters = (F.col("feature") == feature for feature in range(width))
    values_df, *distinct_counts = materialize_with_totals(
        values_df, "values", *feature_filters
    )
    high_cardinality_features = [
        feature for feature, count in enumerate(distinct_counts) if count > max_bins
    ]
    is_high_cardinality = F.col("feature").isin(high_cardinality_features)
    next_value = F.lead("value").over(Window.partitionBy("feature").orderBy("value"))
    gaps_df = (
        values_df.filter(~is_high_cardinality).withColumn("above", next_value).dropna()
    )
    if high_cardinality_features:
        gaps_df = gaps_df.unionByName(
            _select_split_gaps(
                values_df.filter(is_high_cardinality), distinct_counts, max_bins
            )
        )
    feature, lower, upper = (
        column.to_numpy() for column in gaps_df.toArrow().sort_by("value").columns
    )
    return [between(lower, upper)[feature == i] for i in range(width)]


def between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return near-midpoint thresholds that satisfy ``lower <= threshold < upper`` element-wise."""
    return np.clip(
        lower * (1 - NEAR_MIDDLE) + upper * NEAR_MIDDLE,
        lower,
        np.nextafter(upper, lower),
    )


def _select_split_gaps(
    values_df: DataFrame, distinct_counts: list[int], max_bins: int
) -> DataFrame:
    """Select the gaps to split at, returning each gap's lower (``value``) and upper (``above``) bound."""
    ranked_df = materialize(
        with_row_number(values_df, ["feature"], ["value"], "place"), "ranked-values"
    )
    next_df = ranked_df.select(
        "feature", (F.col("place") - 1).alias("place"), F.col("value").alias("above")
    )
    gaps_df = ranked_df.join(next_df, ["feature", "place"])
    widest_count = max_bins // GAP_SHARE
    quantile_count = max_bins - widest_count
    quantile_df = gaps_df.filter(
        F.col("place")
        * quantile_count
        % F.get(F.lit(distinct_counts), F.col("feature"))
        < quantile_count
    )
    # Round so that gaps differing only by the scaler's floating-point error tie.
    log_gap = F.round(F.log2(F.col("above") - F.col("value")), 3)
    widest_df = top_n_per_group(
        gaps_df, ["feature"], [log_gap.desc(), F.xxhash64("place")], widest_count
    )
    return (
        quantile_df.union(widest_df.select(*gaps_df.columns)).drop("place").distinct()
    )

"""Convert per-class scores into probabilities and a predicted class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.barrier import evaluate_once


def linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(intercept))


def with_softmax(df: DataFrame, logits: Sequence[Column]) -> DataFrame:
    """Add a ``scores`` column with the numerically stable softmax of ``logits``."""
    steps = (
        ("scores", F.array(*logits)),
        ("_top", F.array_max("scores")),
        ("scores", F.transform("scores", lambda logit: F.exp(logit - F.col("_top")))),
        ("_total", F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)),
        ("scores", F.transform("scores", lambda x: x / F.col("_total"))),
    )
    # Evaluate each step once; otherwise a downstream filter would recompute every logit for every class.
    for name, expr in steps:
        df = df.withColumn(name, evaluate_once(expr))
    return df.drop("_top", "_total")


def argmax_class(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")

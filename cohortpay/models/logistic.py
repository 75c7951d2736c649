"""Multinomial logistic regression, fitted with MLlib and scored directly from the coefficients."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.scores import linear_predictor, with_softmax

MAX_ITERATIONS = 500
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """Per-class intercepts and weights. The intercepts sum to 0."""

    intercepts: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, width: int, class_sizes: Sequence[int]
    ) -> LogisticModel:
        """Minimise ``objective`` over rows with a ``point`` of ``width`` features and a zero-based ``label``."""
        if len(class_sizes) == 1:
            return cls([0.0], [[0.0] * width])
        # MLlib averages the loss instead of summing it, so divide the penalty by the row count.
        model = LogisticRegression(
            family="multinomial",
            regParam=1 / sum(class_sizes),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(df.select(array_to_vector(F.col("point")).alias("features"), "label"))
        intercepts = model.interceptVector.toArray()
        return cls(
            (intercepts - intercepts.mean()).tolist(),
            model.coefficientMatrix.toArray().tolist(),
        )

    def score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``scores``, the probability of each class."""
        return with_softmax(df, self._logits([F.col(name) for name in features]))

    def objective(self, df: DataFrame) -> float:
        """Return the total cross-entropy loss on ``df`` plus the L2 penalty (half the sum of squared weights)."""
        features = [F.col("point")[axis] for axis in range(len(self.weights[0]))]
        logits_df = df.select("label", F.array(*self._logits(features)).alias("logits"))
        logits = F.col("logits")
        max_logit = F.array_max("logits")
        sum_exp = sum(
            (F.exp(logits[index] - max_logit) for index in range(len(self.weights))),
            F.lit(0.0),
        )
        loss = logits_df.agg(
            F.sum(F.log(sum_exp) + max_logit - F.get(logits, F.col("label")))
        ).first()[0]
        return (
            loss
            + sum(
                weight * weight
                for class_weights in self.weights
                for weight in class_weights
            )
            / 2
        )

    def _logits(self, features: Sequence[Column]) -> list[Column]:
        return [
            linear_predictor(*coefs, features)
            for coefs in zip(self.intercepts, self.weights, strict=True)
        ]

"""Gaussian naive Bayes, fitted with a single aggregation and scored with column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.scores import linear_predictor, with_softmax

# Added to every variance to avoid division by zero when a feature is constant within a class.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class GaussianNaiveBayes:
    priors: list[float]
    means: list[list[float]]
    variances: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, width: int) -> GaussianNaiveBayes:
        """Fit on rows with a ``point`` array of ``width`` features and a 0-based class ``label``."""
        feature_cols = [F.col("point")[i] for i in range(width)]
        class_stats = df.groupBy("label").agg(
            F.count("*"),
            F.array(*map(F.avg, feature_cols)),
            F.array(*(F.var_pop(col) + VARIANCE_SMOOTHING for col in feature_cols)),
        )
        _, counts, means, variances = zip(*sorted(class_stats.collect()), strict=True)
        return cls(
            [count / sum(counts) for count in counts], list(means), list(variances)
        )

    def score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``scores``, the posterior probability of each class."""
        # Skip features with the same mean and variance in all classes: they cancel out, and a huge term could lose precision.
        informative_idx = [
            i
            for i in range(len(features))
            if any(
                len({row[i] for row in stats}) > 1
                for stats in (self.means, self.variances)
            )
        ]
        logits = []
        for prior, means, variances in zip(
            self.priors, self.means, self.variances, strict=True
        ):
            deviations = [F.col(features[i]) - means[i] for i in informative_idx]
            intercept = (
                math.log(prior)
                - sum(math.log(variances[i]) for i in informative_idx) / 2
            )
            weights = [-0.5 / variances[i] for i in informative_idx]
            logits.append(
                linear_predictor(
                    intercept,
                    weights,
                    [deviation * deviation for deviation in deviations],
                )
            )
        return with_softmax(df, logits)

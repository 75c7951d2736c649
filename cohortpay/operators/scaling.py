"""Standardise features using the training set's mean and population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation and cannot preserve nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.numbers import finite_or_null


class FeatureScale(NamedTuple):
    """Scaling parameters for one feature. With no training values, ``mean`` is None and the output is null."""

    position: int
    name: str
    mean: float | None
    scale: float

    def apply(self, value: Column) -> Column:
        return (finite_or_null(value.cast("double")) - F.lit(self.mean)) / F.lit(
            self.scale
        )


@dataclass(frozen=True)
class Scaler:
    features: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, train: DataFrame, names: Sequence[str]) -> Scaler:
        """Fit the scaler to each feature's finite values in one pass. A constant feature gets scale 1."""
        if not names:
            raise ValueError("there is no numeric feature to scale")
        finite_df = train.select(
            *(finite_or_null(F.col(name).cast("double")).alias(name) for name in names)
        )
        agg_funcs = (F.avg, F.stddev_pop, F.min, F.max)
        stats = finite_df.agg(
            *(F.array(*(agg_func(name) for agg_func in agg_funcs)) for name in names)
        ).first()
        features = []
        for position, (mean, stddev, min_value, max_value) in enumerate(stats):
            # Rounding error from merging partial aggregates can give a constant feature a stddev just above 0.
            centre, scale = (
                (min_value, 1.0)
                if min_value == max_value or not stddev
                else (mean, stddev)
            )
            features.append(FeatureScale(position, names[position], centre, scale))
        return cls(tuple(features))

    @classmethod
    def from_json(cls, entries: list[dict]) -> Scaler:
        return cls(tuple(FeatureScale(**entry) for entry in entries))

    def to_json(self) -> list[dict]:
        return [feature._asdict() for feature in self.features]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with standardised values; missing and infinite values become null."""
        scaled_columns = {
            feature.name: feature.apply(F.col(feature.name))
            for feature in self.features
        }
        return df.withColumns(scaled_columns)

"""A common interface for the six classifiers, each paired with its fitted scaler and class names."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.columns import FEATURE_COLUMNS
from cohortpay.functions.conditions import all_not_null
from cohortpay.functions.scores import argmax_class
from cohortpay.models.bayes import GaussianNaiveBayes
from cohortpay.models.forest import Forest
from cohortpay.models.logistic import LogisticModel
from cohortpay.models.neighbours import KnnModel
from cohortpay.models.svm import PairwiseSvm
from cohortpay.models.trees import DEFAULT_BINS, MAX_DEPTH, TreeSettings
from cohortpay.operators.scaling import Scaler
from cohortpay.session import run_concurrently

Model = LogisticModel | Forest | KnnModel | PairwiseSvm | GaussianNaiveBayes

NUM_FEATURES = len(FEATURE_COLUMNS)
# A label column with higher cardinality is assumed to be a mistake (e.g. an ID) and is not fully collected.
MAX_CLASSES = 10_000
UNPRUNED_TREE_PARAMS = {
    "criterion": "entropy",
    "max_depth": MAX_DEPTH,
    "max_bins": DEFAULT_BINS,
}
# Feature vectors above this magnitude are scaled down, preserving direction, so squaring cannot overflow.
MAX_FEATURE_MAGNITUDE = 1e100


def lookup_class_name(classes: list[str], class_index: Column) -> Column:
    return F.get(F.array(*map(F.lit, classes)), class_index)


@dataclass(frozen=True)
class TrainingSet:
    """Standardised training ``rows`` (``id``, ``point``, ``label``), where ``label`` indexes ``classes``."""

    rows: DataFrame
    scaler: Scaler
    classes: list[str]
    class_sizes: list[int]

    @classmethod
    def of(cls, samples_df: DataFrame) -> TrainingSet:
        """Build from labelled samples without nulls. Materialize them first, as they are read repeatedly."""
        class_sizes, scaler = run_concurrently(
            samples_df.sparkSession,
            lambda: dict(
                samples_df.groupBy("species")
                .count()
                .orderBy("species")
                .take(MAX_CLASSES + 1)
            ),
            lambda: Scaler.fit(samples_df, FEATURE_COLUMNS),
        )
        if not 0 < len(class_sizes) <= MAX_CLASSES:
            raise ValueError(
                f"a classifier needs complete training samples of 1 to {MAX_CLASSES} species"
            )
        classes = list(class_sizes)
        return cls(
            cls._located(samples_df, scaler, classes),
            scaler,
            classes,
            list(class_sizes.values()),
        )

    def locate(self, samples_df: DataFrame) -> DataFrame:
        """Scale and encode samples to the schema of ``rows``. Species unseen in training get label -1."""
        return self._located(samples_df, self.scaler, self.classes)

    @staticmethod
    def _located(
        samples_df: DataFrame, scaler: Scaler, classes: list[str]
    ) -> DataFrame:
        label = (
            F.array_position(F.array(*map(F.lit, classes)), F.col("species")) - 1
        ).cast("int")
        return scaler.apply(samples_df).select(
            F.col("sample_id").alias("id"),
            F.array(*FEATURE_COLUMNS).alias("point"),
            label.alias("label"),
        )


@dataclass(frozen=True)
class Classifier:
    name: str
    params: dict[str, Any]
    scaler: Scaler
    classes: list[str]
    model: Model

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (class index), ``predicted`` (class name) and ``confidence`` columns.

        Expects unscaled features. All three columns are null for rows with a null feature.
        """
        divisor = F.greatest(
            F.lit(1.0),
            *(F.abs(name) / MAX_FEATURE_MAGNITUDE for name in self.scaler.names),
        )
        scaled_cols = {
            f"_scaled_{feature.name}": feature.apply(
                F.col(feature.name) / F.col("_shrink")
            )
            for feature in self.scaler.features
        }
        scored_df = self.model.score(
            df.withColumn("_shrink", divisor).withColumns(scaled_cols),
            list(scaled_cols),
        )
        has_all_features = all_not_null(scaled_cols)
        prediction_cols = {
            "prediction": F.when(has_all_features, argmax_class(F.col("scores"))),
            "confidence": F.when(has_all_features, F.array_max("scores")),
        }
        predictions_df = scored_df.withColumns(prediction_cols).drop(
            "_shrink", "scores", *scaled_cols
        )
        return predictions_df.withColumn(
            "predicted", lookup_class_name(self.classes, F.col("prediction"))
        )


def _fit_logistic(train: TrainingSet) -> LogisticModel:
    return LogisticModel.fit(train.rows, NUM_FEATURES, train.class_sizes)


def _fit_forest(train: TrainingSet, **params: Any) -> Forest:
    settings = TreeSettings(**params, features_per_split=math.isqrt(NUM_FEATURES))
    return Forest.fit(train.rows, NUM_FEATURES, settings, len(train.classes))


def _fit_knn(train: TrainingSet, n_neighbors: int, p: float) -> KnnModel:
    return KnnModel.fit(train.rows, NUM_FEATURES, len(train.classes), n_neighbors, p)


def _fit_svm(train: TrainingSet) -> PairwiseSvm:
    return PairwiseSvm.fit(train.rows, NUM_FEATURES, len(train.classes))


def _fit_naive_bayes(train: TrainingSet) -> GaussianNaiveBayes:
    return GaussianNaiveBayes.fit(train.rows, NUM_FEATURES)


def _fit_tree(train: TrainingSet, **params: Any) -> Forest:
    settings = TreeSettings(**params, n_estimators=1, seed=0, bootstrap=False)
    return Forest.fit(train.rows, NUM_FEATURES, settings, len(train.classes))


@dataclass(frozen=True)
class ClassifierSpec:
    model_type: type
    fit: Callable[..., Model]
    defaults: dict[str, Any]


# Classifiers and their default hyperparameters, keyed by registry name.
CLASSIFIER_SPECS = {
    "LOG_REG": ClassifierSpec(LogisticModel, _fit_logistic, {}),
    "RAND_FOREST": ClassifierSpec(
        Forest, _fit_forest, {"n_estimators": 100, **UNPRUNED_TREE_PARAMS, "seed": 0}
    ),
    "KNN": ClassifierSpec(KnnModel, _fit_knn, {"n_neighbors": 5, "p": 2}),
    "SVM": ClassifierSpec(PairwiseSvm, _fit_svm, {}),
    "GNB": ClassifierSpec(GaussianNaiveBayes, _fit_naive_bayes, {}),
    "D_TREE": ClassifierSpec(Forest, _fit_tree, UNPRUNED_TREE_PARAMS),
}


def get_classifier_spec(name: str) -> ClassifierSpec:
    if name not in CLASSIFIER_SPECS:
        raise ValueError(
            f"unknown classifier {name!r}; choose one of {', '.join(CLASSIFIER_SPECS)}"
        )
    return CLASSIFIER_SPECS[name]


def train_classifier(name: str, train: TrainingSet, **params: Any) -> Classifier:
    """Fit the named classifier. ``params`` override its defaults, and the merged values are recorded on it."""
    spec = get_classifier_spec(name)
    merged_params = spec.defaults | params
    return Classifier(
        name,
        merged_params,
        train.scaler,
        train.classes,
        spec.fit(train, **merged_params),
    )

"""Jobs that train, compare and inspect the classifiers.

Each training job saves its model under ``output_dir`` and registers it by name. Predictions are made
with the model reloaded from the registry.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortpay.functions.scores import argmax_class
from cohortpay.models.classifiers import (
    CLASSIFIER_SPECS,
    Classifier,
    TrainingSet,
    lookup_class_name,
    train_classifier,
)
from cohortpay.models.registry import ModelRegistry
from cohortpay.models.trees import DEFAULT_BINS
from cohortpay.operators.evaluation import accuracy_measures
from cohortpay.operators.samples import filter_by_dataset_type, is_complete
from cohortpay.operators.splitting import SPLIT
from cohortpay.plans.inputs import read_samples, get_sample_paths
from cohortpay.plans.samples import specimen_split_files
from cohortpay.session import map_concurrently
from cohortpay.sources.scratch import materialize
from cohortpay.sources.store import Store
from cohortpay.sources.tables import create_small_df

PLANE = "train_rows bigint, intercept double, w0 double, w1 double, w2 double, w3 double, objective double"
# The distance to an approximate neighbour is at most 1.5 times the distance to the exact one.
NEIGHBOUR_TOLERANCE = 0.5


def _train_and_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str, **params: Any
) -> DataFrame:
    samples = read_samples(spark, data_dir, "train", "test")
    registry = ModelRegistry(Store.at(spark, output_dir))
    trained = train_classifier(
        name, TrainingSet.of(filter_by_dataset_type(samples, "train")), **params
    )
    registry.save_classifiers([trained], get_sample_paths(spark, data_dir))
    classifier, _ = registry.load_classifier(name)
    predictions = classifier.classify(filter_by_dataset_type(samples, "test"))
    return predictions.select("sample_id", "species", "predicted", "confidence")


def logistic_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train multinomial logistic regression as ``LOG_REG`` and classify the test set."""
    return _train_and_classify(spark, data_dir, output_dir, "LOG_REG")


def forest_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_estimators: int = 100,
    criterion: str = "entropy",
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Train an unpruned random forest as ``RAND_FOREST`` and classify the test set."""
    params = {
        "n_estimators": n_estimators,
        "criterion": criterion,
        "max_bins": max_bins,
    }
    return _train_and_classify(spark, data_dir, output_dir, "RAND_FOREST", **params)


def knn_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_neighbors: int = 5,
    p: float = 2,
) -> DataFrame:
    """Index the training samples as ``KNN`` and classify the test set by a vote of the nearest."""
    return _train_and_classify(
        spark, data_dir, output_dir, "KNN", n_neighbors=n_neighbors, p=p
    )


def svm_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a one-vs-one linear SVM as ``SVM`` and classify the test set by pairwise voting."""
    return _train_and_classify(spark, data_dir, output_dir, "SVM")


def gaussian_nb_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train Gaussian naive Bayes as ``GNB`` and classify the test set."""
    return _train_and_classify(spark, data_dir, output_dir, "GNB")


def tree_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    criterion: str = "entropy",
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Train one unpruned decision tree as ``D_TREE`` and classify the test set."""
    return _train_and_classify(
        spark, data_dir, output_dir, "D_TREE", criterion=criterion, max_bins=max_bins
    )


def _train_and_compare(
    store: Store, samples: DataFrame, data_paths: dict[str, str]
) -> DataFrame:
    train = TrainingSet.of(filter_by_dataset_type(samples, "train"))
    test = filter_by_dataset_type(samples, "test")

    def train_and_evaluate(name: str) -> tuple[Classifier, Row]:
        classifier = train_classifier(name, train)
        return classifier, classifier.classify(test).agg(*accuracy_measures()).first()

    results = map_concurrently(store.spark, train_and_evaluate, CLASSIFIER_SPECS)
    ModelRegistry(store).save_classifiers(
        [classifier for classifier, _ in results], data_paths
    )
    return create_small_df(
        store.spark,
        [
            (classifier.name, sum(train.class_sizes), *metrics)
            for classifier, metrics in results
        ],
        "model_name string, train_rows bigint, test_rows bigint, correct bigint, accuracy double",
    )


def train_all_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and register all six classifiers on the same samples, and compare their test accuracy."""
    samples = read_samples(spark, data_dir, "train", "test")
    return _train_and_compare(
        Store.at(spark, output_dir), samples, get_sample_paths(spark, data_dir)
    )


def specimen_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the specimens' split files, then train and compare all six classifiers on them."""
    store = Store.at(spark, output_dir)
    renames = {"specimen_id": "sample_id", SPLIT: "dataset_type", "label": "species"}
    samples = (
        specimen_split_files(spark, data_dir, store.path)
        .withColumnsRenamed(renames)
        .filter(is_complete())
    )
    split_paths = store.document("split_paths").read()
    data_paths = {
        "features_path": split_paths["train_features"],
        "labels_path": split_paths["train_labels"],
    }
    return _train_and_compare(store, materialize(samples, "samples"), data_paths)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged logistic regression coefficients on standardised features, for export."""
    train = TrainingSet.of(read_samples(spark, data_dir, "train"))
    model = train_classifier("LOG_REG", train).model
    objective = model.objective(train.rows)
    class_params = zip(
        train.classes, train.class_sizes, model.intercepts, model.weights, strict=True
    )
    rows = [
        (species, size, intercept, *weights, objective)
        for species, size, intercept, weights in class_params
    ]
    return create_small_df(spark, rows, f"species string, {PLANE}")


def svm_pair_hyperplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged SVM hyperplane of each species pair on standardised features, for export."""
    train = TrainingSet.of(read_samples(spark, data_dir, "train"))
    model = train_classifier("SVM", train).model
    class_names = train.classes
    class_sizes = train.class_sizes
    rows = [
        (
            class_names[a],
            class_names[b],
            class_sizes[a] + class_sizes[b],
            *hyperplane,
            objective,
        )
        for (a, b), hyperplane, objective in zip(
            model.pairs, model.planes, model.objectives, strict=True
        )
    ]
    return create_small_df(spark, rows, f"species_a string, species_b string, {PLANE}")


def knn_choose_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    counts: Sequence[int] = (1, 3, 5, 7, 9),
    powers: Sequence[int] = (1, 2),
) -> DataFrame:
    """Return validation accuracy per neighbour count and Minkowski power, flagging the best as ``chosen``.

    The neighbour search runs once per power with the largest count and is reused for the smaller counts.
    """
    samples = read_samples(spark, data_dir, "train", "val")
    train = TrainingSet.of(filter_by_dataset_type(samples, "train"))
    index = train_classifier("KNN", train, n_neighbors=max(counts)).model
    queries = train.locate(filter_by_dataset_type(samples, "val"))

    def count_correct(p: int) -> dict[int, int]:
        neighbours = index.find(queries, p).withColumn(
            "k", F.explode(F.array(*map(F.lit, counts)))
        )
        top_k = neighbours.filter(F.col("position") <= F.col("k")).groupBy("id", "k")
        predictions = top_k.agg(argmax_class(index.vote_shares()).alias("label"))
        return dict(
            predictions.join(queries, ["id", "label"], "left_semi")
            .groupBy("k")
            .count()
            .collect()
        )

    correct_by_power = dict(
        zip(powers, map_concurrently(spark, count_correct, powers), strict=True)
    )
    correct_counts = {
        (k, p): correct_by_power[p].get(k, 0)
        for k in sorted(counts)
        for p in sorted(powers)
    }
    best_key = max(correct_counts, key=correct_counts.get)
    total = queries.count()
    return create_small_df(
        spark,
        [
            (*key, total, correct, correct / total if total else None, key == best_key)
            for key, correct in correct_counts.items()
        ],
        "n_neighbors int, p int, val_rows bigint, correct bigint, accuracy double, chosen boolean",
    )


def approx_nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    n_neighbors: int = 5,
    tolerance: float = NEIGHBOUR_TOLERANCE,
) -> DataFrame:
    """Near training samples for every test sample, each within ``1 + tolerance`` of the true distance.

    The search skips the cells that could improve an answer only slightly.
    """
    samples = read_samples(spark, data_dir, "train", "test")
    train = TrainingSet.of(filter_by_dataset_type(samples, "train"))
    index = train_classifier("KNN", train, n_neighbors=n_neighbors).model
    neighbours = index.find(
        train.locate(filter_by_dataset_type(samples, "test")), tolerance=tolerance
    )
    species = lookup_class_name(train.classes, F.col("label")).alias(
        "neighbour_species"
    )
    return neighbours.select(
        F.col("id").alias("sample_id"), "position", "neighbour_id", species, "distance"
    )

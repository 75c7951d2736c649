"""Score test sets, case files, prediction requests and logged inputs with a saved classifier.

``model_dir`` is the ``output_dir`` of a training job. If it is omitted, the job first trains the model on
the samples and saves it to its own ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpay.functions.labels import class_name, experiment_id
from cohortpay.models.classifiers import (
    Classifier,
    TrainingSet,
    get_classifier_spec,
    train_classifier,
)
from cohortpay.models.registry import ModelRegistry
from cohortpay.operators import payloads
from cohortpay.operators.evaluation import accuracy_measures
from cohortpay.operators.records import (
    DEFAULT_MODEL_VERSION,
    append_new_rows,
    log_predictions,
)
from cohortpay.plans.inputs import read_samples, get_sample_paths
from cohortpay.sources import files
from cohortpay.sources.folders import read_case_files
from cohortpay.sources.scratch import materialize
from cohortpay.sources.store import Store
from cohortpay.sources.tables import read_table

DEFAULT_MODEL = "GNB"
RECORDED_PATHS = ("model_path", "features_path", "labels_path")


def load_registered_classifier(
    store: Store, data_dir: str, name: str, model_dir: str | None
) -> tuple[Classifier, dict[str, str]]:
    """Load the named classifier from the registry, along with its snapshot and training data paths."""
    get_classifier_spec(name)
    registry = ModelRegistry(Store.at(store.spark, model_dir) if model_dir else store)
    if not model_dir:
        training_set = TrainingSet.of(read_samples(store.spark, data_dir, "train"))
        registry.save_classifiers(
            [train_classifier(name, training_set)],
            get_sample_paths(store.spark, data_dir),
        )
    return registry.load_classifier(name)


def score_requests(
    requests_df: DataFrame, classifier: Classifier, model_version: str
) -> DataFrame:
    """Parse, classify and materialize prediction requests, retaining the body only for invalid ones."""
    parsed_df = payloads.expand_features(payloads.with_request_features(requests_df))
    predictions_df = classifier.classify(parsed_df).drop(
        "predicted", *classifier.scaler.names
    )
    extra_cols = {
        "model_version": F.lit(model_version),
        "body": F.when(~F.col("usable"), F.col("body")),
    }
    return materialize(predictions_df.withColumns(extra_cols), "answers")


def classifier_smoke_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Load a classifier by name and measure its accuracy on the test set."""
    classifier, _ = load_registered_classifier(
        Store.at(spark, output_dir), data_dir, model_name, model_dir
    )
    predictions_df = classifier.classify(read_samples(spark, data_dir, "test"))
    return predictions_df.agg(
        F.lit(model_name).alias("model_name"), *accuracy_measures()
    )


def _load_validated_cases(store: Store, data_dir: str) -> DataFrame:
    """Parse the case files once and overwrite ``invalid_case_files`` with those that fail validation."""
    cases_df = payloads.parse_cases(read_case_files(store.spark, data_dir))
    cases_df = materialize(
        cases_df.withColumn("content", F.when(F.isnull("records"), F.col("content"))),
        "cases",
    )
    store.table("invalid_case_files").replace(
        cases_df.filter(F.isnull("records")).drop("records")
    )
    return cases_df.drop("content")


def case_files_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten valid case files to one row per labelled record and write the rest to ``invalid_case_files``."""
    return payloads.explode_case_records(
        _load_validated_cases(Store.at(spark, output_dir), data_dir)
    )


def score_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a classifier's accuracy per case file and append one row per scored file to ``experiments``."""
    store = Store.at(spark, output_dir)
    classifier, paths = load_registered_classifier(
        store, data_dir, model_name, model_dir
    )
    cases_df = _load_validated_cases(store, data_dir)
    predictions_df = classifier.classify(
        payloads.explode_case_records(cases_df, "received_at")
    )
    accuracy_df = predictions_df.groupBy("file_name", "received_at").agg(
        *accuracy_measures()
    )
    scored_df = accuracy_df.select(
        "file_name",
        F.lit("scored").alias("status"),
        F.lit(model_name).alias("model_name"),
        F.col("test_rows").cast("int").alias("records"),
        F.col("accuracy").alias("score"),
        experiment_id(F.col("file_name"), F.col("received_at")).alias("experiment_id"),
    )
    scored_df = materialize(scored_df, "scores")

    param_literals = [
        F.lit(str(part)) for entry in classifier.params.items() for part in entry
    ]
    provenance_cols = {
        "mode": F.lit("func"),
        "params": F.create_map(*param_literals).cast("map<string, string>"),
        "cases_path": F.lit(files.qualify_path(spark, str(data_dir))),
        **{name: F.lit(paths.get(name)).cast("string") for name in RECORDED_PATHS},
    }
    store.table("experiments").append(
        scored_df.drop("status").withColumns(provenance_cols)
    )

    invalid_df = cases_df.filter(F.isnull("records")).select(
        "file_name",
        F.lit("invalid").alias("status"),
        F.lit(model_name).alias("model_name"),
    )
    return scored_df.unionByName(invalid_df, allowMissingColumns=True)


def classifier_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted species for the case files."""
    classifier, _ = load_registered_classifier(
        Store.at(spark, output_dir), data_dir, model_name, model_dir
    )
    records_df = payloads.explode_case_records(
        payloads.parse_cases(read_case_files(spark, data_dir))
    )
    confusion_df = (
        classifier.classify(records_df)
        .groupBy("species", "predicted")
        .agg(F.count("*").alias("records"))
    )
    return confusion_df.withColumn(
        "share", F.col("records") / F.sum("records").over(Window.partitionBy("species"))
    )


def score_prediction_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
    model_version: str = DEFAULT_MODEL_VERSION,
) -> DataFrame:
    """Classify a batch of prediction requests and mark each as saved, rejected or already logged.

    Input log rows missing from the stored ``predictions`` table are appended first. Invalid requests are
    written to ``rejected_requests``. The job is idempotent: a rerun appends nothing to either table and
    returns the same results.
    """
    store = Store.at(spark, output_dir)
    classifier, _ = load_registered_classifier(store, data_dir, model_name, model_dir)
    log_df = read_table(spark, data_dir, "predictions")
    append_new_rows(store.table("predictions"), log_df, "id")
    logged_ids_df = log_df.select(
        F.col("id").alias("request_id"), F.lit(True).alias("logged")
    )
    requests_df = (
        read_table(spark, data_dir, "predict_requests")
        .distinct()
        .join(logged_ids_df, "request_id", "left")
    )
    predictions_df = score_requests(requests_df, classifier, model_version)
    log_predictions(store, predictions_df.filter(F.isnull("logged")))

    status = (
        F.when(F.col("logged"), "already_logged")
        .when(F.col("usable"), "saved")
        .otherwise("rejected")
    )
    prediction_cols = {
        "prediction": F.col("prediction"),
        "class_name": class_name(F.col("prediction")),
        "confidence": F.col("confidence"),
        "model_version": F.col("model_version"),
    }
    saved_only_cols = [
        F.when(status == "saved", value).alias(name)
        for name, value in prediction_cols.items()
    ]
    return predictions_df.select(
        "request_id", "received_at", "user_id", status.alias("status"), *saved_only_cols
    )


def rescore_prediction_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore the logged inputs, flag changed predictions and write the results to ``rescored_predictions``."""
    store = Store.at(spark, output_dir)
    classifier, _ = load_registered_classifier(store, data_dir, model_name, model_dir)
    log_df = read_table(spark, data_dir, "predictions").withColumnRenamed(
        "prediction", "old_prediction"
    )
    rescored_df = classifier.classify(
        payloads.expand_features(payloads.with_logged_features(log_df))
    ).select(
        "id",
        "old_prediction",
        F.col("prediction").alias("new_prediction"),
        F.col("confidence").alias("new_confidence"),
        (F.col("prediction") != F.col("old_prediction")).alias("changed"),
    )
    return store.table("rescored_predictions").replace(rescored_df)

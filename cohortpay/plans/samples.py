"""Prepare labelled samples for the classifiers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.columns import FEATURE_COLUMNS
from cohortpay.operators.ordering import with_row_number
from cohortpay.operators.samples import (
    join_features_and_labels,
    rename_columns_by_position,
    filter_by_dataset_type,
)
from cohortpay.operators.scaling import Scaler
from cohortpay.operators.splitting import SPLIT, assign_splits, two_way_sizes
from cohortpay.session import map_concurrently
from cohortpay.sources.scratch import materialize
from cohortpay.sources.store import Store, Table
from cohortpay.sources.tables import read_table

TEST_SHARE = 0.2
INDEX = "row_index"
FILE_COLUMNS = {"features": ("specimen_id", *FEATURE_COLUMNS), "labels": ("label",)}


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join features and labels on sample ID and flag unmatched rows."""
    return join_features_and_labels(
        read_table(spark, data_dir, "sample_features"),
        read_table(spark, data_dir, "sample_labels"),
    )


def standardize_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize all splits using the training set's statistics, which are saved as ``sample_scaler``."""
    features_df = read_table(spark, data_dir, "sample_features").select(
        "sample_id", "dataset_type", *FEATURE_COLUMNS
    )
    scaler_doc = Store.at(spark, output_dir).document("sample_scaler")
    scaler_doc.write(
        Scaler.fit(
            filter_by_dataset_type(features_df, "train"), FEATURE_COLUMNS
        ).to_json()
    )
    return Scaler.from_json(scaler_doc.read()).apply(features_df)


def specimen_split_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Split the specimens into training and test sets, and write features and labels as CSV.

    The six tables ``{all,train,test}_{features,labels}`` each start with a zero-based index column, the
    join key between features and labels. The ``split_paths`` document records their paths for the
    training job. Returns both splits, read back from the written files.
    """
    store = Store.at(spark, output_dir)
    specimens_df = rename_columns_by_position(read_table(spark, data_dir, "specimens"))
    split_df = assign_splits(
        specimens_df, "specimen_id", partial(two_way_sizes, test_share=test_share), seed
    )
    indexed_df = with_row_number(split_df, [SPLIT], ["specimen_id"], INDEX).withColumn(
        INDEX, F.col(INDEX) - 1
    )
    indexed_df = materialize(indexed_df, "specimens")
    train_df, test_df = (
        indexed_df.filter(F.col(SPLIT) == name) for name in ("train", "test")
    )
    combined_df = train_df.unionByName(
        test_df.withColumn(INDEX, F.col(INDEX) + train_df.count())
    )

    outputs = {
        f"{name}_{kind}": df.select(INDEX, *columns)
        for name, df in {"all": combined_df, "train": train_df, "test": test_df}.items()
        for kind, columns in FILE_COLUMNS.items()
    }
    # Write all six tables to a new directory so an interrupted run cannot mix new features with stale labels.
    split_store = store.new_child("splits")
    map_concurrently(
        spark,
        lambda name: split_store.table(name).replace(outputs[name], "csv"),
        outputs,
    )
    store.document("split_paths").write(
        {name: split_store.table(name).path for name in outputs}
    )
    return read_split_files(store)


def read_split_files(store: Store) -> DataFrame:
    """Read the splits written by ``specimen_split_files``, joining features and labels on the row index."""
    paths = store.document("split_paths").read()

    def read_split(name: str) -> DataFrame:
        features_df, labels_df = (
            Table(store.spark, paths[f"{name}_{kind}"]).read() for kind in FILE_COLUMNS
        )
        return features_df.join(labels_df, INDEX).withColumn(SPLIT, F.lit(name))

    combined_df = read_split("train").unionByName(read_split("test"))
    return combined_df.select("specimen_id", SPLIT, INDEX, *FEATURE_COLUMNS, "label")

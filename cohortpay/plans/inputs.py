"""Input readers shared by several groups of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortpay.operators.deliveries import (
    LINE_KEY,
    ParsedDeliveries,
    get_rejected_lines,
)
from cohortpay.operators.quoting import merge_multiline_records
from cohortpay.operators.samples import filter_by_dataset_type, is_complete
from cohortpay.sources import files
from cohortpay.sources.folders import read_csv_lines, read_salary_lines
from cohortpay.sources.scratch import materialize
from cohortpay.sources.tables import has_table, read_table, table_path


def read_deliveries(spark: SparkSession, data_dir: str) -> ParsedDeliveries:
    return ParsedDeliveries.parse(read_salary_lines(spark, data_dir))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``graduates`` table, falling back to the directory's semicolon-delimited CSV files.

    Malformed records raise an error, since dropping them would silently produce incorrect reports.
    """
    if has_table(spark, data_dir, "graduates"):
        return read_table(spark, data_dir, "graduates")
    deliveries = ParsedDeliveries.parse(
        merge_multiline_records(read_csv_lines(spark, data_dir))
    )
    if deliveries.headers.isEmpty():
        raise FileNotFoundError(
            f"{data_dir} holds neither graduates.parquet nor CSV files"
        )
    validated_df = deliveries.checked()
    if rejected_count := get_rejected_lines(validated_df).count():
        file_name, line_no, status, _ = (
            get_rejected_lines(validated_df).orderBy(*LINE_KEY).first()
        )
        raise ValueError(
            f"{data_dir} holds {rejected_count} unreadable records, the first at {file_name}:{line_no} "
            f"({status}); salary_extract_load lists them all"
        )
    return deliveries.extract_as_delivered(validated_df)


def get_sample_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the feature and label paths used by ``read_samples``, to record as model metadata."""
    qualified_dir = files.qualify_path(spark, str(data_dir))
    return {
        f"{kind}_path": table_path(qualified_dir, f"sample_{kind}")
        for kind in ("features", "labels")
    }


def read_samples(spark: SparkSession, data_dir: str, *dataset_types: str) -> DataFrame:
    """Join features to labels for the given dataset types and materialize the complete samples."""
    features_df = filter_by_dataset_type(
        read_table(spark, data_dir, "sample_features"), *dataset_types
    )
    # Use a sort-merge join: both tables grow at the same rate, and the shuffle also distributes
    # a single input file across the executors.
    samples_df = features_df.join(
        read_table(spark, data_dir, "sample_labels").hint("merge"), "sample_id"
    )
    return materialize(samples_df.filter(is_complete()), "samples")

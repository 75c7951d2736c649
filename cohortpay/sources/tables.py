"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortpay.columns import MEASURE_COLUMNS, ROW_ID, TEXT_COLUMNS, YEAR
from cohortpay.sources import files

# Fixed schemas for the tables that can be read as streams or that the jobs create.
SCHEMAS = {
    "graduates": ", ".join(
        [
            f"{ROW_ID} bigint",
            *(f"{name} string" for name in (*TEXT_COLUMNS, YEAR)),
            *(f"{name} double" for name in MEASURE_COLUMNS),
        ]
    ),
    "salary_lines": "file_name string, line_no bigint, line string",
    "predict_requests": "request_id bigint, received_at timestamp_ntz, user_id string, body string",
    "metric_posts": (
        "post_id bigint, received_at timestamp_ntz, metric_name string, metric_value string, "
        "model_version string"
    ),
    "predictions": (
        "id bigint, logged_at timestamp_ntz, input_features string, prediction int, confidence double, "
        "model_version string, user_id string"
    ),
    "model_metrics": (
        "id bigint, logged_at timestamp_ntz, metric_name string, metric_value double, model_version string"
    ),
    "training_data": "id bigint, logged_at timestamp_ntz, features string, target int, dataset_type string",
    "model_saves": (
        "save_id bigint, saved_at timestamp_ntz, model_name string, model_path string, "
        "params array<struct<name: string, value: string>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def file_fingerprint() -> Column:
    """Hash the path, size and modification time of a row's source file. Filtering on it prunes whole files."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def collect_file_fingerprints(spark: SparkSession, path: str) -> set[int]:
    """Collect the ``file_fingerprint`` of every file in a table without opening the files."""
    return {
        fingerprint
        for (fingerprint,) in spark.read.format("binaryFile")
        .load(path)
        .select(file_fingerprint())
        .collect()
    }


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Parse features from JSON payloads: scoring cases, scoring requests and logged inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.columns import FEATURE_COLUMNS
from cohortpay.functions.barrier import evaluate_once
from cohortpay.functions.conditions import all_of
from cohortpay.functions.json_text import all_finite, parse_json
from cohortpay.functions.numbers import is_finite

# A case holds measurements under the keys "0" to "3" and, in a parallel array, labels under "0".
# Labels are parsed as variants, since parsing them as strings would accept any JSON value.
CASE_KEYS = tuple(str(position) for position in range(len(FEATURE_COLUMNS)))
CASE_RECORD_SCHEMA = ", ".join(f"`{key}`: double" for key in CASE_KEYS)
CASE_SCHEMA = (
    f"struct<X: array<struct<{CASE_RECORD_SCHEMA}>>, y: array<struct<`0`: variant>>>"
)


def parse_cases(case_files_df: DataFrame) -> DataFrame:
    """Parse each ``.json`` file into an array of labelled ``records``, which is null for an invalid file."""
    json_files_df = case_files_df.filter(F.col("file_name").endswith(".json"))
    parsed_df = json_files_df.withColumn(
        "case", evaluate_once(parse_json(F.col("content"), CASE_SCHEMA))
    )
    zipped_df = parsed_df.withColumn(
        "records", evaluate_once(F.zip_with("case.X", "case.y", _build_case_record))
    )
    # zip_with pads the shorter array with nulls, so a length mismatch fails the completeness check.
    is_valid = (F.array_size("records") > 0) & F.forall("records", _is_complete)
    return zipped_df.withColumn("records", F.when(is_valid, F.col("records"))).drop(
        "case"
    )


def _build_case_record(measurements: Column, label: Column) -> Column:
    species = F.when(
        F.schema_of_variant(label["0"]) == "STRING", label["0"].cast("string")
    )
    features = [
        measurements[key].alias(name)
        for key, name in zip(CASE_KEYS, FEATURE_COLUMNS, strict=True)
    ]
    return F.struct(*features, species.alias("species"))


def _is_complete(record: Column) -> Column:
    return (
        all_of(is_finite(record[name]) for name in FEATURE_COLUMNS)
        & record["species"].isNotNull()
    )


def explode_case_records(cases_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid cases into one row per record, with its 0-based ``position`` and ``extra_columns``."""
    records_df = cases_df.select(
        "file_name", *extra_columns, F.posexplode("records").alias("position", "record")
    )
    return records_df.select("file_name", *extra_columns, "position", "record.*")


def with_logged_features(predictions_df: DataFrame) -> DataFrame:
    """Add ``features``, parsed from the logged input; null unless that is a JSON array of numbers only."""
    raw_json = F.col("input_features")
    parsed_df = predictions_df.withColumn(
        "features", evaluate_once(parse_json(raw_json, "array<double>"))
    )
    # Spark parses the strings "NaN" and "Infinity" as doubles. JSON numbers are never quoted, so reject quotes.
    is_numeric_array = ~raw_json.contains('"') & ~F.exists(
        "features", lambda item: item.isNull()
    )
    return parsed_df.withColumn("features", F.when(is_numeric_array, F.col("features")))


def with_request_features(requests_df: DataFrame) -> DataFrame:
    """Add the ``features`` array parsed from the JSON ``body``, or null if it is missing or malformed."""
    body = parse_json(F.col("body"), "struct<features: array<double>>")
    return requests_df.withColumn("features", evaluate_once(body["features"]))


def expand_features(df: DataFrame) -> DataFrame:
    """Expand ``features`` into one column per feature if it is ``usable`` (exactly four finite numbers)."""
    is_usable = all_finite(F.col("features")) & (
        F.array_size("features") == len(FEATURE_COLUMNS)
    )
    feature_values = {
        name: F.when(F.col("usable"), F.get("features", index))
        for index, name in enumerate(FEATURE_COLUMNS)
    }
    return df.withColumn("usable", is_usable).withColumns(feature_values)

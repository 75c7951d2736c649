"""Load extracts: folders of standard semicolon-delimited CSV files, each folder with its own schema."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortpay.columns import DATA_COLUMNS
from cohortpay.operators.deliveries import (
    LINE_KEY,
    ParsedDeliveries,
    get_accepted_lines,
    typed_column,
)
from cohortpay.operators.quoting import merge_multiline_records
from cohortpay.session import map_concurrently
from cohortpay.sources.folders import read_extract_lines
from cohortpay.sources.store import Store
from cohortpay.sources.tables import create_small_df

RECORD = ("extract_name", *LINE_KEY, "line_count", "status")
REPORT = "extract_name string, table_name string, loaded bigint, quarantined bigint"


def salary_extract_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every folder of CSV files into a typed table, and return every record with its status.

    ``data_dir`` holds the folders or the ``extract_lines`` table. Quoted fields may span lines. Each table's
    schema is the union of its folder's headers; an unknown column is inferred as double if all its values
    are numeric. Malformed records are quarantined in ``rejected_records`` with their raw text.
    ``extract_report`` lists each folder's table name and its loaded and quarantined record counts.
    """
    store = Store.at(spark, output_dir)
    deliveries = ParsedDeliveries.parse(
        merge_multiline_records(read_extract_lines(spark, data_dir))
    )
    records = deliveries.lines.withColumn("extract_name", _extract_name())
    records = records.withColumns(
        {
            "extract": F.xxhash64("extract_name"),
            "line": F.when(F.col("status") != "ok", F.col("line")),
        }
    )
    records = (
        Store.at(spark, None)
        .table("records")
        .replace(records, partition_by=["extract"])
    )
    store.table("rejected_records").replace(
        records.filter("status != 'ok'").select(*RECORD, "line")
    )

    def load_extract(extract: Row) -> tuple[str, str, int, int]:
        name = extract.extract_name
        extract_df = records.filter(
            (F.col("extract") == F.xxhash64(F.lit(name)))
            & (F.col("extract_name") == name)
        )
        typed_columns = [
            typed_column(column.column_name, column.is_text)
            for column in extract.columns
        ]
        column_names = _deduplicate_column_names(
            column.column_name for column in extract.columns
        )
        store.table(_to_safe_table_name(name)).replace(
            get_accepted_lines(extract_df).select(*typed_columns).toDF(*column_names)
        )
        return name, _to_safe_table_name(name), extract.loaded, extract.quarantined

    extracts = _summarize_extracts(
        ParsedDeliveries(deliveries.headers, records)
    ).collect()
    store.table("extract_report").replace(
        create_small_df(spark, map_concurrently(spark, load_extract, extracts), REPORT)
    )
    return records.select(*RECORD, *DATA_COLUMNS)


def _extract_name() -> Column:
    return F.regexp_extract("file_name", r"(?s)\A(.*)/", 1).alias("extract_name")


def _summarize_extracts(deliveries: ParsedDeliveries) -> DataFrame:
    """Return one row per extract that has a header, with its ``columns`` in first-seen order and its counts."""
    columns = deliveries.column_types().groupBy(_extract_name(), "column_name")
    columns = columns.agg(
        F.min(F.struct("file_name", "position")).alias("place"),
        F.bool_or(F.col("inferred_type") == "string").alias("is_text"),
    )
    ordered_columns = F.sort_array(
        F.collect_list(F.struct("place", "column_name", "is_text"))
    ).alias("columns")
    is_valid = F.col("status") == "ok"
    counts = deliveries.lines.groupBy("extract_name")
    counts = counts.agg(
        F.count_if(is_valid).alias("loaded"), F.count_if(~is_valid).alias("quarantined")
    )
    return (
        columns.groupBy("extract_name")
        .agg(ordered_columns)
        .join(counts, "extract_name", "left")
        .fillna(0)
    )


def _to_safe_table_name(extract_name: str) -> str:
    """Return a filesystem-safe table name, with a hash suffix to keep it unique per extract."""
    slug = re.sub(r"\W+", "_", extract_name)[-60:].strip("_") or "top"
    return f"extracts/{slug}-{hashlib.sha256(extract_name.encode()).hexdigest()[:16]}"


def _deduplicate_column_names(headers: Iterable[str]) -> list[str]:
    """Append underscores to headers that are empty or collide case-insensitively with an earlier one."""
    unique_names = {"": ""}
    for name in headers:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())[1:]

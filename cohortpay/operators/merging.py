"""Upsert delivered records into the salary table.

Each row tracks its lineage in ``source`` and ``source_row``, and a delivery overwrites only older
rows. The merge is therefore idempotent and independent of how the files were batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.columns import DATA_COLUMNS, ROW_ID, SERIES_COLUMNS, YEAR
from cohortpay.functions.numbers import parse_year
from cohortpay.operators.imputation import replace_nan_with_null
from cohortpay.operators.joins import prefilter_by_keys
from cohortpay.operators.ordering import first_per_group
from cohortpay.sources.scratch import materialize

MERGE_KEY = (*SERIES_COLUMNS, "education_level", "gender", YEAR)
LINEAGE_COLUMNS = ("source", "source_row")
MERGED_COLUMNS = (*LINEAGE_COLUMNS, "action", *DATA_COLUMNS)


def _merge_key_struct() -> Column:
    """Return the merge key as a single struct, which makes joins on it null-safe."""
    return F.struct(*MERGE_KEY).alias("figure")


def build_initial_table(graduates_df: DataFrame) -> DataFrame:
    """Build the initial salary table from the typed extract, before any delivery is merged."""
    metadata_columns = {
        "source": F.lit("graduates"),
        "source_row": F.col(ROW_ID),
        "action": F.lit("kept"),
    }
    typed_df = replace_nan_with_null(graduates_df).withColumn(
        YEAR, parse_year(F.col(YEAR))
    )
    return typed_df.withColumns(metadata_columns).select(*MERGED_COLUMNS)


def get_pending_upserts(
    target_df: DataFrame, accepted_lines_df: DataFrame
) -> DataFrame:
    """Return the latest delivered record per merge key, if the key is new or the target's row is older."""
    source_df = accepted_lines_df.select(
        F.col("file_name").alias("source"),
        F.col("line_no").alias("source_row"),
        *DATA_COLUMNS,
    )
    latest_df = materialize(
        first_per_group(
            source_df, MERGE_KEY, [F.desc(name) for name in LINEAGE_COLUMNS]
        ),
        "latest-lines",
    )
    affected_df = prefilter_by_keys(
        target_df.select(_merge_key_struct(), *LINEAGE_COLUMNS, "action"),
        latest_df.select(_merge_key_struct()),
    )
    existing_df = affected_df.groupBy("figure").agg(
        F.max(F.struct(*LINEAGE_COLUMNS)).alias("origin"), F.max("action").alias("was")
    )

    previous_action = F.col("was")
    is_newer = (
        previous_action.isNull()
        | (previous_action == "kept")
        | (F.struct(*LINEAGE_COLUMNS) > F.col("origin"))
    )
    action = F.when(previous_action.isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    upserts_df = (
        latest_df.select("*", _merge_key_struct())
        .join(existing_df, "figure", "left")
        .filter(is_newer)
    )
    return materialize(
        upserts_df.withColumn("action", action).select(*MERGED_COLUMNS), "changes"
    )

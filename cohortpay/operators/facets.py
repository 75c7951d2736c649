"""Facet values for dashboard filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.columns import PROGRAMME_KEY, YEAR
from cohortpay.operators.ordering import with_row_number

# Maps each filter name to its source column in the report.
FILTER_COLUMNS = {
    "regions": "region",
    "specialties": "specialty",
    "universities": "university",
    "years": YEAR,
}


def get_filter_values(
    df: DataFrame, filters: Sequence[str] = tuple(FILTER_COLUMNS)
) -> DataFrame:
    """Return each filter's distinct values and their sort ``position``, using a single scan."""
    strings_df = df.select(
        *(F.col(FILTER_COLUMNS[name]).cast("string").alias(name) for name in filters)
    )
    values_df = (
        strings_df.unpivot([], list(filters), "filter_name", "value")
        .dropna()
        .distinct()
    )
    year_sort_key = F.when(
        F.col("filter_name") == "years", F.col("value").try_cast("int")
    )
    return with_row_number(
        values_df, ["filter_name"], [year_sort_key, "value"], "position"
    )


def get_specialties_by_university(df: DataFrame) -> DataFrame:
    """Return each university's distinct specialties and their sort ``position``."""
    programmes_df = df.select(*PROGRAMME_KEY).dropna().distinct()
    ranked_df = with_row_number(
        programmes_df, ["university"], ["specialty"], "position"
    )
    return ranked_df.withColumn("position", F.col("position").cast("int"))

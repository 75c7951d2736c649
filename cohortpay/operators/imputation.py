"""Impute missing values in measure columns and record the source of each value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortpay.columns import ROW_ID, SERIES_COLUMNS, WORK_STUDY
from cohortpay.functions.conditions import all_not_null
from cohortpay.functions.numbers import nan_to_null
from cohortpay.operators.joins import join_lookup
from cohortpay.operators.medians import (
    crowded_groups,
    median_column,
    overall_medians,
    with_group_medians,
)
from cohortpay.sources.scratch import materialize

# The rank error of an approximate median over m values is at most m / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: nan_to_null(name) for name in float_columns})


def source_column_name(name: str) -> str:
    """Return the name of the column recording a value's source: ``given``, ``series``, ``overall`` or ``none``."""
    return f"_source_{name}"


def with_series_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each column's exact per-series median, or nulls if any series key column is missing."""
    if not columns or not set(SERIES_COLUMNS) <= set(df.columns):
        return df.withColumns(
            {median_column(name): F.lit(None).cast("double") for name in columns}
        )
    return with_group_medians(
        df, SERIES_COLUMNS, columns, crowded_groups(df, SERIES_COLUMNS)
    )


def impute_from_series_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls from the precomputed series median columns, then drop the median columns."""
    updates = {}
    for name in columns:
        value = F.col(name)
        median = F.col(median_column(name))
        updates[source_column_name(name)] = F.when(value.isNotNull(), "given").when(
            median.isNotNull(), "series"
        )
        updates[name] = F.coalesce(value, median)
    return df.withColumns(updates).drop(*map(median_column, columns))


def impute_remaining_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill remaining nulls: salaries with the overall column median, the work-study percentage with 0.

    The overall median includes values already imputed from series medians.
    """
    df = materialize(df, "filled")
    medians = overall_medians(df, [name for name in columns if name != WORK_STUDY])
    return _fill_nulls(
        df,
        {name: 0.0 if name == WORK_STUDY else medians[name].value for name in columns},
    )


def impute_with_approx_medians(df: DataFrame, name: str) -> DataFrame:
    """Impute one salary column with approximate medians; return only the id, the salary and its source.

    Quantile sketches merge across tasks and only rows with a null salary are joined, so complete
    rows are never shuffled.
    """
    median = F.percentile_approx(name, 0.5, SKETCH_ACCURACY)
    non_null_df = df.filter(F.col(name).isNotNull())
    null_df = df.filter(F.col(name).isNull())
    by_series = non_null_df.filter(all_not_null(SERIES_COLUMNS)).groupBy(
        *SERIES_COLUMNS
    )
    medians_df = materialize(
        by_series.agg(median.alias(median_column(name))), "medians"
    )
    joined_df = join_lookup(
        null_df, medians_df, SERIES_COLUMNS, spread_by=[ROW_ID], how="left"
    )
    imputed_df = impute_from_series_medians(
        non_null_df.unionByName(joined_df, allowMissingColumns=True), [name]
    )
    imputed_df = materialize(
        imputed_df.select(ROW_ID, name, source_column_name(name)), "filled"
    )
    return _fill_nulls(imputed_df, {name: imputed_df.agg(median).first()[0]})


def _fill_nulls(df: DataFrame, fallbacks: Mapping[str, float | None]) -> DataFrame:
    updates = {}
    for name, fallback in fallbacks.items():
        source = "none" if fallback is None else "overall"
        updates[name] = F.coalesce(name, F.lit(fallback))
        updates[source_column_name(name)] = F.coalesce(
            source_column_name(name), F.lit(source)
        )
    return df.withColumns(updates)

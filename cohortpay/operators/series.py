"""Compute the yearly mean salaries and per-series summaries used by rankings and forecasts.

A series is keyed by region, university and specialty. Records are aggregated by series and year
first, so a series with very many records shuffles no more data than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.columns import SERIES_KEY, TARGET, YEAR
from cohortpay.functions.numbers import parse_year, stable_mean

UNKNOWN_YEAR = 0


def prepare_report_rows(
    graduates_df: DataFrame, default_year: int = UNKNOWN_YEAR
) -> DataFrame:
    """Add a ``region`` column and parse the year, using ``default_year`` if it is missing or invalid."""
    year = F.coalesce(parse_year(F.col(YEAR)), F.lit(default_year))
    return graduates_df.withColumns({"region": F.col("object_name"), YEAR: year})


def get_salary_rows(graduates_df: DataFrame, measure: str = TARGET) -> DataFrame:
    """Return the report rows where ``measure`` is neither null nor NaN, with its value copied to ``salary``."""
    has_value = F.col(measure).isNotNull() & ~F.isnan(measure)
    return prepare_report_rows(graduates_df.filter(has_value)).withColumn(
        "salary", F.col(measure)
    )


def compute_yearly_means(
    salaries_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the unweighted mean ``salary`` and ``row_count`` per key and year. Supports streaming DataFrames."""
    return salaries_df.groupBy(*keys, YEAR).agg(
        stable_mean(F.col("salary")).alias("salary"), F.count("*").alias("row_count")
    )


def summarize_series(
    yearly_df: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one row per series with its yearly ``history``, latest mean salary and trend.

    The trend is the least-squares line through the yearly means. It passes through
    (``mean_year``, ``mean_salary``); ``slope`` and ``r2`` are null for a single year. Spark
    prunes any columns that the caller does not use.
    """
    has_multiple_years = F.count("*") > 1
    is_constant = F.min("salary") == F.max("salary")
    covariance = F.covar_pop("salary", YEAR)
    slope = F.try_divide(covariance, F.var_pop(YEAR))
    r_squared = F.try_divide(slope * covariance, F.var_pop("salary"))
    return yearly_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(YEAR, "salary"))).alias("history"),
        F.count("*").cast("int").alias("year_count"),
        F.min(YEAR).alias("first_year"),
        F.max(YEAR).alias("last_year"),
        F.max_by("salary", YEAR).alias("last_salary"),
        F.avg(YEAR).alias("mean_year"),
        F.when(is_constant, F.min("salary"))
        .otherwise(F.avg("salary"))
        .alias("mean_salary"),
        F.when(has_multiple_years, F.when(is_constant, 0.0).otherwise(slope)).alias(
            "slope"
        ),
        F.when(has_multiple_years, F.when(is_constant, 1.0).otherwise(r_squared)).alias(
            "r2"
        ),
    )


def build_series_summaries(salaries_df: DataFrame, ordered: bool = False) -> DataFrame:
    """Summarize every series in ``salaries_df``, including those with a null in their key.

    If ``ordered``, range-partition by the series key so that sorting by series needs no further shuffle.
    """
    yearly_df = compute_yearly_means(salaries_df)
    # Repartition first: a series' few years are in different partitions, so partial aggregation would
    # only increase the shuffle size.
    return summarize_series(
        yearly_df.repartitionByRange(*SERIES_KEY)
        if ordered
        else yearly_df.repartition(*SERIES_KEY)
    )

"""Publish all dashboard reports from the delivered files."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.columns import SERIES_KEY
from cohortpay.functions.conditions import all_not_null, any_of
from cohortpay.operators import facets, forecast, ranking
from cohortpay.operators.series import (
    get_salary_rows,
    prepare_report_rows,
    build_series_summaries,
)
from cohortpay.plans.deliveries import store_lines
from cohortpay.plans.inputs import read_deliveries
from cohortpay.session import map_concurrently
from cohortpay.sources.scratch import materialize
from cohortpay.sources.store import Store


def salary_reports_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files once, overwrite the six report tables and return their control totals.

    The records are aggregated once, and five of the reports reuse that aggregate.
    """
    store = Store.at(spark, output_dir)
    report_builders = _get_report_builders(
        store_lines(store, read_deliveries(spark, data_dir).checked())
    )

    def publish_report(name: str) -> DataFrame:
        return _compute_control_totals(
            name, store.table(name).replace(report_builders[name]())
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, publish_report, report_builders)
    )


def _get_report_builders(salaries_df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    series_df = materialize(
        build_series_summaries(get_salary_rows(salaries_df)), "series"
    )
    top_programmes_df = ranking.rank_top_programmes(series_df)
    top_regions_df = ranking.top_regions(series_df)
    return {
        "top_specialties_by_year": lambda: ranking.explode_ranked_history(
            top_programmes_df, ranking.PROGRAMMES_IN_REGION
        ),
        "top_specialties_matrix": lambda: ranking.build_programme_matrix(
            top_programmes_df, years=None
        ),
        "top_regions_by_year": lambda: ranking.explode_ranked_history(
            top_regions_df, ranking.REGIONS_BY_PROGRAMME
        ),
        "top_regions_matrix": lambda: ranking.build_region_matrix(
            top_regions_df, years=None
        ),
        "salary_forecast": lambda: forecast.build_forecast_table(
            series_df.filter(all_not_null(SERIES_KEY))
        ),
        "available_filters": lambda: facets.get_filter_values(
            prepare_report_rows(salaries_df)
        ),
    }


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        F.count_distinct(_region_column(report)).alias("regions"),
        F.sum(_salary_column(report)).alias("salary_total"),
    )


def _region_column(report: DataFrame) -> Column:
    if "filter_name" in report.columns:
        return F.when(F.col("filter_name") == "regions", F.col("value"))
    return F.col("region" if "region" in report.columns else "label")


def _salary_column(report: DataFrame) -> Column:
    """Return a row's salary or the sum of its pivoted year columns, or null if it has neither."""
    if "salary" in report.columns:
        return F.col("salary")
    year_cols = [F.col(name) for name, dtype in report.dtypes if dtype == "double"]
    total = sum((F.coalesce(col, F.lit(0.0)) for col in year_cols), F.lit(0.0))
    return F.when(any_of(col.isNotNull() for col in year_cols), total)

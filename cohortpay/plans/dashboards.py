"""Heat map reports with a fixed schema, for a dashboard whose layout must not change with the data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortpay.plans import reports

# Year 0 holds records with an unparseable year. Years not listed here still count towards the rankings.
LAYOUT = {"years": (0, *range(2017, 2024))}


def top_specialties_matrix(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    return reports.top_specialties_matrix(spark, data_dir, **LAYOUT | options)


def top_regions_matrix(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    return reports.top_regions_matrix(spark, data_dir, **LAYOUT | options)


def region_year_matrix(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    return reports.region_year_matrix(spark, data_dir, **LAYOUT | options)

"""Dashboard reports: rankings, heat maps and filter values.

Each report covers all regions or programmes in one job. Specifying one pushes the filter down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpay.columns import PROGRAMME_KEY, SERIES_KEY, YEAR
from cohortpay.functions.conditions import all_not_null, matches
from cohortpay.operators import facets, ranking
from cohortpay.operators.ranking import MIN_YEARS, TOP_N
from cohortpay.operators.series import (
    get_salary_rows,
    prepare_report_rows,
    build_series_summaries,
    summarize_series,
    compute_yearly_means,
)
from cohortpay.plans.inputs import read_extract

QUARTILE_ACCURACY = 1000
# Each HyperLogLog sketch has 2**12 registers, giving a standard error of 1.6%.
SKETCH_BITS = 12


def _read_salary_rows(
    spark: SparkSession, data_dir: str, **wanted: str | None
) -> DataFrame:
    return get_salary_rows(read_extract(spark, data_dir)).filter(matches(**wanted))


def _read_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_report_rows(read_extract(spark, data_dir))


def top_specialties_by_year(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_N, region: str | None = None
) -> DataFrame:
    """Return the yearly salary history of each region's top programmes, ranked by salary in its latest year."""
    ranked_df = ranking.rank_top_programmes(
        build_series_summaries(_read_salary_rows(spark, data_dir, region=region)), top_n
    )
    return ranking.explode_ranked_history(ranked_df, ranking.PROGRAMMES_IN_REGION)


def top_specialties_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    region: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build a heat map of each region's highest-paying programmes for ``years`` (default: all years)."""
    ranked_df = ranking.rank_top_programmes(
        build_series_summaries(_read_salary_rows(spark, data_dir, region=region)), top_n
    )
    return ranking.build_programme_matrix(ranked_df, years)


def top_regions_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    min_years: int = MIN_YEARS,
    university: str | None = None,
    specialty: str | None = None,
) -> DataFrame:
    """Return the yearly salary history of each programme's highest-paying regions."""
    series_df = build_series_summaries(
        _read_salary_rows(spark, data_dir, university=university, specialty=specialty)
    )
    return ranking.explode_ranked_history(
        ranking.top_regions(series_df, top_n, min_years), ranking.REGIONS_BY_PROGRAMME
    )


def top_regions_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    university: str | None = None,
    specialty: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build a heat map of each programme's highest-paying regions for ``years`` (default: all years)."""
    series_df = build_series_summaries(
        _read_salary_rows(spark, data_dir, university=university, specialty=specialty)
    )
    return ranking.build_region_matrix(ranking.top_regions(series_df, top_n), years)


def region_year_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    label: str = "region",
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build a heat map of mean salary by year, grouped by the ``label`` column (default: region)."""
    yearly_means_df = compute_yearly_means(
        _read_salary_rows(spark, data_dir).filter(all_not_null([label])), [label]
    )
    return ranking.pivot_by_year(
        summarize_series(yearly_means_df, [label]), [label], years
    )


def yearly_salary_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary of each series for every year in which it has records."""
    series_window = Window.partitionBy(*SERIES_KEY)
    return compute_yearly_means(
        _read_salary_rows(spark, data_dir).filter(all_not_null(SERIES_KEY))
    ).withColumns(
        {
            "series_years": F.count("*").over(series_window).cast("int"),
            "is_latest": F.col(YEAR) == F.max(YEAR).over(series_window),
        }
    )


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles per region and year using mergeable sketches, to show the salary spread."""
    quartiles = F.percentile_approx("salary", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    by_region_year = (
        _read_salary_rows(spark, data_dir)
        .filter(all_not_null(["region"]))
        .groupBy("region", YEAR)
    )
    return by_region_year.agg(
        F.count("*").alias("row_count"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(["p25", "p50", "p75"])
        ),
    )


def available_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted dashboard filter values for regions, specialties, universities and years."""
    return facets.get_filter_values(_read_report_rows(spark, data_dir)).orderBy(
        "filter_name", "position"
    )


def list_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions in sorted order, including those without salary data."""
    return (
        _read_report_rows(spark, data_dir)
        .select("region")
        .dropna()
        .distinct()
        .orderBy("region")
    )


def list_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct universities in sorted order, including those without salary data."""
    return (
        _read_report_rows(spark, data_dir)
        .select("university")
        .dropna()
        .distinct()
        .orderBy("university")
    )


def specialties_by_university(
    spark: SparkSession, data_dir: str, *, university: str | None = None
) -> DataFrame:
    """Return each university's specialties in sorted order."""
    report_rows_df = _read_report_rows(spark, data_dir).filter(
        matches(university=university)
    )
    return facets.get_specialties_by_university(report_rows_df).orderBy(
        "university", "position"
    )


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum graduation year, treating unparseable years as 0."""
    return _read_report_rows(spark, data_dir).agg(
        F.min(YEAR).alias("min_year"), F.max(YEAR).alias("max_year")
    )


def approx_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct university, specialty and programme counts per region using fixed-size HLL sketches."""
    columns_by_metric = {
        "universities": ["university"],
        "specialties": ["specialty"],
        "programmes": PROGRAMME_KEY,
    }
    estimates = []
    for name, columns in columns_by_metric.items():
        # Hash the values first because the sketch ignores empty strings and does not accept composite keys.
        key_hash = F.when(all_not_null(columns), F.xxhash64(*columns))
        estimates.append(
            F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, SKETCH_BITS)).alias(name)
        )
    by_region = (
        _read_report_rows(spark, data_dir)
        .filter(all_not_null(["region"]))
        .groupBy("region")
    )
    return by_region.agg(F.count("*").alias("row_count"), *estimates)

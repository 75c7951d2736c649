"""Salary trends and forecasts. All series are fitted in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.columns import SERIES_KEY, YEAR
from cohortpay.functions.conditions import all_not_null, matches
from cohortpay.operators import forecast
from cohortpay.operators.forecast import YEARS_AHEAD, validate_horizon
from cohortpay.operators.ordering import top_n_per_group
from cohortpay.operators.ranking import TOP_N, rank_top_programmes
from cohortpay.operators.series import (
    get_salary_rows,
    build_series_summaries,
    compute_yearly_means,
)
from cohortpay.plans.inputs import read_extract
from cohortpay.sources.tables import create_small_df


def _read_series_rows(
    spark: SparkSession, data_dir: str, **wanted: str | None
) -> DataFrame:
    return get_salary_rows(read_extract(spark, data_dir)).filter(
        all_not_null(SERIES_KEY) & matches(**wanted)
    )


def salary_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line of yearly mean salary on year for every series with at least two years."""
    trends = build_series_summaries(_read_series_rows(spark, data_dir)).filter(
        F.col("year_count") > 1
    )
    intercept = forecast.trend_salary_at(F.lit(0)).alias("intercept")
    return trends.select(
        *SERIES_KEY, "year_count", "first_year", "last_year", "slope", intercept, "r2"
    )


def salary_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    years_ahead: int = YEARS_AHEAD,
    region: str | None = None,
    university: str | None = None,
    specialty: str | None = None,
) -> DataFrame:
    """Return each series' yearly salaries, followed by a linear forecast with a +/-15% band."""
    df = _read_series_rows(
        spark, data_dir, region=region, university=university, specialty=specialty
    )
    return forecast.build_forecast_table(
        build_series_summaries(df, ordered=True), years_ahead
    )


def salary_forecast_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    years_ahead: int = YEARS_AHEAD,
    region: str | None = None,
    university: str | None = None,
    specialty: str | None = None,
) -> DataFrame:
    """Return each series' expected growth and goodness of fit, or the reason it has no forecast.

    A fully specified series key always returns a row, with status ``no_data`` if it has no salary data.
    """
    series = build_series_summaries(
        _read_series_rows(
            spark, data_dir, region=region, university=university, specialty=specialty
        )
    )
    if None not in (requested_key := (region, university, specialty)):
        requested_df = create_small_df(
            spark, [requested_key], ", ".join(f"{name} string" for name in SERIES_KEY)
        )
        series = requested_df.join(series, list(SERIES_KEY), "left")
    series = series.withColumn("status", forecast.forecast_status())
    return series.select(
        *SERIES_KEY, "status", *forecast.forecast_metrics(validate_horizon(years_ahead))
    )


def top_specialties_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    years_ahead: int = YEARS_AHEAD,
) -> DataFrame:
    """Return the latest and forecast salaries of each region's best-paid programmes."""
    series = build_series_summaries(get_salary_rows(read_extract(spark, data_dir)))
    return rank_top_programmes(series, top_n).select(
        "region",
        "rank",
        "specialty",
        "university",
        F.col("last_year").alias(YEAR),
        F.col("last_salary").alias("salary"),
        forecast.forecast_salary(validate_horizon(years_ahead)).alias(
            "forecast_salary"
        ),
    )


def fastest_growing_programmes(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    years_ahead: int = YEARS_AHEAD,
) -> DataFrame:
    """Return each region's programmes with the highest forecast salary growth."""
    series = build_series_summaries(_read_series_rows(spark, data_dir))
    growth_df = series.filter(
        (F.col("year_count") > 1) & (F.col("last_salary") > 0)
    ).withColumn(
        "growth_rate_percent", forecast.growth_percent(validate_horizon(years_ahead))
    )
    order_by = [F.desc("growth_rate_percent"), "specialty", "university"]
    ranked_df = top_n_per_group(growth_df, ["region"], order_by, top_n)
    return ranked_df.select(
        "region", "rank", "specialty", "university", "last_year", "growth_rate_percent"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on each series' latest year and return error metrics per region."""
    errors = forecast.compute_backtest_errors(
        compute_yearly_means(_read_series_rows(spark, data_dir))
    )
    return errors.groupBy("region").agg(
        F.count("*").alias("series_count"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg(F.abs("naive_error")).alias("naive_mae"),
        F.count_if("within_band").alias("within_band"),
    )

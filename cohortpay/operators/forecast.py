"""Column expressions and tables for linear salary forecasts, built from series summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortpay.columns import SERIES_KEY, YEAR
from cohortpay.functions.numbers import round_half_even
from cohortpay.operators.series import summarize_series

YEARS_AHEAD = 3
# The confidence band is a fixed fraction of the forecast, not a statistical interval.
CONFIDENCE_BAND_RATIO = 0.15
BAND_TOLERANCE = 1e-6


def validate_horizon(years_ahead: int) -> Column:
    if years_ahead < 1:
        raise ValueError(f"years_ahead must be at least 1, got {years_ahead}")
    return F.lit(years_ahead)


def trend_salary_at(year: Column) -> Column:
    """Return the trend line's salary in ``year``, or null for a series with a single year."""
    return F.col("mean_salary") + F.col("slope") * (year - F.col("mean_year"))


def forecast_salary(years_ahead: Column) -> Column:
    return trend_salary_at(F.col("last_year").cast("long") + years_ahead)


def growth_percent(years_ahead: Column) -> Column:
    """Return forecast growth over the latest mean as a percentage to two decimals, or null if that mean is 0."""
    return round_half_even(
        (F.try_divide(forecast_salary(years_ahead), "last_salary") - 1) * 100, 2
    )


def forecast_status() -> Column:
    """Return ``ok``, ``too_few_years``, or ``no_data`` when an outer join matched no series."""
    year_count = F.col("year_count")
    return (
        F.when(year_count.isNull(), "no_data")
        .when(year_count < 2, "too_few_years")
        .otherwise("ok")
    )


def forecast_metrics(years_ahead: Column) -> list[Column]:
    """Return the four summary metrics of a forecast, which are null unless the row's ``status`` is ``ok``."""
    metrics = {
        "growth_rate_percent": growth_percent(years_ahead),
        "r2_score": round_half_even(F.col("r2"), 3),
        "avg_salary_last_year": F.col("last_salary"),
        "avg_salary_forecast": forecast_salary(years_ahead),
    }
    return [
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in metrics.items()
    ]


def history_points() -> Column:
    """Return the yearly means as an array of chart points with null confidence bounds."""
    null_bound = F.lit(None).cast("double")
    return F.transform(
        "history",
        lambda entry: _chart_point(entry[YEAR], entry["salary"], "history", null_bound),
    )


def forecast_points(years_ahead: Column) -> Column:
    """Return chart points with confidence bounds for the forecast years, which take the type of ``years_ahead``."""
    years = F.sequence(F.col("last_year") + 1, F.col("last_year") + years_ahead)
    return F.transform(
        years,
        lambda year: _chart_point(
            year, trend_salary_at(year), "forecast", trend_salary_at(year)
        ),
    )


def _chart_point(
    year: Column, salary: Column, point_type: str, band_centre: Column
) -> Column:
    return F.struct(
        year.alias(YEAR),
        salary.alias("salary"),
        F.lit(point_type).alias("type"),
        (band_centre * (1 - CONFIDENCE_BAND_RATIO)).alias("confidence_lower"),
        (band_centre * (1 + CONFIDENCE_BAND_RATIO)).alias("confidence_upper"),
    )


def build_forecast_table(
    series_df: DataFrame, years_ahead: int = YEARS_AHEAD
) -> DataFrame:
    """Return history and forecast rows for each series with at least two years, sorted by series and year."""
    points = F.concat(history_points(), forecast_points(validate_horizon(years_ahead)))
    # Sort before exploding the points so that the long key strings are shuffled once per series, not per year.
    return (
        series_df.filter(F.col("year_count") > 1)
        .orderBy(*SERIES_KEY)
        .select(*SERIES_KEY, F.inline(points))
    )


def compute_backtest_errors(yearly_df: DataFrame) -> DataFrame:
    """Hold out each series' latest mean and predict it from earlier ones, for series with at least three years.

    Returns the series key with ``error``, ``naive_error`` (from carrying the previous mean forward) and
    ``within_band``.
    """
    holdout = F.max(F.struct(YEAR, "salary")).over(Window.partitionBy(*SERIES_KEY))
    train_df = yearly_df.withColumn("hidden", holdout).filter(
        F.col(YEAR) < F.col(f"hidden.{YEAR}")
    )
    trends_df = summarize_series(train_df, [*SERIES_KEY, "hidden"]).filter(
        F.col("year_count") > 1
    )
    prediction = trend_salary_at(F.col(f"hidden.{YEAR}"))
    actual = F.col("hidden.salary")
    return trends_df.select(
        *SERIES_KEY,
        (prediction - actual).alias("error"),
        (F.col("last_salary") - actual).alias("naive_error"),
        (
            F.abs(prediction - actual)
            <= CONFIDENCE_BAND_RATIO * F.abs(prediction) + BAND_TOLERANCE
        ).alias("within_band"),
    )

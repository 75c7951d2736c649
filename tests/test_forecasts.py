import pytest

from cohortpay.plans import forecasts, forecasts_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    write_graduates,
)


def make_series_rows(specialty, *salaries):
    return [
        ("R", "U", specialty, year, salary)
        for year, salary in enumerate(salaries, 2020)
    ]


@pytest.mark.parametrize(
    "job",
    [
        forecasts.salary_trend_lines,
        forecasts.salary_forecast,
        forecasts.salary_forecast_summary,
        forecasts.top_specialties_outlook,
        forecasts.fastest_growing_programmes,
        forecasts.forecast_backtest,
    ],
)
def test_forecast_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), getattr(forecasts_sql, job.__name__.upper()), data_dir
    )


def test_forecast_extrapolates_trend_below_zero(spark, folder):
    write_graduates(
        folder,
        [
            *make_series_rows("falling", 300.0, 100.0),
            *make_series_rows("other", 1.0, 2.0),
        ],
    )
    result = forecasts.salary_forecast(
        spark, folder, years_ahead=1, specialty="falling"
    )
    assert_same_rows(
        collect_tuples(result.drop("region", "university", "specialty")),
        [
            (2020, 300.0, "history", None, None),
            (2021, 100.0, "history", None, None),
            (2022, -100.0, "forecast", -85.0, -115.0),
        ],
    )


def test_forecast_is_sorted_by_series_and_year(spark, data_dir):
    keys = [
        row[:4] for row in collect_tuples(forecasts.salary_forecast(spark, data_dir))
    ]
    assert keys == sorted(keys)


def test_summary_handles_flat_short_zero_and_rounding_tie_series(spark, folder):
    write_graduates(
        folder,
        [
            *make_series_rows("curved", 100.0, 200.0, 600.0),
            *make_series_rows("flat", 0.1, 0.1, 0.1),
            *make_series_rows("halfway", 799.0, 800.0),
            *make_series_rows("short", 5.0),
            *make_series_rows("zero", 10.0, 0.0),
        ],
    )
    assert_same_rows(
        collect_tuples(
            forecasts.salary_forecast_summary(spark, folder, years_ahead=1).drop(
                "region", "university"
            )
        ),
        [
            ("curved", "ok", 33.33, 0.893, 600.0, 800.0),
            ("flat", "ok", 0.0, 1.0, 0.1, 0.1),
            ("halfway", "ok", 0.12, 1.0, 800.0, 801.0),
            ("short", "too_few_years", None, None, None, None),
            ("zero", "ok", None, 1.0, 0.0, -10.0),
        ],
    )


def test_backtest_holds_out_only_latest_year(spark, folder):
    write_graduates(
        folder,
        [
            *make_series_rows("tested", 100.0, 200.0, 345.0),
            *make_series_rows("too short", 1.0, 2.0),
        ],
    )
    assert_same_rows(
        collect_tuples(forecasts.forecast_backtest(spark, folder)),
        [("R", 1, 45.0, 45.0, 145.0, 1)],
    )


def test_horizon_below_one_raises(spark, data_dir):
    with pytest.raises(ValueError, match="years_ahead"):
        forecasts.salary_forecast(spark, data_dir, years_ahead=0)


def test_summary_reports_no_data_for_requested_series_without_salaries(spark, folder):
    write_graduates(folder, make_series_rows("known", 1.0, 2.0))
    for specialty, status in (("known", "ok"), ("other", "no_data")):
        summary_df = forecasts.salary_forecast_summary(
            spark, folder, region="R", university="U", specialty=specialty
        )
        assert collect_tuples(summary_df, "specialty", "status") == [
            (specialty, status)
        ]


def test_trends_outlook_and_growth_for_linear_series(spark, folder):
    single_year_row = ("R", "U", "new", 2021, 500.0)
    write_graduates(
        folder,
        [
            *make_series_rows("rising", 100.0, 200.0),
            *make_series_rows("falling", 410.0, 400.0),
            single_year_row,
        ],
    )
    assert_same_rows(
        collect_tuples(
            forecasts.salary_trend_lines(spark, folder).drop("region", "university")
        ),
        [
            ("rising", 2, 2020, 2021, 100.0, -201_900.0, 1.0),
            ("falling", 2, 2020, 2021, -10.0, 20_610.0, 1.0),
        ],
    )
    assert_same_rows(
        collect_tuples(
            forecasts.top_specialties_outlook(spark, folder),
            "rank",
            "specialty",
            "forecast_salary",
        ),
        [(1, "new", None), (2, "falling", 370.0), (3, "rising", 500.0)],
    )
    assert_same_rows(
        collect_tuples(
            forecasts.fastest_growing_programmes(spark, folder),
            "rank",
            "specialty",
            "growth_rate_percent",
        ),
        [(1, "rising", 150.0), (2, "falling", -7.5)],
    )

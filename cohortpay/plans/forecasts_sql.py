"""DuckDB SQL equivalents of the trend and forecast jobs."""

from cohortpay.plans.common_sql import round_half_even
from cohortpay.plans.reports_sql import PAID, RANKS

FITS = """
points AS (
    SELECT * FROM yearly WHERE region IS NOT NULL AND university IS NOT NULL AND specialty IS NOT NULL
),
fits AS (
    SELECT region, university, specialty, count(*)::INTEGER AS year_count, min(year) AS first_year,
           max(year) AS last_year, arg_max(salary, year) AS last_salary,
           CASE WHEN count(*) > 1 THEN regr_slope(salary, year) END AS slope,
           CASE WHEN count(*) > 1 THEN regr_intercept(salary, year) END AS intercept,
           CASE WHEN count(*) > 1 THEN regr_r2(salary, year) END AS r2
    FROM points GROUP BY region, university, specialty
),
forecast_points AS (
    SELECT region, university, specialty, year, salary, 'history' AS type,
           NULL::DOUBLE AS confidence_lower, NULL::DOUBLE AS confidence_upper
    FROM points JOIN fits USING (region, university, specialty) WHERE year_count > 1
    UNION ALL
    SELECT region, university, specialty, last_year + step AS year,
           intercept + slope * (last_year + step) AS salary, 'forecast', salary * 0.85, salary * 1.15
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM fits) WHERE year_count > 1
)"""

GROWTH = round_half_even(
    "((intercept + slope * (last_year + years_ahead)) / nullif(last_salary, 0) - 1) * 100",
    2,
)

FIGURES = f"""
CASE WHEN status = 'ok' THEN {GROWTH} END AS growth_rate_percent,
CASE WHEN status = 'ok' THEN {round_half_even("r2", 3)} END AS r2_score,
CASE WHEN status = 'ok' THEN last_salary END AS avg_salary_last_year,
CASE WHEN status = 'ok' THEN intercept + slope * (last_year + years_ahead) END AS avg_salary_forecast"""

SALARY_TREND_LINES = f"""
WITH {PAID}, {RANKS}, {FITS}
SELECT * EXCLUDE (last_salary) FROM fits WHERE year_count > 1"""

SALARY_FORECAST = f"WITH {PAID}, {RANKS}, {FITS} SELECT * FROM forecast_points"

SALARY_FORECAST_SUMMARY = f"""
WITH {PAID}, {RANKS}, {FITS}
SELECT region, university, specialty, status, {FIGURES}
FROM (SELECT *, 3 AS years_ahead, if(year_count > 1, 'ok', 'too_few_years') AS status FROM fits)"""

TOP_SPECIALTIES_OUTLOOK = f"""
WITH {PAID}, {RANKS}, {FITS}
SELECT region, rank, specialty, university, year, salary, intercept + slope * (year + 3) AS forecast_salary
FROM programme_ranks JOIN fits USING (region, university, specialty) WHERE rank <= 5"""

FASTEST_GROWING_PROGRAMMES = f"""
WITH {PAID}, {RANKS}, {FITS},
growth AS (
    SELECT *, {GROWTH} AS growth_rate_percent
    FROM (SELECT *, 3 AS years_ahead FROM fits) WHERE year_count > 1 AND last_salary > 0
)
SELECT region,
       row_number() OVER (
           PARTITION BY region ORDER BY growth_rate_percent DESC, specialty, university)::INTEGER AS rank,
       specialty, university, last_year, growth_rate_percent
FROM growth QUALIFY rank <= 5"""

FORECAST_BACKTEST = f"""
WITH {PAID}, {RANKS}, {FITS},
tested AS (
    SELECT region, last_salary AS actual, arg_max(salary, year) AS naive,
           regr_intercept(salary, year) + regr_slope(salary, year) * last_year AS prediction
    FROM points JOIN fits USING (region, university, specialty)
    WHERE year_count > 2 AND year < last_year
    GROUP BY region, university, specialty, last_year, last_salary
)
SELECT region, count(*) AS series_count, sqrt(avg((prediction - actual) ** 2)) AS rmse,
       avg(abs(prediction - actual)) AS mae, avg(abs(naive - actual)) AS naive_mae,
       count(*) FILTER (abs(prediction - actual) <= 0.15 * abs(prediction) + 1e-6) AS within_band
FROM tested GROUP BY region"""

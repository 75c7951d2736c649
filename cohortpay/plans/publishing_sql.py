"""DuckDB SQL equivalent of the control totals for the published reports."""

from cohortpay.plans.deliveries_sql import INGESTED
from cohortpay.plans.forecasts_sql import FITS
from cohortpay.plans.reports_sql import RANKS

SALARY_REPORTS_PUBLISH = f"""
WITH {INGESTED},
paid AS (
    SELECT object_name AS region, university, specialty, coalesce(year, 0) AS year,
           average_salary_norm_med AS salary
    FROM accepted WHERE salary IS NOT NULL
), {RANKS}, {FITS},
programmes AS (SELECT * FROM programme_history WHERE rank <= 5),
places AS (SELECT * FROM region_history WHERE rank <= 5 AND years >= 2)
SELECT 'top_specialties_by_year' AS report, count(*) AS row_count, count(DISTINCT region) AS regions,
       sum(salary) AS salary_total
FROM programmes
UNION ALL
SELECT 'top_specialties_matrix', count(DISTINCT (region, rank)), count(DISTINCT region), sum(salary)
FROM programmes
UNION ALL
SELECT 'top_regions_by_year', count(*), count(DISTINCT region), sum(salary) FROM places
UNION ALL
SELECT 'top_regions_matrix', count(DISTINCT (university, specialty, rank)), count(DISTINCT region),
       sum(salary)
FROM places
UNION ALL
SELECT 'salary_forecast', count(*), count(DISTINCT region), sum(salary) FROM forecast_points
UNION ALL
SELECT 'available_filters',
       count(DISTINCT object_name) + count(DISTINCT university) + count(DISTINCT specialty)
           + count(DISTINCT coalesce(year, 0)),
       count(DISTINCT object_name), NULL
FROM accepted"""

"""DuckDB SQL equivalents of the report request jobs."""

from cohortpay.plans.forecasts_sql import FIGURES, FITS
from cohortpay.plans.reports_sql import (
    AVAILABLE_FILTERS,
    PAID,
    RANKS,
    SPECIALTIES_BY_UNIVERSITY,
)

REQUESTS = """
requests AS (
    SELECT DISTINCT request_id, report, object_name AS region, university, specialty,
           coalesce(top_n, 5) AS top_n, coalesce(min_data_points, 2) AS min_years,
           coalesce(years_ahead, 3) AS years_ahead
    FROM report_requests
)"""

ANSWER_SPECIALTY_REQUESTS = f"""
WITH {PAID}, {RANKS}, {REQUESTS}
SELECT request_id, rank, h.specialty, h.university, year, salary
FROM requests JOIN programme_history h USING (region)
WHERE report = 'top_specialties' AND rank <= top_n"""

ANSWER_REGION_REQUESTS = f"""
WITH {PAID}, {RANKS}, {REQUESTS}
SELECT request_id, rank, h.region, year, salary
FROM requests JOIN region_history h USING (university, specialty)
WHERE report = 'top_regions' AND rank <= top_n AND years >= min_years"""

ANSWER_FORECAST_REQUESTS = f"""
WITH {PAID}, {RANKS}, {FITS}, {REQUESTS},
answers AS (
    SELECT *, CASE
        WHEN region IS NULL OR university IS NULL OR specialty IS NULL OR years_ahead < 1 THEN 'rejected'
        WHEN year_count IS NULL THEN 'no_data'
        WHEN year_count = 1 THEN 'too_few_years'
        ELSE 'ok' END AS status
    FROM requests LEFT JOIN fits USING (region, university, specialty) WHERE report = 'forecast'
)
SELECT request_id, years_ahead, status, {FIGURES} FROM answers"""

ANSWER_FILTER_REQUESTS = f"""
WITH due AS (
    SELECT min(request_id) AS answer_id, university, count(DISTINCT request_id) AS requests,
           unnest(if(university IS NULL, ['regions', 'specialties', 'universities', 'years'],
                     ['specialties'])) AS filter_name
    FROM report_requests WHERE report = 'filters' GROUP BY university
),
lists AS (
    SELECT NULL AS university, filter_name, position, value FROM ({AVAILABLE_FILTERS})
    UNION ALL SELECT university, 'specialties', position, specialty FROM ({SPECIALTIES_BY_UNIVERSITY})
)
SELECT due.*, coalesce(position, 0) AS position, value
FROM due LEFT JOIN lists
  ON due.university IS NOT DISTINCT FROM lists.university AND due.filter_name = lists.filter_name"""

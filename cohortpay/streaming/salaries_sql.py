"""DuckDB SQL equivalents of the final output tables of the salary streaming jobs."""

from cohortpay.plans.cleaning_sql import EXTRACT, GAPS, RECORD
from cohortpay.plans.deliveries_sql import INGESTED
from cohortpay.plans.forecasts_sql import FITS
from cohortpay.plans.reports_sql import PAID, RANKS

STREAM_SALARY_FILE_INGEST = f"WITH {INGESTED} SELECT * FROM accepted"

STREAM_DEDUPLICATE_GRADUATES = f"WITH {EXTRACT} SELECT DISTINCT {RECORD} FROM raw"

STREAM_MISSING_PROFILE = f"""
WITH {GAPS}
SELECT column_name, row_count, missing_count, 100 * missing_count / row_count AS missing_percent
FROM gaps WHERE row_count > 0"""

STREAM_TOP_SPECIALTIES = f"""
WITH {PAID}, {RANKS}
SELECT region, rank, specialty, university, year, salary FROM programme_ranks WHERE rank <= 5"""

STREAM_SALARY_FORECAST = f"""
WITH {PAID}, {RANKS}, {FITS}
SELECT region, university, specialty, year_count, last_year, last_salary AS avg_salary_last_year,
       intercept + slope * (last_year + 3) AS avg_salary_forecast
FROM fits"""

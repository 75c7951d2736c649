"""DuckDB SQL reference implementations of the profiling and cleaning jobs."""

from cohortpay.columns import (
    CATEGORICAL_COLUMNS,
    DATA_COLUMNS,
    MEASURE_COLUMNS,
    SALARY_COLUMNS,
    TARGET,
    WORK_STUDY,
)
from cohortpay.plans.common_sql import render_each, round_half_even, year
from cohortpay.plans.reports_sql import PAID, RANKS

UNION = " UNION ALL "
RECORD = render_each("{0}", (*CATEGORICAL_COLUMNS, "year", *MEASURE_COLUMNS))
NAN_TO_NULL = render_each(
    "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", MEASURE_COLUMNS
)
EXTRACT = f"raw AS (SELECT * REPLACE ({NAN_TO_NULL}) FROM graduates)"
RECORDS = f"records AS (SELECT min(row_id) AS row_id, {RECORD}, count(*) AS copies FROM raw GROUP BY ALL)"
SERIES_MEDIAN = """
CASE WHEN object_name IS NOT NULL AND university IS NOT NULL AND specialty IS NOT NULL
     THEN median({0}) OVER (PARTITION BY object_name, university, specialty) END"""


def _build_imputation_ctes(table: str) -> str:
    return f"""
by_series AS (
    SELECT *, {render_each("{0} AS given_{0}, coalesce({0}, " + SERIES_MEDIAN + ") AS series_{0}", MEASURE_COLUMNS)}
    FROM {table}
),
filled AS (
    SELECT * REPLACE (
        {render_each("coalesce(series_{0}, median(series_{0}) OVER ()) AS {0}", SALARY_COLUMNS)},
        coalesce(series_{WORK_STUDY}, 0) AS {WORK_STUDY}, {year("year")} AS year)
    FROM by_series
)"""


KEPT = f"""
{EXTRACT}, {RECORDS}, {_build_imputation_ctes("records")},
kept AS (
    SELECT * FROM filled WHERE {TARGET} > 0
    QUALIFY abs({TARGET} - avg({TARGET}) OVER ()) <= 3 * stddev_samp({TARGET}) OVER ()
)"""

CODES = render_each(
    "(dense_rank() OVER (ORDER BY coalesce(kept.{0}, 'nan')) - 1)::INTEGER AS {0}",
    CATEGORICAL_COLUMNS,
)

SALARY_CLEAN_TABLE = f"""
WITH {KEPT}
SELECT row_id, {CODES}, year, {render_each("{0}", MEASURE_COLUMNS)}, 2024 - year AS years_since_graduation FROM kept"""

FILL_COUNTS = """
SELECT 'series_filled', '{0}', count(series_{0}) - count(given_{0}) FROM filled
UNION ALL SELECT 'fallback_filled', '{0}', count({0}) - count(series_{0}) FROM filled"""
CODE_COUNTS = (
    "SELECT 'categories', '{0}', count(DISTINCT coalesce({0}, 'nan')) FROM kept"
)

CLEANING_AUDIT = f"""
WITH {KEPT},
sizes AS (
    SELECT (SELECT count(*) FROM raw) AS input_rows,
           (SELECT count(*) FROM raw) - (SELECT count(*) FROM records) AS duplicates,
           (SELECT count(*) FROM filled WHERE ({TARGET} > 0) IS NOT TRUE) AS not_positive,
           (SELECT count(*) FROM kept) AS output_rows
),
totals AS (
    SELECT *, input_rows - duplicates - not_positive - output_rows AS outliers,
           output_rows - (3 * output_rows + 9) // 10 AS train_rows,
           (output_rows - train_rows) // 2 AS val_rows, output_rows - train_rows - val_rows AS test_rows
    FROM sizes
)
SELECT step, '*' AS column_name, value FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME step VALUE value)
UNION ALL {render_each(FILL_COUNTS, MEASURE_COLUMNS, UNION)}
UNION ALL {render_each(CODE_COUNTS, CATEGORICAL_COLUMNS, UNION)}"""

CLEANED_TOP_SPECIALTIES = f"""
WITH {KEPT},
raw_ranks AS (WITH {PAID}, {RANKS} SELECT * FROM programme_ranks WHERE rank <= 5),
clean_ranks AS (
    WITH paid AS (
        SELECT object_name AS region, university, specialty, coalesce(year, 0) AS year, {TARGET} AS salary
        FROM kept
    ), {RANKS}
    SELECT * FROM programme_ranks WHERE rank <= 5
)
SELECT region, c.rank, specialty, university, c.year, c.salary, r.rank AS raw_rank
FROM clean_ranks c LEFT JOIN raw_ranks r USING (region, specialty, university)"""

GAP_COUNTS = """
SELECT '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS missing_count,
       if(typeof(any_value({0})) = 'DOUBLE', 'double', 'string') AS column_type
FROM raw"""
GAPS = f"{EXTRACT}, gaps AS ({render_each(GAP_COUNTS, DATA_COLUMNS, UNION)})"

MISSING_SUMMARY = f"""
WITH {GAPS}
SELECT max(row_count) AS row_count, count(*)::INTEGER AS column_count, sum(row_count)::BIGINT AS total_cells,
       sum(missing_count)::BIGINT AS missing_cells,
       coalesce(100 * missing_cells / nullif(total_cells, 0), 0) AS missing_percent
FROM gaps"""

MISSING_BY_COLUMN = f"""
WITH {GAPS}
SELECT column_name, missing_count,
       printf('%.2f%%', {round_half_even("100 * missing_count / row_count", 2)}) AS percent_text, column_type,
       row_number() OVER (ORDER BY missing_count DESC, column_name)::INTEGER AS position
FROM gaps WHERE missing_count > 0"""

DEDUPLICATE_GRADUATES = f"WITH {EXTRACT}, {RECORDS} SELECT * FROM records"

IMPUTE_SALARY_MEDIANS = f"""
WITH {EXTRACT}, {_build_imputation_ctes("raw")}
SELECT row_id, {render_each("{0}", SALARY_COLUMNS)},
       CASE WHEN given_{TARGET} IS NOT NULL THEN 'given' WHEN series_{TARGET} IS NOT NULL THEN 'series'
            WHEN {TARGET} IS NOT NULL THEN 'overall' ELSE 'none' END AS target_source
FROM filled"""

IMPUTE_WORK_STUDY_PERCENT = f"""
WITH {EXTRACT}
SELECT row_id, series_median, coalesce({WORK_STUDY}, series_median, 0) AS {WORK_STUDY}
FROM (SELECT *, {SERIES_MEDIAN.format(WORK_STUDY)} AS series_median FROM raw)"""

MEDIANS = """
SELECT '{0}' AS column_name, count(given_{0}) AS present_count, median(given_{0}) AS present_median,
       count(series_{0}) AS filled_count, median(series_{0}) AS filled_median
FROM by_series"""

EXACT_SALARY_MEDIANS = f"WITH {EXTRACT}, {_build_imputation_ctes('raw')} {render_each(MEDIANS, SALARY_COLUMNS, UNION)}"

SALARY_OUTLIER_FILTER = f"""
WITH {EXTRACT},
spread AS (
    SELECT row_id, {TARGET} AS salary, avg(salary) FILTER (salary > 0) OVER () AS mean,
           stddev_samp(salary) FILTER (salary > 0) OVER () AS deviation
    FROM raw
)
SELECT row_id,
       CASE WHEN salary IS NULL THEN 'missing' WHEN salary <= 0 THEN 'not_positive'
            WHEN abs(salary - mean) <= 3 * deviation THEN 'kept' ELSE 'outlier' END AS verdict,
       CASE WHEN deviation IS NOT NULL THEN greatest(0, mean - 3 * deviation) END AS lower_bound,
       mean + 3 * deviation AS upper_bound
FROM spread"""

GRADUATION_YEAR_FEATURES = f"""
SELECT row_id, coalesce(number, 0) AS year, 2024 - number AS years_since_graduation
FROM (SELECT row_id, {year("year")} AS number FROM graduates)"""

CATEGORY_VALUES = (
    "SELECT DISTINCT '{0}' AS column_name, coalesce({0}, 'nan') AS value FROM graduates"
)

CATEGORY_DICTIONARIES = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
FROM ({render_each(CATEGORY_VALUES, CATEGORICAL_COLUMNS, UNION)})"""

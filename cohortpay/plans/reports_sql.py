"""DuckDB SQL equivalents of the dashboard reports."""

from cohortpay.plans.common_sql import year

PAID = f"""
paid AS (
    SELECT object_name AS region, university, specialty, coalesce({year("year")}, 0) AS year,
           average_salary_norm_med AS salary
    FROM graduates WHERE NOT isnan(average_salary_norm_med)
)"""

RANKS = """
yearly AS (
    SELECT region, university, specialty, year, avg(salary) AS salary, count(*) AS row_count
    FROM paid GROUP BY ALL
),
programme_ranks AS (
    SELECT *, row_number() OVER (
        PARTITION BY region ORDER BY salary DESC, specialty, university)::INTEGER AS rank
    FROM (SELECT * FROM yearly QUALIFY year = max(year) OVER (PARTITION BY region))
    WHERE region IS NOT NULL AND university IS NOT NULL AND specialty IS NOT NULL
),
region_ranks AS (
    SELECT *, row_number() OVER (
        PARTITION BY university, specialty ORDER BY salary DESC, region)::INTEGER AS rank
    FROM (SELECT * FROM yearly QUALIFY year = max(year) OVER (PARTITION BY university, specialty))
    WHERE region IS NOT NULL AND university IS NOT NULL AND specialty IS NOT NULL
),
programme_history AS (
    SELECT region, specialty, university, y.year, y.salary, rank
    FROM programme_ranks JOIN yearly y USING (region, university, specialty)
),
region_history AS (
    SELECT university, specialty, region, y.year, y.salary, rank,
           count(*) OVER (PARTITION BY university, specialty, region) AS years
    FROM region_ranks JOIN yearly y USING (region, university, specialty)
)"""

YEAR_CELLS = ", ".join(
    f"max(salary) FILTER (year = {y}) AS y{y}" for y in (0, *range(2017, 2024))
)

TOP_SPECIALTIES_BY_YEAR = (
    f"WITH {PAID}, {RANKS} SELECT * FROM programme_history WHERE rank <= 5"
)

TOP_SPECIALTIES_MATRIX = f"""
WITH {PAID}, {RANKS}
SELECT region, rank, specialty || ' (' || university || ')' AS label, {YEAR_CELLS}
FROM programme_history WHERE rank <= 5 GROUP BY region, rank, label"""

TOP_REGIONS_BY_YEAR = f"""
WITH {PAID}, {RANKS}
SELECT * EXCLUDE (years) FROM region_history WHERE rank <= 5 AND years >= 2"""

TOP_REGIONS_MATRIX = f"""
WITH {PAID}, {RANKS}
SELECT university, specialty, rank, region AS label, {YEAR_CELLS}
FROM region_history WHERE rank <= 5 AND years >= 2 GROUP BY university, specialty, rank, region"""

REGION_YEAR_MATRIX = f"""
WITH {PAID}
SELECT region, {YEAR_CELLS}
FROM (SELECT region, year, avg(salary) AS salary FROM paid WHERE region IS NOT NULL GROUP BY ALL)
GROUP BY region"""

YEARLY_SALARY_MEANS = f"""
WITH {PAID}, {RANKS}
SELECT *, (count(*) OVER series)::INTEGER AS series_years, year = max(year) OVER series AS is_latest
FROM yearly WHERE region IS NOT NULL AND university IS NOT NULL AND specialty IS NOT NULL
WINDOW series AS (PARTITION BY region, university, specialty)"""

AVAILABLE_FILTERS = f"""
WITH offered AS (
    SELECT 'regions' AS filter_name, object_name AS value FROM graduates
    UNION SELECT 'specialties', specialty FROM graduates
    UNION SELECT 'universities', university FROM graduates
    UNION SELECT 'years', coalesce({year("year")}, 0)::VARCHAR FROM graduates
)
SELECT *, row_number() OVER (
    PARTITION BY filter_name
    ORDER BY CASE WHEN filter_name = 'years' THEN TRY_CAST(value AS INTEGER) END, value) AS position
FROM offered WHERE value IS NOT NULL"""

LIST_REGIONS = (
    "SELECT DISTINCT object_name AS region FROM graduates WHERE object_name IS NOT NULL"
)

LIST_UNIVERSITIES = (
    "SELECT DISTINCT university FROM graduates WHERE university IS NOT NULL"
)

SPECIALTIES_BY_UNIVERSITY = """
SELECT *, row_number() OVER (PARTITION BY university ORDER BY specialty)::INTEGER AS position
FROM (SELECT DISTINCT university, specialty FROM graduates)
WHERE university IS NOT NULL AND specialty IS NOT NULL"""

YEAR_RANGE = f"""
SELECT min(year) AS min_year, max(year) AS max_year
FROM (SELECT coalesce({year("year")}, 0) AS year FROM graduates)"""

EXACT_FILTER_COUNTS = """
SELECT object_name AS region, count(*) AS row_count, count(DISTINCT university) AS universities,
       count(DISTINCT specialty) AS specialties,
       count(DISTINCT (university, specialty))
           FILTER (university IS NOT NULL AND specialty IS NOT NULL) AS programmes
FROM graduates WHERE object_name IS NOT NULL GROUP BY ALL"""

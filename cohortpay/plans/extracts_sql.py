"""DuckDB SQL reference implementation of the extract load job."""

from cohortpay.plans.deliveries_sql import DATA, INGESTED

SALARY_EXTRACT_LOAD = f"""
WITH counted AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes) % 2 = 0 AS starts
    FROM extract_lines
),
salary_lines AS (
    SELECT file_name, min(line_no) AS line_no, count(*) AS line_count,
           string_agg(line, chr(10) ORDER BY line_no) AS line
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY file_name ORDER BY line_no) AS record
          FROM counted)
    GROUP BY file_name, record
),
{INGESTED}
SELECT regexp_replace(file_name, '/?[^/]*$', '') AS extract_name, file_name, line_no, line_count,
       status, {DATA}
FROM ingested JOIN salary_lines USING (file_name, line_no)"""

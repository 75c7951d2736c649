"""DuckDB SQL reference implementations of the jobs that process delivered files."""

from cohortpay.columns import (
    CATEGORICAL_COLUMNS,
    DATA_COLUMNS,
    MEASURE_COLUMNS,
    SALARY_COLUMNS,
    TARGET,
    TEXT_COLUMNS,
)
from cohortpay.plans.cleaning_sql import CATEGORY_DICTIONARIES, EXTRACT, RECORD
from cohortpay.plans.common_sql import DECIMAL_PATTERN, render_each, parse_number, year

DATA = render_each("{0}", DATA_COLUMNS)
QUOTED = '"(?:[^"]|"")*"'
TEXTS = render_each("fields[list_position(names, '{0}')] AS {0}", DATA_COLUMNS)
BAD_NUMBER = " OR ".join(
    f"({name} IS NOT NULL AND {parse_number(name)} IS NULL)" for name in MEASURE_COLUMNS
)
TYPED = {
    **{name: name for name in TEXT_COLUMNS},
    "year": year("year"),
    **{name: parse_number(name) for name in MEASURE_COLUMNS},
}
SHOWN = ", ".join(
    f"CASE WHEN status = 'ok' THEN {expr} END AS {name}" for name, expr in TYPED.items()
)

INGESTED = rf"""
split_lines AS (
    SELECT file_name, line_no, rtrim(ltrim(line, chr(65279)), chr(13)) AS text,
           [if(regexp_full_match(field, '{QUOTED}'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ';', '({QUOTED}|[^;]*);', 1)] AS cells
    FROM salary_lines WHERE text <> ''
),
headers AS (
    SELECT file_name, min(line_no) AS header_line, arg_min(cells, line_no) AS names
    FROM split_lines GROUP BY file_name
),
bound AS (
    SELECT *, [if(cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, cell)
               FOR cell IN cells] AS fields
    FROM split_lines JOIN headers USING (file_name) WHERE line_no > header_line
),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN len(regexp_extract_all(text, '"')) & 1 = 1 THEN 'open_quote'
                   WHEN len(fields) > len(names) THEN 'extra_fields'
                   WHEN {BAD_NUMBER} THEN 'bad_number' ELSE 'ok' END AS status
    FROM (SELECT *, {TEXTS} FROM bound)
),
ingested AS (SELECT file_name, line_no, status, {SHOWN} FROM checked),
accepted AS (SELECT * EXCLUDE (status) FROM ingested WHERE status = 'ok')"""

SALARY_CSV_INGEST = f"WITH {INGESTED} SELECT * FROM ingested"

DELIVERY_QUALITY_REPORT = f"""
WITH {INGESTED},
counts AS (
    SELECT file_name, count(status) AS data_lines, count(*) FILTER (status = 'ok') AS accepted_lines,
           count(DISTINCT ({RECORD})) FILTER (status = 'ok') AS records,
           15 * accepted_lines - ({render_each("count({0})", DATA_COLUMNS, " + ")}) AS missing_cells,
           accepted_lines - count({TARGET}) AS missing_targets
    FROM (SELECT DISTINCT file_name FROM salary_lines) LEFT JOIN ingested USING (file_name)
    GROUP BY file_name
)
SELECT file_name, data_lines, accepted_lines, data_lines - accepted_lines AS rejected_lines,
       accepted_lines - records AS duplicate_lines, missing_cells,
       coalesce(100 * missing_cells / nullif(15 * accepted_lines, 0), 0) AS missing_percent, missing_targets
FROM counts"""

DELIVERY_FEATURE_COLUMNS = f"""
WITH {INGESTED},
named AS (
    SELECT DISTINCT file_name, column_name, list_position(names, column_name) AS position
    FROM (SELECT *, unnest(names) AS column_name FROM headers)
),
inferred AS (
    SELECT file_name, column_name, position,
           CASE WHEN count(fields[position]) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(fields[position], ' *[+-]?[0-9]+ *')) THEN 'integer'
                WHEN bool_and(regexp_full_match(fields[position], '{DECIMAL_PATTERN}')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM named LEFT JOIN (SELECT file_name, fields FROM checked WHERE status = 'ok') USING (file_name)
    GROUP BY file_name, column_name, position
)
SELECT *, CASE WHEN column_name IN ('oktmo', 'okato') THEN 'identifier'
               WHEN column_name = '{TARGET}' THEN 'target'
               WHEN column_name IN {SALARY_COLUMNS} THEN 'other_salary'
               WHEN column_name IN {CATEGORICAL_COLUMNS} THEN 'category'
               WHEN inferred_type = 'string' THEN 'dropped' ELSE 'numeric' END AS role
FROM inferred"""

LOOKUP = "LEFT JOIN dictionaries d{1} ON d{1}.column_name = '{0}' AND d{1}.value = coalesce(a.{0}, 'nan')"
CODE = "coalesce(d{1}.code, (SELECT count(*) FROM dictionaries WHERE column_name = '{0}'))::INTEGER AS {0}"

ENCODE_DELIVERED_ROWS = f"""
WITH {INGESTED}, dictionaries AS ({CATEGORY_DICTIONARIES})
SELECT file_name, line_no, {render_each(CODE, CATEGORICAL_COLUMNS)},
       {render_each("(d{1}.code IS NULL)::INTEGER", CATEGORICAL_COLUMNS, " + ")} AS unseen_categories
FROM accepted a {render_each(LOOKUP, CATEGORICAL_COLUMNS, " ")}"""

FIGURE = ("object_name", "university", "specialty", "education_level", "gender", "year")
SAME_FIGURE = render_each("w.{0} IS NOT DISTINCT FROM g.{0}", FIGURE, " AND ")

SALARY_DELIVERY_MERGE = f"""
WITH {INGESTED}, {EXTRACT},
typed AS (SELECT * REPLACE ({year("year")} AS year) FROM raw),
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY {render_each("{0}", FIGURE)} ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT file_name AS source, line_no AS source_row,
       if(EXISTS (SELECT 1 FROM typed g WHERE {SAME_FIGURE}), 'updated', 'inserted') AS action, {DATA}
FROM winners w
UNION ALL
SELECT 'graduates', row_id, 'kept', {DATA}
FROM typed g WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE {SAME_FIGURE})"""

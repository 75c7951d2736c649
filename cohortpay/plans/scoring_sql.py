"""DuckDB SQL equivalents of the scoring jobs."""

from cohortpay.plans.classifiers_sql import (
    TEST_PREDICTION_CTES,
    build_bayes_prediction_ctes,
)
from cohortpay.plans.common_sql import parse_json_number, parse_json_number_array

CLASS_NAME = """
CASE prediction WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica'
     ELSE if(prediction IS NULL, NULL, 'unknown') END"""
USABLE = "len(numbers) = 4 AND list_count(numbers) = 4"
MEASUREMENTS = ", ".join(
    parse_json_number(f"""x -> '$."{key}"'""") + f" AS f{key}" for key in range(4)
)

CASES = f"""
cases AS (
    SELECT *, CASE WHEN json_valid(content) THEN content END::JSON AS document,
           json_extract(document, '$.X[*]') AS xs, json_extract(document, '$.y[*]') AS ys
    FROM case_files WHERE ends_with(file_name, '.json')
),
case_records AS (
    SELECT file_name, position::INTEGER AS position, {MEASUREMENTS},
           CASE WHEN json_type(y -> '$."0"') = 'VARCHAR' THEN y ->> '$."0"' END AS species
    FROM (SELECT file_name, unnest(xs) AS x, unnest(ys) AS y, unnest(range(len(xs))) AS position FROM cases)
    QUALIFY bool_and(f0 + f1 + f2 + f3 IS NOT NULL AND species IS NOT NULL) OVER (PARTITION BY file_name)
)"""

CASE_ANSWERS = f"""
{CASES},
{build_bayes_prediction_ctes("SELECT position || ':' || file_name AS key, [f0, f1, f2, f3] AS numbers FROM case_records")},
case_answers AS (SELECT * FROM case_records JOIN answers ON key = position || ':' || file_name)"""

CALL_ANSWERS = f"""
calls AS (SELECT DISTINCT *, {parse_json_number_array("body", "$.features")} AS numbers FROM predict_requests),
{build_bayes_prediction_ctes(f"SELECT request_id AS key, numbers FROM calls WHERE {USABLE}")}"""

LOGGED = f"logged AS (SELECT *, {parse_json_number_array('input_features', '$')} AS numbers FROM predictions)"

CLASSIFIER_SMOKE_TEST = f"""
WITH {TEST_PREDICTION_CTES}
SELECT 'GNB' AS model_name, count(*) AS test_rows, count(*) FILTER (predicted = species) AS correct,
       correct / nullif(test_rows, 0) AS accuracy
FROM samples JOIN answers ON key = sample_id"""

CASE_FILES_FLATTEN = f"WITH {CASES} SELECT * FROM case_records"

SCORE_CASE_FILES = f"""
WITH {CASE_ANSWERS},
scores AS (
    SELECT file_name, count(*)::INTEGER AS records, avg((predicted = species)::INTEGER) AS score
    FROM case_answers GROUP BY file_name
)
SELECT file_name, if(records IS NULL, 'invalid', 'scored') AS status, 'GNB' AS model_name, records, score,
       CASE WHEN records IS NOT NULL
            THEN 'exp_' || file_name[:6] || strftime(received_at, '_%Y_%m_%d_%H_%M_%S') END AS experiment_id
FROM cases LEFT JOIN scores USING (file_name)"""

CLASSIFIER_CONFUSION = f"""
WITH {CASE_ANSWERS}
SELECT species, predicted, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY species) AS share
FROM case_answers GROUP BY species, predicted"""

SCORE_PREDICTION_REQUESTS = f"""
WITH {CALL_ANSWERS},
saved AS (SELECT *, '1.0' AS model_version FROM answers WHERE key NOT IN (SELECT id FROM predictions))
SELECT request_id, received_at, user_id,
       CASE WHEN request_id IN (SELECT id FROM predictions) THEN 'already_logged'
            WHEN key IS NULL THEN 'rejected' ELSE 'saved' END AS status,
       prediction, {CLASS_NAME} AS class_name, confidence, model_version
FROM calls LEFT JOIN saved ON key = request_id"""

RESCORE_PREDICTION_LOG = f"""
WITH {LOGGED}, {build_bayes_prediction_ctes(f"SELECT id AS key, numbers FROM logged WHERE {USABLE}")}
SELECT id, l.prediction AS old_prediction, a.prediction AS new_prediction, a.confidence AS new_confidence,
       a.prediction <> l.prediction AS changed
FROM logged l LEFT JOIN answers a ON key = id"""

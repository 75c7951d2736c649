"""DuckDB SQL equivalents of the record table jobs."""

from cohortpay.plans.common_sql import parse_number
from cohortpay.plans.samples_sql import SAMPLES
from cohortpay.plans.scoring_sql import CLASS_NAME, LOGGED, USABLE

RECORD_TABLES_INIT = """
SELECT 'predictions' AS table_name, false AS created, count(*) AS row_count,
       'id,logged_at,input_features,prediction,confidence,model_version,user_id' AS column_names
FROM predictions
UNION ALL
SELECT 'model_metrics', false, count(*), 'id,logged_at,metric_name,metric_value,model_version'
FROM model_metrics
UNION ALL
SELECT 'training_data', true, 0, 'id,logged_at,features,target,dataset_type'"""

TRAINING_DATA_WITHOUT_JSON = f"""
WITH {SAMPLES}
SELECT sample_id AS id, dataset_type, f0, f1, f2, f3,
       (dense_rank() OVER (ORDER BY species) - 1)::INTEGER AS target
FROM samples WHERE dataset_type IN ('train', 'val')"""

METRIC_POSTS_CTE = f"""
posted AS (
    SELECT DISTINCT post_id, received_at, metric_name, {parse_number("metric_value")} AS reading,
           coalesce(model_version, '1.0') AS model_version
    FROM metric_posts WHERE metric_name IS NOT NULL AND reading IS NOT NULL
)"""

METRIC_APPEND = f"""
WITH {METRIC_POSTS_CTE}
SELECT *, false AS appended FROM model_metrics
UNION ALL SELECT *, true FROM posted WHERE post_id NOT IN (SELECT id FROM model_metrics)"""

METRIC_HISTORY = """
SELECT metric_name,
       row_number() OVER (
           PARTITION BY metric_name ORDER BY logged_at DESC NULLS LAST, id DESC)::INTEGER AS position,
       id, logged_at, metric_value
FROM model_metrics QUALIFY position <= 100"""

METRIC_VERSION_SUMMARY = """
SELECT metric_name, coalesce(model_version, '1.0') AS model_version, count(*) AS readings,
       avg(metric_value) AS mean_value, min(metric_value) AS min_value, max(metric_value) AS max_value,
       first(metric_value ORDER BY logged_at DESC NULLS LAST, id DESC) AS latest_value,
       max(logged_at) AS latest_at
FROM model_metrics WHERE isfinite(metric_value) GROUP BY 1, 2"""

MODEL_REGISTRY_UPSERT = """
SELECT model_name, save_id, saved_at, model_path, params FROM model_saves
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, save_id DESC) = 1"""

PREDICTION_LOG_DECODE = f"""
WITH {LOGGED}
SELECT id, CASE WHEN list_count(numbers) = len(numbers) THEN numbers END AS features,
       len(features)::INTEGER AS feature_count, {CLASS_NAME} AS class_name
FROM logged"""

PREDICTION_FEATURE_DRIFT = f"""
WITH {LOGGED},
scales AS (
    SELECT feature, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS scale
    FROM (UNPIVOT sample_features ON f0, f1, f2, f3 INTO NAME feature VALUE x)
    WHERE dataset_type = 'train' AND isfinite(x) GROUP BY feature
),
inputs AS (
    SELECT logged_at::DATE AS log_date, unnest(['f0', 'f1', 'f2', 'f3']) AS feature, unnest(numbers) AS x
    FROM logged WHERE logged_at IS NOT NULL AND {USABLE}
)
SELECT log_date, feature, count(*) AS records, avg((x - mean) / scale) AS mean_z,
       stddev_pop((x - mean) / scale) AS deviation_z
FROM inputs LEFT JOIN scales USING (feature) GROUP BY log_date, feature"""

PREDICTION_DATABASE_EXPORT = "SELECT * FROM predictions"

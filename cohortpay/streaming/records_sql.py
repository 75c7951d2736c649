"""DuckDB SQL equivalents of the final output tables of the record streaming jobs."""

from cohortpay.plans.records_sql import METRIC_POSTS_CTE
from cohortpay.plans.scoring_sql import CALL_ANSWERS, CLASS_NAME

SCORED_LOG_WITH_ARRAYS = f"""
WITH {CALL_ANSWERS}
SELECT request_id AS id, received_at AS logged_at, numbers AS input_features, prediction, confidence,
       '1.0' AS model_version, user_id
FROM calls JOIN answers ON key = request_id"""

STREAM_PREDICTION_HOURLY = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, {CLASS_NAME} AS class_name, count(*) AS calls,
       avg(confidence) AS mean_confidence
FROM predictions WHERE logged_at IS NOT NULL GROUP BY ALL"""

STREAM_METRIC_HISTORY = f"""
WITH {METRIC_POSTS_CTE}
SELECT metric_name,
       row_number() OVER (
           PARTITION BY metric_name ORDER BY received_at DESC, post_id DESC)::INTEGER AS position,
       post_id, received_at, reading AS metric_value, model_version
FROM posted QUALIFY position <= 100"""

"""DuckDB SQL equivalents of the sample preparation jobs."""

from cohortpay.columns import FEATURE_COLUMNS
from cohortpay.plans.common_sql import render_each

ALIGN_FEATURES_LABELS = f"""
SELECT sample_id,
       CASE WHEN l.sample_id IS NULL THEN 'no_label' WHEN f.sample_id IS NULL THEN 'no_features'
            ELSE 'paired' END AS status,
       dataset_type, {render_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", FEATURE_COLUMNS)}, species
FROM sample_features f FULL JOIN sample_labels l USING (sample_id)"""

STANDARDISED = """
({0} - avg({0}) FILTER (dataset_type = 'train') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (dataset_type = 'train') OVER (), 0), 1) AS {0}"""

STANDARDIZE_SAMPLES = f"""
SELECT sample_id, dataset_type, {render_each(STANDARDISED, FEATURE_COLUMNS)}
FROM (
    SELECT * REPLACE ({render_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", FEATURE_COLUMNS)}) FROM sample_features
)"""

SAMPLES = f"""
samples AS (
    SELECT *, [f0, f1, f2, f3] AS numbers FROM sample_features JOIN sample_labels USING (sample_id)
    WHERE {render_each("isfinite({0})", FEATURE_COLUMNS, " AND ")} AND species IS NOT NULL
)"""

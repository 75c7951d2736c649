"""DuckDB SQL reference implementation of Gaussian naive Bayes."""

from cohortpay.plans.samples_sql import SAMPLES


def build_bayes_prediction_ctes(input_query: str) -> str:
    """Build CTEs ending in ``answers`` for a query that returns a unique ``key`` and four ``numbers``."""
    return f"""
{SAMPLES},
training AS (
    SELECT species, unnest(numbers) AS x, unnest([0, 1, 2, 3]) AS feature
    FROM samples WHERE dataset_type = 'train'
),
scales AS (SELECT feature, coalesce(nullif(var_pop(x), 0), 1) AS unit FROM training GROUP BY feature),
bayes AS (
    SELECT species, feature, count(*) AS size, avg(x) AS mean, var_pop(x) + 1e-9 * max(unit) AS variance,
           (dense_rank() OVER (ORDER BY species) - 1)::INTEGER AS class
    FROM training JOIN scales USING (feature) GROUP BY species, feature
),
terms AS (
    SELECT *, ln(variance) + (x - mean) ** 2 / variance AS term,
           term - min(term) OVER (PARTITION BY key, feature) AS excess
    FROM (SELECT key, unnest(numbers) AS x, unnest([0, 1, 2, 3]) AS feature FROM ({input_query}))
    JOIN bayes USING (feature)
),
logits AS (SELECT key, species, class, ln(max(size)) - sum(excess) / 2 AS logit FROM terms GROUP BY ALL),
answers AS (
    SELECT key, min(class) FILTER (gap = 0) AS prediction, min(species) FILTER (gap = 0) AS predicted,
           1 / sum(exp(gap)) AS confidence
    FROM (SELECT *, logit - max(logit) OVER (PARTITION BY key) AS gap FROM logits) GROUP BY key
)"""


TEST_PREDICTION_CTES = build_bayes_prediction_ctes(
    "SELECT sample_id AS key, numbers FROM samples WHERE dataset_type = 'test'"
)

GAUSSIAN_NB_CLASSIFIER = f"""
WITH {TEST_PREDICTION_CTES}
SELECT sample_id, species, predicted, confidence FROM samples JOIN answers ON key = sample_id"""

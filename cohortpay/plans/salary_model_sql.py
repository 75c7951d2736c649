"""DuckDB SQL equivalent of the regression metrics."""

REGRESSION_METRICS = """
SELECT count(*) AS row_count, avg(error * error) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN var_pop(target) = 0 THEN (mse = 0)::DOUBLE ELSE 1 - mse / var_pop(target) END AS r2
FROM (
    SELECT average_salary_norm_med AS target, average_salary_fact_med - target AS error
    FROM graduates WHERE isfinite(average_salary_fact_med) AND isfinite(target)
)"""

"""DuckDB SQL for the evaluation metrics that do not require a trained model."""

from roundstats.plans.inputs_sql import POSITIONS, TRAINING_APPEARANCES_CTES

BASELINE_R2_SQL = f"""
WITH {TRAINING_APPEARANCES_CTES},
errors AS (SELECT posicao_id, pontos_num, pontos_num - media_num AS error FROM appearances WHERE error IS NOT NULL)
SELECT scope, count(*) AS n,
    CASE WHEN min(pontos_num) < max(pontos_num) THEN 1 - sum(error * error) / (var_pop(pontos_num) * count(*))
        ELSE bool_and(error = 0)::DOUBLE END AS r2,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM (SELECT 'all' AS scope, * FROM errors UNION ALL SELECT posicao_id, * FROM errors WHERE posicao_id IN {POSITIONS})
GROUP BY scope
"""

"""DuckDB SQL for the expected output of the panel streams once all input has been processed."""

from roundstats.plans.inputs_sql import (
    LATEST_ROWS_CTE,
    POSITIONS,
    build_played_rows_sql,
)
from roundstats.plans.statistics_sql import LINEAR_FIT_EXPRS
from roundstats.plans.value_sql import VALUE_RANKING_SQL

STREAM_LATEST_ROUNDS_SQL = f"""
WITH {LATEST_ROWS_CTE},
deliveries AS (SELECT year, rodada_id, atleta_id, count(*) AS n_deliveries FROM player_rounds GROUP BY ALL)
SELECT year, rodada_id, atleta_id, row_id, published_at, preco_num, pontos_num, entrou_em_campo, n_deliveries
FROM latest_lines JOIN deliveries USING (year, rodada_id, atleta_id)
"""

STREAM_VALUE_RANKING_SQL = VALUE_RANKING_SQL

STREAM_POSITION_FITS_SQL = f"""
WITH points AS (
    SELECT year, posicao_id, preco_inicial AS x, pontos_num AS y FROM {build_played_rows_sql("player_rounds")}
    WHERE posicao_id IN {POSITIONS} AND x IS NOT NULL AND y IS NOT NULL)
SELECT year, posicao_id, count(*) AS n, {LINEAR_FIT_EXPRS} FROM points GROUP BY ALL
"""

"""DuckDB reference SQL for the panel jobs."""

from roundstats.plans.inputs_sql import LATEST_ROWS_CTE, build_finite_rows_sql

_FEED_SELECT_LIST = """year, apelido, atleta_id, rodada_id, clube_id, posicao_id, preco_num, variacao_num, media_num,
    jogos_num, pontos_num, entrou_em_campo"""

UPSERT_CURRENT_ROUND_SQL = f"""
WITH {LATEST_ROWS_CTE},
newest AS (
    SELECT *, 2024 AS year FROM {build_finite_rows_sql("current_round")} WHERE rodada_id IS NOT NULL AND atleta_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY rodada_id, atleta_id))
SELECT {_FEED_SELECT_LIST}, 'kept' AS action FROM latest_lines ANTI JOIN newest USING (year, rodada_id, atleta_id)
UNION ALL SELECT {_FEED_SELECT_LIST}, 'updated' FROM newest SEMI JOIN latest_lines USING (year, rodada_id, atleta_id)
UNION ALL SELECT {_FEED_SELECT_LIST}, 'inserted' FROM newest ANTI JOIN latest_lines USING (year, rodada_id, atleta_id)
"""

REPEATED_ROUND_KEYS_SQL = f"""
SELECT year, rodada_id, atleta_id, count(*) AS n_rows,
    count(DISTINCT (apelido, clube_id, posicao_id, status_id, preco_num, variacao_num, media_num, jogos_num,
        pontos_num, entrou_em_campo)) AS n_versions,
    min(published_at) AS first_published, max(published_at) AS last_published,
    last(row_id ORDER BY published_at, row_id) AS latest_row_id
FROM {build_finite_rows_sql("player_rounds")} WHERE rodada_id IS NOT NULL AND atleta_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

PRICE_CONTINUITY_BREAKS_SQL = f"""
WITH {LATEST_ROWS_CTE}
SELECT a.year, a.rodada_id, a.atleta_id, a.preco_num - a.variacao_num AS preco_inicial,
    b.preco_num AS previous_price, preco_inicial - previous_price AS gap
FROM latest_lines a JOIN latest_lines b
    ON a.year = b.year AND a.atleta_id = b.atleta_id AND a.rodada_id = b.rodada_id + 1
WHERE abs(gap) > 0.005
"""

FREQUENT_NICKNAMES_SQL = """
SELECT apelido, count(*) AS n_rows, (SELECT count(apelido) FROM player_rounds) AS n_total
FROM player_rounds WHERE apelido IS NOT NULL
GROUP BY apelido HAVING 200 * count(*) >= (SELECT count(apelido) FROM player_rounds)
"""

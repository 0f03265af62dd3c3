"""DuckDB SQL equivalents of the curation jobs."""

from roundstats.plans.inputs_sql import (
    REPORT_APPEARANCES_CTES,
    TRAINING_APPEARANCES_CTES,
    build_curation_ctes,
)

CURATE_APPEARANCES_SQL = f"WITH {TRAINING_APPEARANCES_CTES} SELECT * FROM appearances"

CURATION_REJECTS_SQL = f"""
WITH {TRAINING_APPEARANCES_CTES}, current AS (FROM player_rounds WHERE year = 2024)
SELECT row_id, year, apelido, atleta_id, clube_id, CASE
    WHEN NOT EXISTS (FROM current c WHERE c.clube_id IS NOT DISTINCT FROM p.clube_id) THEN 'club_not_current'
    WHEN NOT EXISTS (FROM current c WHERE c.apelido IS NOT DISTINCT FROM p.apelido) THEN 'player_not_current'
    WHEN NOT entrou_em_campo THEN 'not_played'
    WHEN entrou_em_campo IS NULL THEN 'flag_missing'
    ELSE 'zero_mean' END AS reason
FROM appearances_lines p ANTI JOIN appearances USING (row_id)
"""

CURATION_FUNNEL_SQL = f"""
WITH rejects AS ({CURATION_REJECTS_SQL}),
seasons AS (SELECT year, count(*) AS n_lines FROM player_rounds WHERE year BETWEEN 2022 AND 2024 GROUP BY ALL),
rules(step, reason) AS (
    VALUES (1, 'club_not_current'), (2, 'player_not_current'), (3, 'not_played'), (4, 'flag_missing'),
        (5, 'zero_mean')),
steps AS (
    SELECT year, step, reason, n_lines, count(row_id) AS n_dropped
    FROM (FROM seasons, rules) LEFT JOIN rejects USING (year, reason) GROUP BY ALL)
SELECT year, step, reason, n_dropped,
    (n_lines - sum(n_dropped) OVER (PARTITION BY year ORDER BY step))::BIGINT AS n_left, n_left / n_lines AS share_left
FROM steps
"""

CURRENT_KEYS_SQL = """
SELECT kind, value, count(*) FILTER (year = 2024) AS current_rows, count(*) FILTER (year < 2024) AS earlier_rows
FROM (SELECT 'apelido' AS kind, apelido AS value, year FROM player_rounds
      UNION ALL SELECT 'clube_id', clube_id::VARCHAR, year FROM player_rounds)
GROUP BY ALL HAVING current_rows > 0
"""

PLAYER_NUMERIC_MEANS_SQL = f"""
WITH {TRAINING_APPEARANCES_CTES}
SELECT apelido, atleta_id, count(*) AS n_rows, avg(rodada_id) AS mean_rodada_id,
    avg(variacao_num) AS mean_variacao_num, avg(media_num) AS mean_media_num, avg(pontos_num) AS mean_pontos_num,
    avg(preco_inicial) AS mean_preco_inicial, avg(benefit_ratio) AS mean_benefit_ratio, zero_mean
FROM appearances_candidates WHERE apelido IS NOT NULL AND atleta_id IS NOT NULL GROUP BY ALL
"""

REGULAR_APPEARANCES_SQL = f"""
WITH {REPORT_APPEARANCES_CTES}
SELECT row_id, apelido, atleta_id, pontos_num, benefit_ratio, count(*) OVER (PARTITION BY apelido) AS appearances
FROM appearances a WHERE apelido IS NOT NULL QUALIFY appearances > 15
"""

PROFILE_COLUMNS_SQL = f"""
WITH {REPORT_APPEARANCES_CTES}
SELECT unnest(range(10))::INT AS column_no,
    unnest(['apelido', 'atleta_id', 'rodada_id', 'clube_id', 'posicao_id', 'variacao_num', 'media_num', 'pontos_num',
        'preco_inicial', 'benefit_ratio']) AS column_name,
    unnest(['string', 'bigint', 'bigint', 'bigint', 'string', 'double', 'double', 'double', 'double', 'double'])
        AS data_type,
    count(*) AS n_rows,
    unnest([count(apelido), count(atleta_id), count(rodada_id), count(clube_id), count(posicao_id),
        count(variacao_num), count(media_num), count(pontos_num), count(preco_inicial), count(benefit_ratio)])
        AS non_null
FROM appearances
"""

_ROWS_PUBLISHED_BEFORE = (
    "FROM player_rounds WHERE year BETWEEN 2022 AND 2024 AND published_at <"
)

REFRESH_CURATED_TABLE_SQL = f"""
WITH {build_curation_ctes(f"{_ROWS_PUBLISHED_BEFORE} '2024-04-13'", "first")}, {build_curation_ctes(f"{_ROWS_PUBLISHED_BEFORE} '2024-05-01'", "second")},
{TRAINING_APPEARANCES_CTES},
after AS (SELECT 1 AS run_no, * FROM first UNION ALL SELECT 2, * FROM second UNION ALL SELECT 3, * FROM appearances),
before AS (SELECT * REPLACE (run_no + 1 AS run_no) FROM after WHERE run_no < 3)
SELECT run_no, row_id, change, year, apelido, atleta_id, benefit_ratio FROM (
    SELECT *, 'added' AS change FROM after ANTI JOIN before USING (run_no, row_id)
    UNION ALL SELECT *, 'removed' FROM before ANTI JOIN after USING (run_no, row_id))
"""

"""DuckDB SQL equivalents of the value jobs."""

from roundstats.plans.inputs_sql import (
    POSITIONS,
    REPORT_APPEARANCES_CTES,
    normalized,
    build_played_rows_sql,
)
from roundstats.plans.statistics_sql import LINEAR_FIT_EXPRS

_MEAN_AGGREGATES = "count(*) AS appearances, avg(benefit_ratio) AS benefit_ratio, avg(pontos_num) AS pontos_num"
_ORDER_BY_VALUE = "ORDER BY round(benefit_ratio, 9) DESC NULLS LAST"
_NICKNAME_CTES = f"""{REPORT_APPEARANCES_CTES},
nicknames AS (SELECT apelido, {_MEAN_AGGREGATES} FROM appearances a WHERE apelido IS NOT NULL GROUP BY ALL)"""

VALUE_RANKING_SQL = f"""
WITH {_NICKNAME_CTES}
SELECT row_number() OVER ({_ORDER_BY_VALUE}, apelido)::INT AS rank, * FROM nicknames
WHERE appearances > 15 QUALIFY rank <= 20
"""

VALUE_LEADERBOARD_SQL = f"""
WITH {_NICKNAME_CTES}
SELECT row_number() OVER ({_ORDER_BY_VALUE}, apelido) AS rank, *, appearances > 15 AS regular FROM nicknames
"""

VALUE_RANKING_BY_POSITION_SQL = f"""
WITH {REPORT_APPEARANCES_CTES},
athletes AS (
    SELECT posicao_id, atleta_id, last(apelido ORDER BY row_id) FILTER (apelido IS NOT NULL) AS apelido, {_MEAN_AGGREGATES}
    FROM appearances a WHERE atleta_id IS NOT NULL AND posicao_id IN {POSITIONS} GROUP BY 1, 2 HAVING count(*) > 15)
SELECT posicao_id, row_number() OVER (PARTITION BY posicao_id {_ORDER_BY_VALUE}, atleta_id)::INT AS rank,
    * EXCLUDE posicao_id
FROM athletes QUALIFY rank <= 20
"""

VALUE_RANKING_BY_ROUND_SQL = f"""
WITH {REPORT_APPEARANCES_CTES},
rounds AS (SELECT DISTINCT rodada_id AS after_round FROM appearances WHERE year = 2024 AND rodada_id IS NOT NULL),
standings AS (
    SELECT after_round, apelido, {_MEAN_AGGREGATES} FROM rounds JOIN appearances a ON year = 2023 OR rodada_id <= after_round
    WHERE apelido IS NOT NULL GROUP BY ALL HAVING count(*) > 15)
SELECT after_round, row_number() OVER (PARTITION BY after_round {_ORDER_BY_VALUE}, apelido)::INT AS rank,
    apelido, appearances, benefit_ratio
FROM standings QUALIFY rank <= 20
"""

VALUE_PICK_BACKTEST_SQL = f"""
WITH rounds AS (
    SELECT DISTINCT rodada_id AS tested FROM player_rounds WHERE year = 2024 AND rodada_id BETWEEN 2 AND 38),
known AS (FROM rounds JOIN player_rounds ON year = 2023 OR year = 2024 AND rodada_id < tested),
spellings AS (SELECT apelido, {normalized("apelido")} AS plain FROM (SELECT DISTINCT apelido FROM player_rounds)),
curated AS (
    SELECT p.* REPLACE (plain AS apelido) FROM {build_played_rows_sql("known")} p JOIN spellings USING (apelido)
    WHERE EXISTS (FROM known c WHERE c.tested = p.tested AND c.year = 2024 AND c.apelido = p.apelido)
      AND EXISTS (
        FROM known c WHERE c.tested = p.tested AND c.year = 2024 AND c.clube_id IS NOT DISTINCT FROM p.clube_id)
    QUALIFY atleta_id IS NULL
        OR sum(media_num::DECIMAL(38, 10)) OVER (PARTITION BY tested, plain, atleta_id) IS DISTINCT FROM 0),
picks AS (
    FROM (SELECT tested, apelido, {_MEAN_AGGREGATES} FROM curated GROUP BY ALL HAVING count(*) > 15)
    QUALIFY row_number() OVER (PARTITION BY tested {_ORDER_BY_VALUE}, apelido) <= 20),
outcomes AS (
    SELECT rodada_id AS tested, plain AS apelido, avg(benefit_ratio) AS achieved
    FROM {build_played_rows_sql("player_rounds")} JOIN spellings USING (apelido) WHERE year = 2024 GROUP BY 1, 2)
SELECT tested AS rodada_id, count(appearances) AS n_picks_played, avg(benefit_ratio) AS promised_ratio,
    avg(achieved) FILTER (appearances IS NOT NULL) AS picked_ratio, avg(achieved) AS field_ratio,
    picked_ratio - field_ratio AS edge
FROM rounds LEFT JOIN outcomes USING (tested) LEFT JOIN picks USING (tested, apelido)
GROUP BY tested
"""

UNDERPRICED_PLAYERS_SQL = f"""
WITH {REPORT_APPEARANCES_CTES},
points AS (
    SELECT posicao_id, atleta_id, preco_inicial AS x, pontos_num AS y FROM appearances
    WHERE posicao_id IN {POSITIONS} AND x IS NOT NULL AND y IS NOT NULL),
fits AS (SELECT posicao_id, {LINEAR_FIT_EXPRS} FROM points GROUP BY ALL)
SELECT posicao_id, atleta_id, count(*) AS appearances, avg(y) AS mean_points,
    avg(intercept + slope * x) AS expected_points, mean_points - expected_points AS surplus
FROM points JOIN fits USING (posicao_id) WHERE atleta_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 15 AND surplus > 0.000001
"""

SEASON_VALUE_CHANGE_SQL = f"""
WITH seasons AS (
    SELECT atleta_id, year, {_MEAN_AGGREGATES} FROM {build_played_rows_sql("player_rounds")} WHERE atleta_id IS NOT NULL GROUP BY ALL)
SELECT a.atleta_id, a.year, a.appearances, a.benefit_ratio, b.benefit_ratio AS previous_ratio,
    a.benefit_ratio - b.benefit_ratio AS ratio_change
FROM seasons a LEFT JOIN seasons b ON a.atleta_id = b.atleta_id AND a.year = b.year + 1
"""

CLUB_POSITION_ROLLUP_SQL = f"""
SELECT CASE grouping(clube_id, posicao_id) WHEN 0 THEN 'position' WHEN 1 THEN 'club' ELSE 'season' END AS level,
    year, clube_id, posicao_id, count(*) AS appearances, count(DISTINCT atleta_id) AS n_athletes,
    sum(pontos_num) AS total_points, avg(benefit_ratio) AS benefit_ratio
FROM {build_played_rows_sql("player_rounds")} GROUP BY year, ROLLUP (clube_id, posicao_id)
"""

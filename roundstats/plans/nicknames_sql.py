"""DuckDB reference SQL for the nickname jobs."""

from roundstats.plans.inputs_sql import normalized

NORMALIZE_NICKNAMES_SQL = f"""
SELECT apelido, {normalized("apelido")} AS normalized, n_rows
FROM (SELECT apelido, count(*) AS n_rows FROM player_rounds WHERE apelido IS NOT NULL GROUP BY ALL)
"""

NAMESAKE_COLLISIONS_SQL = f"""
WITH named AS (
    SELECT {normalized("apelido")} AS name, apelido AS spelling, atleta_id
    FROM player_rounds WHERE apelido IS NOT NULL AND atleta_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY name, atleta_id) AS own FROM named)
SELECT name AS apelido, count(DISTINCT atleta_id) AS n_athletes, count(DISTINCT spelling) AS n_spellings,
    count(*) AS n_rows, first(atleta_id ORDER BY own DESC, atleta_id) AS main_atleta_id,
    max(own) / count(*) AS main_share
FROM counted GROUP BY name HAVING n_athletes > 1
"""

HISTORY_LOST_TO_SPELLING_SQL = f"""
WITH named AS (FROM player_rounds WHERE apelido IS NOT NULL),
today AS (
    SELECT atleta_id, last(apelido ORDER BY published_at, row_id) AS current_apelido
    FROM named WHERE year = 2024 GROUP BY ALL),
lost AS (
    SELECT atleta_id, apelido AS old_apelido, current_apelido, count(*) AS n_rows
    FROM named JOIN today USING (atleta_id)
    WHERE year < 2024 AND entrou_em_campo AND apelido NOT IN (SELECT apelido FROM named WHERE year = 2024)
    GROUP BY ALL)
SELECT *, {normalized("old_apelido")} = {normalized("current_apelido")} AS same_normalized FROM lost
"""

PLAYER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT atleta_id, nullif({normalized("apelido")}, '') AS name
    FROM player_rounds WHERE atleta_id IS NOT NULL),
links AS (SELECT DISTINCT a.name, b.name AS other FROM named a JOIN named b USING (atleta_id)),
reach(name, atleta_id) AS (
    SELECT name, min(atleta_id) FROM named GROUP BY name
    UNION SELECT other, atleta_id FROM reach JOIN links USING (name)),
groups AS (
    SELECT n.atleta_id, coalesce(min(r.atleta_id), n.atleta_id) AS group_id
    FROM named n LEFT JOIN reach r USING (name) GROUP BY n.atleta_id),
sizes AS (
    SELECT group_id, count(DISTINCT atleta_id) AS n_athletes, count(DISTINCT name) AS n_nicknames
    FROM groups JOIN named USING (atleta_id) GROUP BY ALL)
SELECT atleta_id, group_id, n_athletes, n_nicknames FROM groups JOIN sizes USING (group_id)
"""

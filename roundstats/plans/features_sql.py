"""DuckDB SQL equivalents of the feature encoding jobs."""

from roundstats.plans.inputs_sql import (
    LATEST_ROWS_CTE,
    ROUND_APPEARANCES_CTES,
    TRAINING_APPEARANCES_CTES,
    build_played_rows_sql,
)

_VOCABULARY_CTES = f"""{TRAINING_APPEARANCES_CTES},
blocks AS (
    SELECT 1 AS block, 'apelido' AS column_name, apelido AS category, count(*) AS n_rows,
        row_number() OVER (ORDER BY apelido NULLS LAST) AS place FROM appearances GROUP BY apelido
    UNION ALL SELECT 2, 'clube_id', clube_id::VARCHAR, count(*),
        row_number() OVER (ORDER BY clube_id NULLS LAST) FROM appearances GROUP BY clube_id
    UNION ALL SELECT 3, 'posicao_id', posicao_id, count(*),
        row_number() OVER (ORDER BY posicao_id NULLS LAST) FROM appearances GROUP BY posicao_id),
vocabulary AS (
    SELECT (4 + row_number() OVER (ORDER BY block, place))::INT AS feature_index, column_name, category,
        column_name || '_' || coalesce(category, 'nan') AS feature_name, n_rows
    FROM blocks)"""

_VOCABULARY_JOINS = """
    LEFT JOIN vocabulary a ON a.column_name = 'apelido' AND a.category IS NOT DISTINCT FROM apelido
    LEFT JOIN vocabulary c ON c.column_name = 'clube_id' AND c.category IS NOT DISTINCT FROM clube_id::VARCHAR
    LEFT JOIN vocabulary p ON p.column_name = 'posicao_id' AND p.category IS NOT DISTINCT FROM posicao_id"""
_VECTOR_WIDTH = "(SELECT 5 + count(*) FROM vocabulary)::INT AS width"

ONE_HOT_VOCABULARY_SQL = f"WITH {_VOCABULARY_CTES} SELECT * FROM vocabulary"

ENCODE_FEATURES_SQL = f"""
WITH {_VOCABULARY_CTES}
SELECT row_id, pontos_num, rodada_id, variacao_num, media_num, preco_inicial, benefit_ratio,
    a.feature_index AS apelido_index, c.feature_index AS clube_index, p.feature_index AS posicao_index, {_VECTOR_WIDTH}
FROM appearances {_VOCABULARY_JOINS}
"""

ASSEMBLE_ROUND_FEATURES_SQL = f"""
WITH {_VOCABULARY_CTES}, {ROUND_APPEARANCES_CTES},
parts AS (
    SELECT row_id, pontos_num, [rodada_id, variacao_num, media_num, preco_inicial, benefit_ratio] AS numbers,
        list_filter([a.feature_index, c.feature_index, p.feature_index], lambda i: i IS NOT NULL) AS ones
    FROM round_appearances {_VOCABULARY_JOINS})
SELECT row_id, pontos_num AS label, {_VECTOR_WIDTH}, (3 - len(ones))::INT AS n_unseen,
    CASE WHEN list_count(numbers) = 5 THEN list_filter([0, 1, 2, 3, 4], lambda i: numbers[i + 1] <> 0) || ones END
        AS places,
    CASE WHEN list_count(numbers) = 5
        THEN list_filter(numbers, lambda v: v <> 0) || list_transform(ones, lambda i: 1::DOUBLE) END AS entries
FROM parts
"""

_FEATURE_NAMES = "unnest(['rodada_id', 'variacao_num', 'media_num', 'preco_inicial', 'benefit_ratio']) AS feature"
_FEATURES = f"""row_id, {_FEATURE_NAMES},
    unnest([rodada_id, variacao_num, media_num, preco_inicial, benefit_ratio]) AS value"""

ROUND_FEATURE_DRIFT_SQL = f"""
WITH {TRAINING_APPEARANCES_CTES}, {ROUND_APPEARANCES_CTES},
known AS (
    SELECT feature, count(row_id) AS n_training_rows,
        1 - count(value) / nullif(count(row_id), 0) AS training_null_share,
        avg(value) AS training_mean, nullif(stddev_pop(value), 0) AS deviation,
        min(value) AS lowest, max(value) AS highest
    FROM (SELECT {_FEATURE_NAMES}) LEFT JOIN (SELECT {_FEATURES} FROM appearances) USING (feature) GROUP BY ALL)
SELECT feature, n_training_rows, count(row_id) AS n_round_rows, training_null_share,
    1 - count(value) / nullif(count(row_id), 0) AS round_null_share, training_mean,
    avg(value) AS round_mean, avg((value - training_mean) / deviation) AS mean_shift,
    avg((value < lowest OR value > highest)::INT) AS outside_share
FROM known LEFT JOIN (SELECT {_FEATURES} FROM round_appearances) USING (feature) GROUP BY ALL
"""

PRE_ROUND_FORM_SQL = f"""
WITH {LATEST_ROWS_CTE}, games AS {build_played_rows_sql("latest_lines")},
earlier AS (
    SELECT a.*, b.rodada_id AS its_round, b.pontos_num AS its_points,
        row_number() OVER (PARTITION BY a.row_id ORDER BY b.rodada_id DESC) AS age
    FROM games a LEFT JOIN games b ON a.year = b.year AND a.atleta_id = b.atleta_id AND b.rodada_id < a.rodada_id)
SELECT year, rodada_id, atleta_id, posicao_id, pontos_num, preco_inicial, count(its_round) AS earlier_games,
    min(rodada_id - its_round) - 1 AS rounds_out, max(its_points) FILTER (age = 1) AS last_points,
    avg(its_points) FILTER (age <= 3) AS recent_points, avg(its_points) AS season_points
FROM earlier GROUP BY ALL
"""

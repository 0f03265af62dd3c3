"""DuckDB reference SQL for the statistics jobs that have a single exact result."""

from roundstats.plans.inputs_sql import (
    POSITIONS,
    REPORT_APPEARANCES_CTES,
    build_played_rows_sql,
)

CORRELATION_EXPR = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END"
LINEAR_FIT_EXPRS = """CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept"""

_REGRESSION_CTES = f"""{REPORT_APPEARANCES_CTES},
cells AS (
    UNPIVOT (SELECT row_id, posicao_id, rodada_id::DOUBLE AS rodada_id, media_num, pontos_num, preco_inicial,
        variacao_num FROM appearances)
    ON rodada_id, media_num, pontos_num, preco_inicial, variacao_num INTO NAME name VALUE value),
lines(scope, y_column, x_column) AS (
    SELECT * FROM unnest(list_value{POSITIONS}),
        (VALUES ('media_num', 'preco_inicial'), ('pontos_num', 'preco_inicial'), ('variacao_num', 'pontos_num'))
    UNION ALL VALUES ('all', 'media_num', 'preco_inicial')),
pairs AS (
    SELECT a.posicao_id, a.name AS y_column, b.name AS x_column, a.value AS y, b.value AS x
    FROM cells a JOIN cells b USING (row_id)),
points AS (FROM lines JOIN pairs USING (y_column, x_column) WHERE scope IN ('all', posicao_id)),
fits AS (
    SELECT scope, y_column, x_column, count(x) AS n, {LINEAR_FIT_EXPRS}, pow({CORRELATION_EXPR}, 2) AS r2
    FROM lines LEFT JOIN points USING (scope, y_column, x_column) GROUP BY ALL)"""

CORRELATION_MATRIX_SQL = f"""
WITH {_REGRESSION_CTES}, names(name) AS (FROM unnest(['rodada_id', 'media_num', 'pontos_num', 'preco_inicial']))
SELECT col_a, col_b, count(x) AS n, {CORRELATION_EXPR} AS corr
FROM (SELECT a.name AS col_a, b.name AS col_b FROM names a, names b)
LEFT JOIN pairs ON y_column = col_a AND x_column = col_b GROUP BY ALL
"""

CORRELATIONS_BY_SEASON_POSITION_SQL = f"""
WITH factors AS (
    SELECT year, posicao_id, pontos_num, unnest(['rodada_id', 'media_num', 'preco_inicial', 'variacao_num']) AS factor,
        unnest([rodada_id, media_num, preco_inicial, variacao_num]) AS value
    FROM {build_played_rows_sql("player_rounds")} WHERE posicao_id IN {POSITIONS}),
pairs AS (
    SELECT *, if(pontos_num IS NULL, NULL, value) AS x, if(value IS NULL, NULL, pontos_num) AS y FROM factors)
SELECT year, posicao_id, factor, count(x) AS n, {CORRELATION_EXPR} AS corr FROM pairs GROUP BY ALL
"""

PRICE_AVERAGE_FIT_SQL = f"""
WITH {_REGRESSION_CTES}
SELECT scope, n, slope, intercept, r2 FROM fits WHERE scope IN ('all', 'gol') AND y_column = 'media_num'
"""

POSITION_FITS_SQL = f"""
WITH {_REGRESSION_CTES}
SELECT scope AS posicao_id, y_column, x_column, n, slope, intercept, r2 FROM fits WHERE scope <> 'all'
"""

FIT_BANDS_SQL = f"""
WITH {_REGRESSION_CTES},
spread AS (
    SELECT scope, y_column, x_column, n, slope, intercept, min(x) AS low, max(x) AS high, avg(x) AS middle,
        regr_sxx(y, x) AS sxx, sum(pow(y - intercept - slope * x, 2)) AS sse
    FROM fits JOIN points USING (scope, y_column, x_column) WHERE slope IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT scope, y_column, x_column, step::INT AS point_no, low + (high - low) * step / 99 AS x,
        intercept + slope * x AS fitted,
        CASE WHEN n > 2 THEN 1.96 * sqrt(sse / (n - 2) * (1 / n + pow(x - middle, 2) / sxx)) END AS margin
    FROM spread, range(100) steps(step))
SELECT * EXCLUDE margin, fitted - margin AS lower, fitted + margin AS upper FROM grid
"""

SCATTER_DENSITY_SQL = f"""
WITH {_REGRESSION_CTES}
SELECT posicao_id, y_column, x_column, floor(round(x, 6) / 0.5)::BIGINT AS x_cell,
    floor(round(y, 6) / 0.5)::BIGINT AS y_cell, count(*) AS n
FROM points WHERE scope <> 'all' GROUP BY ALL
"""

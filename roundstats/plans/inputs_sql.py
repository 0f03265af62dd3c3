"""DuckDB reference SQL for the inputs shared across jobs.

Each `*_sql` module reimplements the jobs of its sibling module in plain SQL, without regard to
performance. The tests run both implementations and compare the results.
"""

POSITIONS = "('gol', 'lat', 'zag', 'mei', 'ata', 'tec')"

POSITION_LABEL_EXPR = """CASE posicao_id WHEN '1' THEN 'gol' WHEN '2' THEN 'lat' WHEN '3' THEN 'zag'
    WHEN '4' THEN 'mei' WHEN '5' THEN 'ata' WHEN '6' THEN 'tec' ELSE posicao_id END"""


def normalized(nickname: str) -> str:
    """Build the SQL expression that normalizes a nickname."""
    return rf"""replace(replace(replace(translate(
        regexp_replace(array_to_string(list_transform(string_split(lower({nickname}), ''),
            lambda c: CASE WHEN regexp_matches(c, '\p{{Latin}}') THEN strip_accents(c) ELSE c END), ''),
            '[\x{{300}}-\x{{36F}}]', '', 'g'),
        'øłđ ', 'old_'), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe')"""


def build_finite_rows_sql(table: str) -> str:
    """Build a subquery over `table` that replaces NaN and infinite values with null."""
    numeric_columns = ("preco_num", "variacao_num", "media_num", "pontos_num")
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in numeric_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def build_played_rows_sql(table: str) -> str:
    """Build a subquery for the rows where the athlete played, with position label, opening price and benefit ratio."""
    return f"""(
        SELECT * REPLACE ({POSITION_LABEL_EXPR} AS posicao_id), preco_num - variacao_num AS preco_inicial,
            pontos_num / nullif(preco_num - variacao_num, 0) AS benefit_ratio
        FROM {build_finite_rows_sql(table)} WHERE entrou_em_campo)"""


def build_curation_ctes(source_query: str, name: str = "appearances") -> str:
    """Build the CTEs that curate `source_query` into `name`, via the intermediate CTE `<name>_candidates`."""
    return f"""
{name}_lines AS ({source_query}),
{name}_named AS (
    SELECT * REPLACE ({normalized("apelido")} AS apelido) FROM {build_played_rows_sql(f"{name}_lines")} p
    WHERE EXISTS (FROM {name}_lines c WHERE c.year = 2024 AND c.clube_id IS NOT DISTINCT FROM p.clube_id)
      AND EXISTS (FROM {name}_lines c WHERE c.year = 2024 AND c.apelido IS NOT DISTINCT FROM p.apelido)),
{name}_candidates AS (
    SELECT *, apelido IS NOT NULL AND atleta_id IS NOT NULL AND coalesce(
        sum(media_num::DECIMAL(38, 10)) OVER (PARTITION BY apelido, atleta_id) = 0, false) AS zero_mean
    FROM {name}_named),
{name} AS (
    SELECT row_id, year, apelido, atleta_id, rodada_id, clube_id, posicao_id, variacao_num, media_num,
        pontos_num, preco_inicial, benefit_ratio
    FROM {name}_candidates WHERE NOT zero_mean)"""


TRAINING_APPEARANCES_CTES = build_curation_ctes(
    "FROM player_rounds WHERE year BETWEEN 2022 AND 2024"
)
REPORT_APPEARANCES_CTES = build_curation_ctes(
    "FROM player_rounds WHERE year BETWEEN 2023 AND 2024"
)
ROUND_APPEARANCES_CTES = build_curation_ctes(
    "SELECT *, 2024 AS year FROM current_round", "round_appearances"
)

LATEST_ROWS_CTE = f"""latest_lines AS (
    FROM {build_finite_rows_sql("player_rounds")} WHERE rodada_id IS NOT NULL AND atleta_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, rodada_id, atleta_id ORDER BY published_at DESC, row_id DESC) = 1)"""

"""Feed column definitions, input table schemas and domain defaults."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

CURRENT_SEASON = 2024
CURRENT_ROUND = 14
ROUNDS_PER_SEASON = 38
TRAINING_SEASONS = (2022, 2023, 2024)
REPORT_SEASONS = (2023, 2024)

# A player needs strictly more appearances than this to count as a regular.
REGULAR_APPEARANCE_THRESHOLD = 15
RANKING_LENGTH = 20
SEED = 42

# Position codes in the feed: goalkeeper, full-back, centre-back, midfielder, forward and coach.
POSITION_LABELS = {
    "1": "gol",
    "2": "lat",
    "3": "zag",
    "4": "mei",
    "5": "ata",
    "6": "tec",
}
POSITIONS = tuple(POSITION_LABELS.values())

# Expected columns and data types of a round file.
FEED_COLUMNS = {
    "apelido": "string",
    "atleta_id": "bigint",
    "rodada_id": "bigint",
    "clube_id": "bigint",
    "posicao_id": "string",
    "preco_num": "double",
    "variacao_num": "double",
    "media_num": "double",
    "jogos_num": "bigint",
    "pontos_num": "double",
    "entrou_em_campo": "boolean",
}

# Market record fields that are parsed into typed columns.
MARKET_COLUMNS = {
    "jogos_num": "bigint",
    "atleta_id": "bigint",
    "rodada_id": "bigint",
    "clube_id": "bigint",
    "posicao_id": "string",
    "status_id": "bigint",
    "pontos_num": "double",
    "media_num": "double",
    "variacao_num": "double",
    "preco_num": "double",
    "apelido": "string",
}

# Columns of a curated appearance, following the row key and season columns.
CURATED_COLUMNS = (
    "apelido",
    "atleta_id",
    "rodada_id",
    "clube_id",
    "posicao_id",
    "variacao_num",
    "media_num",
    "pontos_num",
    "preco_inicial",
    "benefit_ratio",
)

TABLE_SCHEMAS = {
    "player_rounds": (
        "row_id bigint, year int, apelido string, atleta_id bigint, rodada_id bigint, clube_id bigint, "
        "posicao_id string, status_id bigint, preco_num double, variacao_num double, media_num double, "
        "jogos_num bigint, pontos_num double, entrou_em_campo boolean, published_at timestamp_ntz"
    ),
    "current_round": (
        "row_id bigint, apelido string, atleta_id bigint, rodada_id bigint, clube_id bigint, "
        "posicao_id string, status_id bigint, preco_num double, variacao_num double, media_num double, "
        "jogos_num bigint, pontos_num double, entrou_em_campo boolean"
    ),
    "round_files": "file_path string, landed_at timestamp_ntz, file_bytes binary",
    "market_payloads": "payload_id bigint, fetched_at timestamp_ntz, http_status int, body string",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` listing all required columns missing from `source`, if any."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"Required columns are missing from {source}: {', '.join(missing)}"
        )


def get_row_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a row: its table row ID, or its position in a file or response."""
    return [
        name
        for name in ("row_id", "file_path", "payload_id", "record_no")
        if name in df.columns
    ]

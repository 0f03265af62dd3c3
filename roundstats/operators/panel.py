"""Row-level preparation of the raw panel, which has a row per season, round and athlete."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.functions.names import COLUMN_PREFIX
from roundstats.functions.values import (
    benefit_ratio,
    decode_position,
    finite,
    opening_price,
)
from roundstats.operators.ordering import get_latest_per_key_partitioned
from roundstats.schema import CURRENT_SEASON, FEED_COLUMNS, POSITIONS, ROUNDS_PER_SEASON

ROUND_KEY = ("year", "rodada_id", "atleta_id")
ROW_VERSION_COLUMNS = ("published_at", "row_id")

# Stored panels are partitioned by season and block of rounds, so a merge rewrites only a few rounds.
ROUND_PARTITION_COLUMNS = ("year", "round_block")
ROUNDS_PER_BLOCK = 5


def with_season(df: DataFrame, season: int) -> DataFrame:
    """Add or overwrite the `year` column."""
    return df.withColumn("year", F.lit(season))


def strip_column_prefix(df: DataFrame) -> DataFrame:
    """Remove every occurrence of the feed's prefix from the column names."""
    return df.toDF(*(name.replace(COLUMN_PREFIX, "") for name in df.columns))


def standardize_current_round(df: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Rename a loaded round's columns to match the panel schema and add its season."""
    return with_season(strip_column_prefix(df), season)


def union_rounds(round_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), round_dfs
    )


def filter_seasons(df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    return df.filter(F.col("year").isin(*seasons))


def filter_positions(df: DataFrame, positions: Sequence[str] = POSITIONS) -> DataFrame:
    """Keep the rows whose decoded position is one of `positions`."""
    return df.filter(F.col("posicao_id").isin(*positions))


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities in the feed's double columns with null, so they do not propagate through aggregates."""
    return df.withColumns(
        {
            name: finite(F.col(name))
            for name in df.columns
            if FEED_COLUMNS.get(name) == "double"
        }
    )


def get_played_rows(panel_df: DataFrame) -> DataFrame:
    """Return the rows where the athlete played, with derived columns. A null flag is treated as false."""
    return with_derived_values(panel_df.filter(F.col("entrou_em_campo")))


def with_derived_values(df: DataFrame) -> DataFrame:
    """Replace non-finite numbers with null, decode the position, and add `preco_inicial` and `benefit_ratio`."""
    enriched_df = with_finite_numbers(df).withColumns(
        {
            "posicao_id": decode_position(F.col("posicao_id")),
            "preco_inicial": opening_price(F.col("preco_num"), F.col("variacao_num")),
        }
    )
    return enriched_df.withColumn(
        "benefit_ratio", benefit_ratio(F.col("pontos_num"), F.col("preco_inicial"))
    )


def has_round_key() -> Column:
    return (
        F.col("year").isNotNull()
        & F.col("rodada_id").isNotNull()
        & F.col("atleta_id").isNotNull()
    )


def latest_lines(
    panel_df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest published row per season, round and athlete, with the given value columns.

    Each task gets consecutive rounds, so the result can be written partitioned by `ROUND_PARTITION_COLUMNS`
    without another shuffle.
    """
    selected_cols = dict.fromkeys([*ROUND_KEY, *ROW_VERSION_COLUMNS, *columns])
    keyed_df = with_finite_numbers(
        panel_df.filter(has_round_key()).select(*selected_cols)
    )
    return get_latest_per_key_partitioned(
        keyed_df, ROUND_KEY, ROW_VERSION_COLUMNS, **aggregates
    )


def with_round_block(df: DataFrame) -> DataFrame:
    """Add `round_block`. Out-of-range round numbers are clamped to the season's first or last block."""
    clamped_round = F.greatest(
        F.lit(0), F.least(F.col("rodada_id"), F.lit(ROUNDS_PER_SEASON))
    )
    return df.withColumn(
        "round_block", F.floor(clamped_round / ROUNDS_PER_BLOCK).cast("int")
    )

"""Data quality checks for the raw panel's grain, prices and keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundstats.functions.values import opening_price
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.panel import (
    ROW_VERSION_COLUMNS,
    ROUND_KEY,
    has_round_key,
    latest_lines,
    with_finite_numbers,
)
from roundstats.schema import CURRENT_SEASON

# Prices have two decimal places, so values within half a cent are treated as equal.
PRICE_TOLERANCE = 0.005


def find_duplicate_keys(panel_df: DataFrame) -> DataFrame:
    """Return the athletes listed more than once in a round, with the number of distinct row versions.

    Duplicates are rare, so they are detected on the key alone and only their rows are compared in full.
    """
    keyed_df = panel_df.filter(has_round_key())
    duplicate_keys = Lookup.of(
        keyed_df.groupBy(*ROUND_KEY)
        .count()
        .filter(F.col("count") > 1)
        .select(*ROUND_KEY)
    )
    duplicates_df = with_finite_numbers(
        join_lookup(keyed_df, duplicate_keys, ROUND_KEY, "left_semi")
    )
    versions_df = duplicates_df.groupBy(
        *(name for name in panel_df.columns if name not in ROW_VERSION_COLUMNS)
    ).agg(
        F.count("*").alias("copies"),
        F.min("published_at").alias("first"),
        F.max(F.struct(*ROW_VERSION_COLUMNS)).alias("last"),
    )
    return versions_df.groupBy(*ROUND_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("first").alias("first_published"),
        F.max("last")["published_at"].alias("last_published"),
        F.max("last")["row_id"].alias("latest_row_id"),
    )


def find_price_discontinuities(
    panel_df: DataFrame, tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Return the rounds whose opening price differs from the athlete's closing price in the immediately preceding round.

    Rows are deduplicated first, so each window partition holds one row per round of a season.
    """
    season_window = Window.partitionBy("year", "atleta_id").orderBy("rodada_id")
    is_consecutive = F.lag("rodada_id").over(season_window) + 1 == F.col("rodada_id")
    prices_df = latest_lines(panel_df, ["preco_num", "variacao_num"]).select(
        *ROUND_KEY,
        opening_price(F.col("preco_num"), F.col("variacao_num")).alias("preco_inicial"),
        F.when(is_consecutive, F.lag("preco_num").over(season_window)).alias(
            "previous_price"
        ),
    )
    return prices_df.withColumn(
        "gap", F.col("preco_inicial") - F.col("previous_price")
    ).filter(F.abs("gap") > tolerance)


def summarize_current_key_history(
    panel_df: DataFrame, current_season: int = CURRENT_SEASON
) -> DataFrame:
    """Count the current-season and earlier rows for each nickname and club present in the current season."""
    year = F.col("year")
    counts = panel_df.filter(year <= current_season).groupingSets(
        [["apelido"], ["clube_id"]], "apelido", "clube_id"
    )
    counts = counts.agg(
        F.when(F.grouping("apelido") == 0, "apelido")
        .otherwise("clube_id")
        .alias("kind"),
        F.count_if(year == current_season).alias("current_rows"),
        F.count_if(year < current_season).alias("earlier_rows"),
    )
    key_value = F.coalesce("apelido", F.col("clube_id").cast("string")).alias("value")
    return counts.filter(F.col("current_rows") > 0).select(
        "kind", key_value, "current_rows", "earlier_rows"
    )

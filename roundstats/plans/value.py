"""Jobs that rank and analyse players by value (points per unit of price).

Jobs that take `seasons` use the curated appearances for those seasons; the latest is the current one. A
regular is a player with more than `threshold` appearances. With `transliterate`, non-Latin nicknames are
converted to ASCII, so they are grouped with their Latin spellings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.functions.values import benefit_ratio
from roundstats.operators import ranking, regression
from roundstats.operators.backtest import backtest_picks
from roundstats.operators.panel import filter_seasons, get_played_rows
from roundstats.plans.inputs import read_appearances, read_curated, read_raw_rows
from roundstats.schema import (
    RANKING_LENGTH,
    REGULAR_APPEARANCE_THRESHOLD,
    REPORT_SEASONS,
)

# Floating-point tolerance: an athlete with a smaller surplus is treated as lying on the regression line.
LEAST_SURPLUS = 1e-6


def value_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
    length: int = RANKING_LENGTH,
    transliterate: bool = False,
    infinite_when_free: bool = False,
) -> DataFrame:
    """Return the regular players, grouped by nickname, with the highest mean points per unit of opening price.

    Points at a zero opening price are excluded from the mean, unless `infinite_when_free` makes their ratio infinite.
    """
    ratio = benefit_ratio(
        F.col("pontos_num"), F.col("preco_inicial"), infinite_when_free
    )
    totals = read_curated(spark, data_dir, seasons, transliterate).totals(
        **ranking.build_value_aggregates(ratio)
    )
    return ranking.rank_top_nicknames(totals, threshold, length)


def value_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
    transliterate: bool = False,
) -> DataFrame:
    """Assign every nickname a unique global rank by value, and flag the regulars."""
    totals = read_curated(spark, data_dir, seasons, transliterate).totals(
        **ranking.build_value_aggregates()
    )
    return ranking.build_leaderboard(totals, threshold)


def value_ranking_by_position(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
    length: int = RANKING_LENGTH,
) -> DataFrame:
    """Return the best-value regular athletes per position, grouped by athlete ID rather than nickname."""
    return ranking.rank_top_athletes_by_position(
        read_curated(spark, data_dir, seasons), threshold, length
    )


def value_ranking_by_round(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
    length: int = RANKING_LENGTH,
) -> DataFrame:
    """Return the cumulative value ranking as of each round of the current season."""
    return ranking.rank_top_nicknames_by_round(
        read_curated(spark, data_dir, seasons), max(seasons), threshold, length
    )


def value_pick_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
    length: int = RANKING_LENGTH,
) -> DataFrame:
    """Backtest the value ranking by comparing each round's picks with the overall average in the next round."""
    return backtest_picks(
        filter_seasons(read_raw_rows(spark, data_dir), seasons),
        max(seasons),
        threshold,
        length,
    )


def underpriced_players(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
) -> DataFrame:
    """Find regular athletes who score more than predicted by their position's regression of points on price."""
    return regression.find_underpriced_athletes(
        read_appearances(spark, data_dir, seasons), threshold, LEAST_SURPLUS
    )


def season_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's season-over-season value change from all played rows, to show whether value persists."""
    return ranking.compute_value_by_season(
        get_played_rows(read_raw_rows(spark, data_dir))
    )


def club_position_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points and value for all played rows by season, club and position, with subtotals."""
    return ranking.rollup_value_by_club_and_position(
        get_played_rows(read_raw_rows(spark, data_dir))
    )

"""Value-for-money rankings of players by mean points per unit of opening price.

Rankings are built from value totals, the sums and counts defined by `build_value_aggregates`. These are
additive across nickname spellings, rounds and micro-batches, so means are computed last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundstats.functions.literals import typed_literal
from roundstats.operators.curation import CuratedAppearances, Curation
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.ordering import (
    add_global_row_number,
    top,
    get_top_k_per_group,
)
from roundstats.operators.panel import filter_positions
from roundstats.schema import RANKING_LENGTH, REGULAR_APPEARANCE_THRESHOLD
from roundstats.workspace import materialize

# Round means before comparing them, so that floating-point summation order cannot break a tie.
_RANKING_DECIMALS = 9
_MAX_ROUNDS = 10_000


def build_value_aggregates(
    ratio_col: Column | str = "benefit_ratio",
) -> dict[str, Column]:
    """Build the sum and count aggregates over appearances needed to compute mean ratio and mean points."""
    return {
        "appearances": F.count("*"),
        "ratio_sum": F.sum(ratio_col),
        "ratio_count": F.count(ratio_col),
        "points_sum": F.sum("pontos_num"),
        "points_count": F.count("pontos_num"),
    }


def compute_value_totals(appearances: DataFrame, keys: Sequence[str]) -> DataFrame:
    return appearances.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in build_value_aggregates().items())
    )


def compute_value_means(
    totals_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `appearances`, mean `pontos_num` and `benefit_ratio` (a mean of ratios, not a ratio of sums) per key."""
    return totals_df.groupBy(*keys).agg(
        *extra_aggs,
        F.sum("appearances").alias("appearances"),
        F.try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias("benefit_ratio"),
        F.try_divide(F.sum("points_sum"), F.sum("points_count")).alias("pontos_num"),
    )


def compute_nickname_means(totals_df: DataFrame) -> DataFrame:
    """Compute value means per non-null normalised nickname. Athletes who share a nickname are merged."""
    return compute_value_means(
        totals_df.filter(F.col("apelido").isNotNull()), ["apelido"]
    )


def build_value_sort_order(
    tiebreaker_col: str, ratio_col: str = "benefit_ratio"
) -> list[Column]:
    """Build a descending sort order by ratio, with null and NaN (from summing +inf and -inf) last."""
    return [
        F.when(
            ~F.isnan(ratio_col), F.round(ratio_col, _RANKING_DECIMALS)
        ).desc_nulls_last(),
        F.col(tiebreaker_col).asc(),
    ]


def rank_top_nicknames(
    totals_df: DataFrame,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
    length: int = RANKING_LENGTH,
) -> DataFrame:
    """Return the best-value nicknames among those with more than `threshold` appearances."""
    return top(
        compute_nickname_means(totals_df).filter(F.col("appearances") > threshold),
        build_value_sort_order("apelido"),
        length,
    )


def rank_appearances(
    appearances: DataFrame,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
    length: int = RANKING_LENGTH,
) -> DataFrame:
    """Aggregate already curated rows and rank them with `rank_top_nicknames`."""
    return rank_top_nicknames(
        compute_value_totals(appearances, ["apelido"]), threshold, length
    )


def build_leaderboard(
    totals_df: DataFrame, threshold: int = REGULAR_APPEARANCE_THRESHOLD
) -> DataFrame:
    """Return every nickname with its global rank and a `regular` flag."""
    ranked_df = add_global_row_number(
        compute_nickname_means(totals_df), build_value_sort_order("apelido"), "rank"
    )
    is_regular = (F.col("appearances") > threshold).alias("regular")
    return ranked_df.select(
        "rank", "apelido", "appearances", "benefit_ratio", "pontos_num", is_regular
    )


def rank_top_athletes_by_position(
    curation: Curation | CuratedAppearances, threshold: int, length: int
) -> DataFrame:
    """Return the best-value regular athletes per position, with their latest nickname in that position."""
    last_named_row = F.max(F.when(F.col("apelido").isNotNull(), curation.line_order))
    totals_df = filter_positions(
        curation.totals(
            "posicao_id", named_row=last_named_row, **build_value_aggregates()
        )
    )
    athletes_df = compute_value_means(
        totals_df.filter(F.col("atleta_id").isNotNull()),
        ["posicao_id", "atleta_id"],
        F.max_by("apelido", "named_row").alias("apelido"),
    )
    regulars_df = athletes_df.filter(F.col("appearances") > threshold)
    top_df = get_top_k_per_group(
        regulars_df, ["posicao_id"], build_value_sort_order("atleta_id"), length
    )
    return top_df.select(
        "posicao_id",
        "rank",
        "atleta_id",
        "apelido",
        "appearances",
        "benefit_ratio",
        "pontos_num",
    )


def rank_top_nicknames_by_round(
    curation: Curation | CuratedAppearances, season: int, threshold: int, length: int
) -> DataFrame:
    """Return the cumulative ranking after each round of `season`, including earlier seasons.

    A nickname's running total is valid from a round it played until the next one it played, and is
    forward-filled over just those rounds. Window partitions are therefore bounded by the number of rounds.
    """
    in_season = F.col("year") == season
    totals_df = curation.totals(
        "year",
        F.when(in_season, F.col("rodada_id")).alias("round"),
        **build_value_aggregates(),
    )
    totals_df = totals_df.filter((F.col("year") < season) | F.col("round").isNotNull())
    sum_cols = ("appearances", "ratio_sum", "ratio_count")
    round_totals_df = materialize(
        totals_df.groupBy("apelido", "round").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
    )
    rounds = sorted(
        row[0]
        for row in round_totals_df.select("round")
        .dropna()
        .distinct()
        .take(_MAX_ROUNDS + 1)
    )
    if len(rounds) > _MAX_ROUNDS:
        raise ValueError(
            f"Season {season} has over {_MAX_ROUNDS} values of rodada_id, which cannot be its rounds"
        )
    nickname_window = Window.partitionBy("apelido").orderBy(
        F.col("round").asc_nulls_first()
    )
    running_totals_df = round_totals_df.filter(
        F.col("apelido").isNotNull()
    ).withColumns(
        {
            "until": F.lead("round").over(nickname_window),
            **{name: F.sum(name).over(nickname_window) for name in sum_cols},
        }
    )
    valid_from = F.col("round")
    valid_to = F.col("until")
    valid_rounds = F.filter(
        typed_literal(rounds, "array<bigint>"),
        lambda round_no: (valid_from.isNull() | (valid_from <= round_no))
        & (valid_to.isNull() | (round_no < valid_to)),
    )
    standings_df = running_totals_df.filter(F.col("appearances") > threshold).select(
        F.explode(valid_rounds).alias("after_round"),
        "apelido",
        "appearances",
        F.try_divide("ratio_sum", "ratio_count").alias("benefit_ratio"),
    )
    top_df = get_top_k_per_group(
        standings_df, ["after_round"], build_value_sort_order("apelido"), length
    )
    return top_df.select(
        "after_round", "rank", "apelido", "appearances", "benefit_ratio"
    )


def get_regular_appearances(
    curation: Curation | CuratedAppearances,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
) -> DataFrame:
    """Return the appearances of nicknames with more than `threshold` appearances, with that count added.

    The count is joined to per-athlete totals first, so rows are joined by athlete. This avoids
    skew from one task receiving all the rows of a common nickname.
    """
    players_df = materialize(
        curation.totals(lines=F.count("*")).filter(F.col("apelido").isNotNull())
    )
    counts_df = players_df.groupBy("apelido").agg(F.sum("lines").alias("appearances"))
    regulars_lookup = Lookup.of(counts_df.filter(F.col("appearances") > threshold))
    return curation.appearances(
        join_lookup(players_df.drop("lines"), regulars_lookup, ["apelido"])
    )


def compute_value_by_season(appearances_df: DataFrame) -> DataFrame:
    """Compute each athlete's mean ratio per season and its change from the immediately preceding season."""
    seasons_df = (
        appearances_df.filter(F.col("atleta_id").isNotNull())
        .groupBy("atleta_id", "year")
        .agg(
            F.count("*").alias("appearances"),
            F.avg("benefit_ratio").alias("benefit_ratio"),
        )
    )
    athlete_window = Window.partitionBy("atleta_id").orderBy("year")
    previous_ratio = F.when(
        F.lag("year").over(athlete_window) + 1 == F.col("year"),
        F.lag("benefit_ratio").over(athlete_window),
    )
    lagged_df = seasons_df.withColumn("previous_ratio", previous_ratio)
    return lagged_df.withColumn(
        "ratio_change", F.col("benefit_ratio") - F.col("previous_ratio")
    )


def rollup_value_by_club_and_position(appearances_df: DataFrame) -> DataFrame:
    """Aggregate points and value per season, club and position, with subtotals per club and per season.

    Rows are pre-aggregated per athlete before they are expanded to the three grouping sets.
    """
    keys = ["year", "clube_id", "posicao_id"]
    athlete_totals_df = compute_value_totals(appearances_df, [*keys, "atleta_id"])
    level = F.when(F.grouping("clube_id") == 1, "season").when(
        F.grouping("posicao_id") == 1, "club"
    )
    summary_df = athlete_totals_df.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.otherwise("position").alias("level"),
        F.sum("appearances").alias("appearances"),
        F.count_distinct("atleta_id").alias("n_athletes"),
        F.sum("points_sum").alias("total_points"),
        F.try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias("benefit_ratio"),
    )
    return summary_df.select(
        "level", *keys, "appearances", "n_athletes", "total_points", "benefit_ratio"
    )

"""Point-in-time backtest of the value ranking, free of look-ahead bias.

Regular curation looks ahead: a later row can make a club or nickname current, or trigger the zero-sum
rule for a player. Each row is therefore tagged with the first round after which it would have been curated,
and the rules are applied to running totals. All rounds are computed in a single pass over the panel.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundstats.functions.names import normalize_nickname
from roundstats.operators.curation import (
    PLAYER_KEY,
    is_zero_mean,
    media_sum,
    prepare_lines,
)
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.ordering import get_top_k_per_group
from roundstats.operators.panel import get_played_rows
from roundstats.operators.ranking import (
    build_value_sort_order,
    compute_value_means,
    build_value_aggregates,
)
from roundstats.schema import ROUNDS_PER_SEASON


def backtest_picks(
    panel: DataFrame, season: int, appearance_threshold: int, top_k: int
) -> DataFrame:
    """Evaluate the previous round's ranking against each round of `season`, starting from round 2.

    Every round with data is included, even if no pick played. `promised_ratio` is the mean ratio at ranking
    time of the picks that played, `picked_ratio` is their actual ratio, and `field_ratio` is that of
    everyone who played. All means are taken over nicknames, so a common one does not outweigh the others.
    """
    picks = compute_picks_by_round(panel, season, appearance_threshold, top_k).select(
        (F.col("after_round") + 1).alias("rodada_id"),
        "apelido",
        "rank",
        F.col("benefit_ratio").alias("promised"),
    )
    season_df = panel.filter(
        (F.col("year") == season) & F.col("rodada_id").between(2, ROUNDS_PER_SEASON)
    )
    played_df = prepare_lines(season_df).filter(F.col("apelido").isNotNull())
    outcomes = played_df.groupBy("rodada_id", "apelido").agg(
        F.avg("benefit_ratio").alias("achieved")
    )
    joined_df = join_lookup(
        outcomes, Lookup.of(picks), ["rodada_id", "apelido"], "left"
    )
    by_round = joined_df.unionByName(
        season_df.select("rodada_id"), allowMissingColumns=True
    ).groupBy("rodada_id")
    metrics = by_round.agg(
        F.count("rank").alias("n_picks_played"),
        F.avg("promised").alias("promised_ratio"),
        F.avg(F.when(F.col("rank").isNotNull(), F.col("achieved"))).alias(
            "picked_ratio"
        ),
        F.avg("achieved").alias("field_ratio"),
    )
    return metrics.withColumn("edge", F.col("picked_ratio") - F.col("field_ratio"))


def compute_picks_by_round(
    panel: DataFrame, season: int, appearance_threshold: int, top_k: int
) -> DataFrame:
    """Compute the ranking as of each `after_round`, using only earlier seasons and `season` up to that round."""
    in_season = (F.col("year") == season) & (F.col("rodada_id") <= ROUNDS_PER_SEASON)
    history_df = panel.filter(in_season | (F.col("year") < season))
    history_df = history_df.withColumn(
        "known", F.greatest(F.when(in_season, F.col("rodada_id")), F.lit(1))
    )
    current_df = history_df.filter(in_season)
    played_df = get_played_rows(history_df)
    clubs = current_df.groupBy("clube_id").agg(
        F.min("known").alias("club_since"), F.max("known").alias("until")
    )
    clubs = Lookup.of(clubs, last_round=F.max("until"))
    nicknames = current_df.groupBy("apelido").agg(F.min("known").alias("name_since"))
    nicknames = Lookup.of(
        nicknames.withColumn("normalized", normalize_nickname(F.col("apelido")))
    )

    joined_df = join_lookup(
        join_lookup(played_df, clubs, ["clube_id"]),
        nicknames,
        ["apelido"],
        skewed_like=played_df,
    )
    aggregates = {"media_sum": media_sum(), **build_value_aggregates()}
    valid_from = F.greatest("known", "club_since", "name_since").alias("since")
    grouped = joined_df.filter(F.col("apelido").isNotNull()).groupBy(
        F.col("normalized").alias("apelido"), "atleta_id", valid_from
    )
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("since")
    valid_to = F.coalesce(
        F.lead("since").over(player_window) - 1, F.lit(clubs.totals["last_round"] or 1)
    )
    running_totals = grouped.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).withColumns(
        {
            "until": valid_to,
            **{name: F.try_sum(name).over(player_window) for name in aggregates},
        }
    )
    valid_totals = running_totals.filter(~is_zero_mean(F.col("media_sum")))
    valid_totals = valid_totals.withColumn(
        "after_round", F.explode(F.sequence("since", "until"))
    )
    eligible_df = compute_value_means(valid_totals, ["after_round", "apelido"]).filter(
        F.col("appearances") > appearance_threshold
    )
    return get_top_k_per_group(
        eligible_df, ["after_round"], build_value_sort_order("apelido"), top_k
    )

"""Streaming jobs over the rows in the `player_rounds` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.functions import moments
from roundstats.operators import ranking
from roundstats.operators.curation import PLAYER_KEY, CurrentKeys, media_sum
from roundstats.operators.panel import (
    ROW_VERSION_COLUMNS,
    ROUND_KEY,
    ROUND_PARTITION_COLUMNS,
    has_round_key,
    filter_positions,
    filter_seasons,
    latest_lines,
    get_played_rows,
    with_derived_values,
    with_round_block,
)
from roundstats.schema import (
    RANKING_LENGTH,
    REGULAR_APPEARANCE_THRESHOLD,
    REPORT_SEASONS,
)
from roundstats.sources.merging import make_sum_reducer, append_batch, merge_into
from roundstats.sources.stored import VersionedTable
from roundstats.streaming.running import TriggerConfig
from roundstats.workspace import resolve_output_folder

_LATEST_VALUES = ("preco_num", "pontos_num", "entrou_em_campo")
_TALLY_KEY = (*PLAYER_KEY, "clube_id", "is_current", "played")


def stream_latest_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest published row per athlete and round into `latest_rounds` as duplicates and corrections arrive.

    A late-arriving older version only increments `n_deliveries`.
    """
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/latest_rounds",
        ROUND_PARTITION_COLUMNS,
    )

    def keep_latest(versions_df: DataFrame) -> DataFrame:
        return latest_lines(
            versions_df, versions_df.columns, n_deliveries=F.sum("n_deliveries")
        )

    rounds_df = pace.read(spark, data_dir, "player_rounds").filter(has_round_key())
    versions_df = rounds_df.select(*ROUND_KEY, *ROW_VERSION_COLUMNS, *_LATEST_VALUES)
    updates_df = with_round_block(versions_df.withColumn("n_deliveries", F.lit(1)))
    result_df = pace.run(
        updates_df,
        lambda batch_df, batch_id: merge_into(table, batch_df, keep_latest, batch_id),
        table,
    )
    return result_df.select(
        *ROUND_KEY, "row_id", "published_at", *_LATEST_VALUES, "n_deliveries"
    )


def stream_value_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
    length: int = RANKING_LENGTH,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Refresh `value_ranking` after each micro-batch, using the same curation rules as the batch ranking.

    A single new row can make a club or nickname current, or change whether the zero-sum rule applies
    to a player, so rows cannot be curated on arrival. Instead, `value_tallies` stores uncurated partial
    aggregates per nickname, athlete and club, and the rules are applied to those. Earlier rows are
    never reread, and a micro-batch appends only its own aggregates.
    """
    output_dir = resolve_output_folder(spark, output)
    aggregates_table = VersionedTable(spark, f"{output_dir}/value_tallies")
    ranking_table = VersionedTable(spark, f"{output_dir}/value_ranking")

    def refresh_ranking(lines: DataFrame, batch_id: int | None) -> None:
        append_batch(
            aggregates_table,
            _compute_partial_aggregates(lines, max(seasons)),
            batch_id,
            make_sum_reducer(*_TALLY_KEY),
        )
        ranking_table.replace(
            ranking.rank_top_nicknames(
                _compute_curated_totals(aggregates_table.read()), threshold, length
            )
        )

    return pace.run(
        filter_seasons(pace.read(spark, data_dir, "player_rounds"), seasons),
        refresh_ranking,
        ranking_table,
    )


def stream_position_fits(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Maintain `season_position_fits`, the linear regression of points on opening price per season and position.

    The streaming state holds only a few moments for each of the six positions per season.
    """
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output)}/season_position_fits"
    )
    played_df = filter_positions(
        get_played_rows(pace.read(spark, data_dir, "player_rounds"))
    )
    observations_df = played_df.withColumnsRenamed(
        {"preco_inicial": "x", "pontos_num": "y"}
    ).dropna(subset=["x", "y"])
    moments_df = observations_df.groupBy("year", "posicao_id").agg(
        *moments.pair_moments()
    )
    coefficients = (
        moments.slope().alias("slope"),
        moments.intercept().alias("intercept"),
    )
    fits_df = moments_df.select("year", "posicao_id", "n", *coefficients)
    return pace.run(
        fits_df,
        lambda batch_df, batch_id: table.replace(batch_df),
        table,
        output_mode="complete",
    )


def _compute_partial_aggregates(lines: DataFrame, current_season: int) -> DataFrame:
    flagged_df = with_derived_values(lines).withColumns(
        {
            "is_current": F.col("year") == current_season,
            "played": F.col("entrou_em_campo").eqNullSafe(True),
        }
    )
    agg_exprs = {"media_sum": media_sum(), **ranking.build_value_aggregates()}
    filtered_df = flagged_df.filter(F.col("is_current") | F.col("played"))
    return filtered_df.groupBy(*_TALLY_KEY).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def _compute_curated_totals(aggregates_df: DataFrame) -> DataFrame:
    current_keys = CurrentKeys.of(aggregates_df.filter("is_current"))
    eligible_df = current_keys.at_current_club(aggregates_df.filter("played")).select(
        *PLAYER_KEY, "media_sum", *ranking.build_value_aggregates()
    )
    return current_keys.screen_players(
        eligible_df.transform(make_sum_reducer(*PLAYER_KEY))
    ).filter(~F.col("zero_mean"))

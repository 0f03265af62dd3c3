"""Reports on the market feed, and reconciliation of the feed with the panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.functions.values import decode_position, finite
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.ordering import get_latest_per_key, add_group_row_number
from roundstats.operators.panel import ROW_VERSION_COLUMNS, latest_lines, union_rounds
from roundstats.operators.panel_checks import PRICE_TOLERANCE
from roundstats.operators.ranking import build_value_sort_order
from roundstats.schema import MARKET_COLUMNS, REGULAR_APPEARANCE_THRESHOLD
from roundstats.sources.market import (
    get_current_market,
    decode_payloads,
    get_latest_per_round,
    extract_market_records,
)
from roundstats.workspace import materialize, materialize_with, stage

SCOUT_PREFIX = "scout_"


def with_position_label(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("posicao_id", decode_position(F.col("posicao_id")))


def get_payload_statuses(payloads_df: DataFrame) -> DataFrame:
    """Return each payload's status and record counts. Deduplicating after decoding avoids shuffling the bodies."""
    n_records = F.array_size("records").cast("bigint")
    statuses_df = decode_payloads(payloads_df, columns=()).select(
        "payload_id",
        "fetched_at",
        "status",
        n_records.alias("n_records"),
        (F.col("n_elements") - n_records).alias("n_other"),
    )
    deduplicated_df = statuses_df.groupBy(*statuses_df.columns).agg(
        F.count("*").alias("n_copies")
    )
    return deduplicated_df.select(
        "payload_id", "fetched_at", "n_copies", "status", "n_records", "n_other"
    )


def flatten_record_fields(payloads_df: DataFrame) -> DataFrame:
    """Return one row per flattened field of every record, regardless of field name or type."""
    return extract_market_records(payloads_df, columns=(), member_prefix="").select(
        "payload_id", "record_no", F.inline("members")
    )


def summarize_field_usage(payloads_df: DataFrame) -> DataFrame:
    """Report how often each field name and value type occurs in the feed, and when it was first and last seen."""
    records_df = extract_market_records(
        payloads_df, columns=(), member_prefix="", member_fields=["kind"]
    )
    fields_df = records_df.select(
        "payload_id",
        "fetched_at",
        F.posexplode_outer("members").alias("place", "member"),
    )
    # Count each record once, at its first field, to get the total without decoding the payloads again.
    per_payload_df = fields_df.groupBy(
        "payload_id", "fetched_at", "member.name", "member.kind"
    ).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("opened"),
    )
    usage_df = per_payload_df.groupBy("name", "kind").agg(
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_payloads"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.sum("opened").alias("opened"),
    )
    usage_df, metrics = materialize_with(usage_df, all_records=F.sum("opened"))
    return usage_df.filter(F.col("name").isNotNull()).select(
        "name",
        "kind",
        "n_records",
        "n_payloads",
        (F.col("n_records") / F.lit(metrics["all_records"]).cast("double")).alias(
            "share"
        ),
        "first_seen",
        "last_seen",
        F.col("name").isin(*MARKET_COLUMNS).alias("picked"),
    )


def compute_scout_totals(payloads_df: DataFrame) -> DataFrame:
    """Aggregate scout actions per position. Counts are season-to-date, so only each athlete's latest record is used."""
    athletes_df = with_position_label(
        get_current_market(payloads_df, ["posicao_id"], SCOUT_PREFIX)
    )
    scouts_df = athletes_df.select("posicao_id", F.inline("members")).filter(
        F.col("kind") == "number"
    )
    action = F.substr("name", F.lit(len(SCOUT_PREFIX) + 1)).alias("action")
    return scouts_df.groupBy("posicao_id", action).agg(
        F.count("*").alias("n_athletes"),
        F.sum("number_value").alias("total"),
        F.max("number_value").alias("highest"),
    )


def rank_value_picks(
    market_df: DataFrame,
    history_df: DataFrame,
    appearance_threshold: int = REGULAR_APPEARANCE_THRESHOLD,
) -> DataFrame:
    """Rank athletes within each position by historical mean points per unit of current price.

    `market_df` has one row per athlete. The rank is null for athletes without a positive price,
    or with at most `appearance_threshold` appearances in `history_df`.
    """
    appearances_df = history_df.filter(
        F.col("entrou_em_campo") & finite(F.col("pontos_num")).isNotNull()
    )
    history_stats_df = appearances_df.groupBy("atleta_id").agg(
        F.count("*").alias("appearances"), F.avg("pontos_num").alias("mean_points")
    )
    athletes_df = with_position_label(market_df).select(
        "atleta_id", "apelido", "posicao_id", "preco_num"
    )
    athletes_df = athletes_df.join(history_stats_df, "atleta_id", "left").fillna(
        {"appearances": 0}
    )
    is_eligible = (F.col("appearances") > appearance_threshold) & (
        F.col("preco_num") > 0
    )
    athletes_df = athletes_df.withColumn(
        "expected_ratio", F.when(is_eligible, F.col("mean_points") / F.col("preco_num"))
    )
    ranked_df = add_group_row_number(
        athletes_df,
        ["posicao_id"],
        build_value_sort_order("atleta_id", "expected_ratio"),
        "rank",
    )
    return ranked_df.withColumn(
        "rank", F.when(F.col("expected_ratio").isNotNull(), F.col("rank"))
    )


def reconcile_prices(
    records_df: DataFrame,
    season_panel_df: DataFrame,
    tolerance: float = PRICE_TOLERANCE,
) -> DataFrame:
    """Compare the latest market and panel prices per athlete and round, for the rounds that both sources cover."""
    join_keys = ["atleta_id", "rodada_id"]
    presence_flag = F.lit(True)
    market_df = get_latest_per_round(records_df)
    market_df = market_df.select(
        *join_keys,
        F.col("preco_num").alias("market_price"),
        presence_flag.alias("in_market")
    )
    panel_df = latest_lines(season_panel_df, ["preco_num"])
    panel_df = panel_df.select(
        *join_keys,
        F.col("preco_num").alias("panel_price"),
        presence_flag.alias("in_panel")
    )
    joined_df = materialize(market_df.join(panel_df, join_keys, "full"))
    coverage_df = joined_df.groupBy("rodada_id").agg(
        (F.max("in_market") & F.max("in_panel")).alias("shared")
    )
    shared_rounds = Lookup.of(coverage_df.filter("shared").select("rodada_id"))
    panel_price = F.col("panel_price")
    market_price = F.col("market_price")
    status = (
        F.when(F.col("in_panel").isNull(), "market_only")
        .when(F.col("in_market").isNull(), "panel_only")
        .when(
            panel_price.eqNullSafe(market_price)
            | (F.abs(panel_price - market_price) <= tolerance),
            "match",
        )
        .otherwise("differs")
    )
    comparable_df = join_lookup(joined_df, shared_rounds, ["rodada_id"], "left_semi")
    return comparable_df.select(
        *join_keys, "market_price", "panel_price", status.alias("status")
    )


def derive_player_rounds(records_df: DataFrame) -> DataFrame:
    """Return one row per athlete and round, deriving the played flag the feed lacks from an increase in `jogos_num`.

    Round 1 is compared with zero games. The flag is null if the count for this round or the immediately
    preceding one is unknown.
    """
    latest_df = stage(get_latest_per_round(records_df))
    next_round = F.try_add("rodada_id", F.lit(1)).alias("rodada_id")
    previous_round_df = latest_df.select(
        "atleta_id", next_round, F.col("jogos_num").alias("earlier")
    )
    previous_games = F.when(F.col("rodada_id") == 1, 0).otherwise(F.col("earlier"))
    joined_df = latest_df.join(previous_round_df, ["atleta_id", "rodada_id"], "left")
    return joined_df.withColumn(
        "entrou_em_campo", F.col("jogos_num") > previous_games
    ).drop("earlier")


def compute_play_rates(
    records_df: DataFrame, season_panel_df: DataFrame, latest_round_df: DataFrame
) -> DataFrame:
    """Compute, per `status_id`, the rate at which athletes listed with that status played the next round.

    The outcome for an athlete and round is the last row in `latest_round_df`, falling back to the latest panel row.
    """
    join_keys = ["atleta_id", "rodada_id"]
    played = F.col("entrou_em_campo")
    listings_df = get_latest_per_round(records_df).withColumn(
        "rodada_id", F.try_add("rodada_id", F.lit(1))
    )
    panel_outcomes_df = season_panel_df.select(
        *join_keys, played, *ROW_VERSION_COLUMNS, F.lit(False).alias("is_newest")
    )
    latest_outcomes_df = latest_round_df.select(
        *join_keys, played, "row_id", F.lit(True).alias("is_newest")
    )
    outcomes_df = get_latest_per_key(
        union_rounds([panel_outcomes_df, latest_outcomes_df]).dropna(subset=join_keys),
        join_keys,
        ["is_newest", *ROW_VERSION_COLUMNS],
    )
    counts_df = (
        listings_df.join(outcomes_df, join_keys, "left")
        .groupBy("status_id")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(played).alias("n_played"),
            F.count_if(~played).alias("n_not_played"),
            F.count_if(played.isNull()).alias("n_unknown"),
        )
    )
    return counts_df.withColumn(
        "play_rate", F.try_divide("n_played", F.col("n_played") + F.col("n_not_played"))
    )

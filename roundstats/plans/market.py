"""Jobs that process the raw market feed payloads in the `market_payloads` table.

See `roundstats.sources.market` for how payloads are parsed into records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roundstats.operators import market
from roundstats.operators.curation import curate_round
from roundstats.operators.panel import filter_seasons, with_season
from roundstats.schema import (
    CURRENT_SEASON,
    REGULAR_APPEARANCE_THRESHOLD,
    REPORT_SEASONS,
)
from roundstats.sources.market import (
    get_current_market,
    decode_payloads,
    deduplicate_payloads,
    explode_records,
    read_payloads,
    rejected_payloads,
)
from roundstats.sources.stored import store
from roundstats.sources.tables import read_panel, read_table
from roundstats.workspace import materialize, resolve_output_folder


def load_market(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse the payloads into the typed `market` table and record invalid ones in `rejected_payloads`."""
    output_dir = resolve_output_folder(spark, output)
    decoded = materialize(
        decode_payloads(deduplicate_payloads(read_payloads(spark, data_dir)))
    )
    store(rejected_payloads(decoded), f"{output_dir}/rejected_payloads")
    return store(explode_records(decoded), f"{output_dir}/market")


def audit_market_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each payload is valid, with the reason if it is not."""
    return market.get_payload_statuses(read_payloads(spark, data_dir))


def flatten_market_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record by one level, keeping all fields, including those not in the schema."""
    return market.flatten_record_fields(read_payloads(spark, data_dir))


def market_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the feed: its fields and value types, their frequency and when they first appeared."""
    return market.summarize_field_usage(read_payloads(spark, data_dir))


def market_scout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the season's scout statistics by position, using each athlete's latest record."""
    return market.compute_scout_totals(read_payloads(spark, data_dir))


def market_value_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = REPORT_SEASONS,
    threshold: int = REGULAR_APPEARANCE_THRESHOLD,
) -> DataFrame:
    """Rank the athletes on the market within each position by their points in `seasons` per unit of current price."""
    current_market = get_current_market(
        read_payloads(spark, data_dir), ["apelido", "posicao_id", "preco_num"]
    )
    return market.rank_value_picks(
        current_market, filter_seasons(read_panel(spark, data_dir), seasons), threshold
    )


def market_panel_reconcile(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Reconcile feed and panel prices by athlete and round, including records found in only one source."""
    decoded = decode_payloads(
        read_payloads(spark, data_dir), ["atleta_id", "rodada_id", "preco_num"]
    )
    return market.reconcile_prices(
        explode_records(decoded), filter_seasons(read_panel(spark, data_dir), [season])
    )


def curate_market_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    output: str | None = None,
) -> DataFrame:
    """Write the season's `market_appearances` using only the feed, inferring who played from the game count."""
    output_dir = resolve_output_folder(spark, output)
    decoded = materialize(decode_payloads(read_payloads(spark, data_dir)))
    store(rejected_payloads(decoded), f"{output_dir}/rejected_payloads")
    player_rounds = with_season(
        market.derive_player_rounds(explode_records(decoded)), season
    )
    return store(curate_round(player_rounds), f"{output_dir}/market_appearances")


def status_play_rates(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Compute the rate at which athletes play the next round, by market availability status."""
    decoded = decode_payloads(
        read_payloads(spark, data_dir), ["atleta_id", "rodada_id", "status_id"]
    )
    panel = filter_seasons(read_panel(spark, data_dir), [season])
    return market.compute_play_rates(
        explode_records(decoded), panel, read_table(spark, data_dir, "current_round")
    )

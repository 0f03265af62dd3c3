"""Jobs that validate and maintain the raw panel (the `player_rounds` table)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.operators import describe, panel_checks
from roundstats.operators.ordering import get_latest_per_key
from roundstats.operators.panel import (
    ROUND_KEY,
    ROUND_PARTITION_COLUMNS,
    standardize_current_round,
    has_round_key,
    latest_lines,
    with_finite_numbers,
    with_round_block,
)
from roundstats.schema import CURRENT_SEASON, FEED_COLUMNS
from roundstats.sources.merging import append_batch, merge_into
from roundstats.sources.stored import VersionedTable, store
from roundstats.sources.tables import read_panel, read_table
from roundstats.workspace import resolve_output_folder

FREQUENT_SHARE = 0.005

_MERGED_COLUMNS = ("year", *FEED_COLUMNS, "action")


def upsert_current_round(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    output: str | None = None,
) -> DataFrame:
    """Upsert the current round, including corrections, into a panel table keyed by season, round and athlete.

    The first run initializes `merged_panel` with the latest published row for each key. The round's
    last row for each key then fully replaces the existing row ('updated') or is added ('inserted').
    Only the affected partitions are rewritten, in one atomic commit, so the merge is safe to rerun.
    Rows with a null key column are quarantined in the `unkeyed_*` tables, once each.
    """
    output_dir = resolve_output_folder(spark, output)
    target_table = VersionedTable(
        spark, f"{output_dir}/merged_panel", ROUND_PARTITION_COLUMNS
    )
    if not target_table.exists:
        panel = read_panel(spark, data_dir)
        store(panel.filter(~has_round_key()), f"{output_dir}/unkeyed_panel_lines")
        initial_df = latest_lines(panel, list(FEED_COLUMNS)).withColumn(
            "action", F.lit("kept")
        )
        target_table.replace(with_round_block(initial_df.select(*_MERGED_COLUMNS)))
    round_df = standardize_current_round(
        read_table(spark, data_dir, "current_round"), season
    )
    quarantine = VersionedTable(spark, f"{output_dir}/unkeyed_round_lines")
    null_key_df = round_df.filter(~has_round_key())
    append_batch(
        quarantine,
        null_key_df.subtract(quarantine.read()) if quarantine.exists else null_key_df,
    )
    updates_df = with_finite_numbers(
        round_df.filter(has_round_key()).select("row_id", "year", *FEED_COLUMNS)
    )
    merge_into(target_table, with_round_block(updates_df), _merge_round_updates)
    return target_table.read().select(*_MERGED_COLUMNS)


def repeated_round_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find athletes listed more than once in a round, distinguishing exact duplicates from conflicting versions."""
    return panel_checks.find_duplicate_keys(read_panel(spark, data_dir))


def price_continuity_breaks(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = panel_checks.PRICE_TOLERANCE,
) -> DataFrame:
    """Find derived opening prices that differ from the athlete's closing price in the previous round."""
    return panel_checks.find_price_discontinuities(
        read_panel(spark, data_dir), tolerance
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of nicknames, athletes and clubs per season, to size the encoding before training."""
    columns = ["apelido", "atleta_id", "clube_id"]
    return describe.approximate_distinct_counts(
        read_panel(spark, data_dir), "year", columns
    )


def frequent_nicknames(
    spark: SparkSession, data_dir: str, *, least_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find published nicknames that account for a large share of the panel and skew aggregations by nickname."""
    return describe.find_heavy_hitters(
        read_panel(spark, data_dir), "apelido", least_share
    )


def _merge_round_updates(stacked: DataFrame) -> DataFrame:
    """Deduplicate existing and incoming rows by key. Existing rows have a null `row_id`, so incoming rows win."""
    row_id = F.col("row_id")
    latest_df = get_latest_per_key(
        stacked, ROUND_KEY, ["row_id"], was_stored=F.max(row_id.isNull())
    )
    action = (
        F.when(row_id.isNull(), F.col("action"))
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return latest_df.withColumn("action", action).drop("row_id", "was_stored")

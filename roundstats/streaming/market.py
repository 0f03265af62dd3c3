"""Streaming jobs over the responses in the `market_payloads` table.

Each job records invalid responses in `<table>_rejected_payloads` and keeps running.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.operators.market import with_position_label
from roundstats.operators.periods import (
    PERIOD_COLUMNS,
    price_periods,
    get_active_periods,
)
from roundstats.schema import MARKET_COLUMNS
from roundstats.sources.market import (
    decode_payloads,
    deduplicate_payloads,
    explode_records,
    latest_per_athlete,
    read_market_latest,
    rejected_payloads,
)
from roundstats.sources.merging import append_batch, rebalance_for_write, merge_into
from roundstats.sources.stored import PartitionSpec, VersionedTable
from roundstats.sources.tables import ensure_min_partitions
from roundstats.streaming.running import BatchHandler, TriggerConfig
from roundstats.workspace import resolve_output_folder

_DAYS_PER_WEEK = 7
# Sentinel partition value for open periods; sorts after every real week.
_NOT_ENDED = 2**31 - 1


def stream_market_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Upsert each athlete's latest record into `market_latest`. Stale and duplicate responses have no effect.

    A micro-batch writes only the athletes it contains. Superseded records remain in the table until
    compaction, so read it with `roundstats.sources.market.read_market_latest`.
    """
    output_dir = resolve_output_folder(spark, output)
    table = VersionedTable(spark, f"{output_dir}/market_latest")

    def upsert(records_df: DataFrame, batch_id: int | None) -> None:
        append_batch(table, records_df, batch_id, latest_per_athlete)

    _run_market_stream(spark, data_dir, list(MARKET_COLUMNS), upsert, table, pace)
    return read_market_latest(spark, output_dir)


def stream_market_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Maintain `market_daily`, the price statistics per day and position, counting each response once.

    Statistics are first stored per response. A duplicate has the same timestamp as its original, so it
    lands in the same week partition however late it arrives, and deduplication reads only that partition.
    """
    output_dir = resolve_output_folder(spark, output)
    payload_table = VersionedTable(spark, f"{output_dir}/payload_prices", ["week"])
    daily_table = VersionedTable(spark, f"{output_dir}/market_daily", ["week"])

    def process_batch(records_df: DataFrame, batch_id: int | None) -> None:
        stats_df = _aggregate_payload_prices(records_df)
        merge_into(
            payload_table,
            stats_df,
            lambda df: df.dropDuplicates(["payload_id", "posicao_id"]),
            batch_id,
        )
        affected_weeks = payload_table.last_written
        daily_table.replace(
            _aggregate_daily_prices(payload_table.read(affected_weeks)), affected_weeks
        )

    return _run_market_stream(
        spark, data_dir, ["posicao_id", "preco_num"], process_batch, daily_table, pace
    ).drop("week")


def stream_price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Maintain `price_periods`, each athlete's market price history as validity periods (SCD Type 2).

    A late response can split any period, so the quotes are also stored, partitioned by week. Periods
    are partitioned by the week in which they end. A micro-batch recomputes only the weeks from its
    earliest quote onward, which is just the current week unless data arrives late.
    """
    output_dir = resolve_output_folder(spark, output)
    quotes_table = VersionedTable(spark, f"{output_dir}/price_quotes", ["week"])
    periods_table = VersionedTable(spark, f"{output_dir}/price_periods", ["week"])

    def process_batch(records_df: DataFrame, batch_id: int | None) -> None:
        new_quotes_df = records_df.dropna().withColumn(
            "week", _week_index("fetched_at")
        )
        # Commit the periods first, because rebuilding them needs the stored quotes from before this batch.
        if not periods_table.has_batch(batch_id):
            periods_table.replace(
                *_rebuild_affected_periods(periods_table, quotes_table, new_quotes_df),
                batch_id,
            )
        merge_into(quotes_table, new_quotes_df, lambda df: df.distinct(), batch_id)

    return _run_market_stream(
        spark, data_dir, ["atleta_id", "preco_num"], process_batch, periods_table, pace
    ).select(*PERIOD_COLUMNS)


def _run_market_stream(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    handle: BatchHandler,
    table: VersionedTable,
    pace: TriggerConfig,
) -> DataFrame:
    """Decode each micro-batch once, store the rejected responses and pass the records to `handle`."""
    rejected_table = VersionedTable(spark, f"{table.path}_rejected_payloads")

    def process_batch(payloads_df: DataFrame, batch_id: int | None) -> None:
        decoded_df = decode_payloads(
            deduplicate_payloads(ensure_min_partitions(payloads_df)), columns
        ).persist()
        try:
            append_batch(rejected_table, rejected_payloads(decoded_df), batch_id)
            handle(explode_records(decoded_df), batch_id)
        finally:
            decoded_df.unpersist()

    return pace.run(pace.read(spark, data_dir, "market_payloads"), process_batch, table)


def _week_index(column: str) -> Column:
    return F.floor(F.unix_date(F.col(column).cast("date")) / _DAYS_PER_WEEK).cast("int")


def _rebuild_affected_periods(
    periods_table: VersionedTable, quotes_table: VersionedTable, quotes_df: DataFrame
) -> tuple[DataFrame, list[PartitionSpec]]:
    """Recompute the periods for the weeks affected by new quotes, and return them with the partitions to overwrite."""
    active_periods_df, period_partitions = None, []
    first_week = (
        quotes_df.agg(F.min("week")).first()[0] if periods_table.exists else None
    )
    if first_week is not None:
        period_partitions, quote_partitions = (
            [p for p in table.partitions if int(p["week"]) >= first_week]
            for table in (periods_table, quotes_table)
        )
        cutoff = F.date_from_unix_date(F.lit(first_week * _DAYS_PER_WEEK)).cast(
            "timestamp_ntz"
        )
        active_periods_df = get_active_periods(
            periods_table.read(period_partitions),
            quotes_table.read(quote_partitions),
            cutoff,
        )
        quotes_df = quotes_df.unionByName(
            quotes_table.read(quote_partitions)
        ).distinct()
    rebuilt_df = price_periods(quotes_df, active_periods_df).withColumn(
        "week", F.coalesce(_week_index("valid_to"), F.lit(_NOT_ENDED))
    )
    return rebalance_for_write(rebuilt_df, periods_table), period_partitions


def _aggregate_payload_prices(records_df: DataFrame) -> DataFrame:
    market_day = F.col("fetched_at").cast("date").alias("market_day")
    stats_df = (
        with_position_label(records_df)
        .groupBy("payload_id", market_day, "posicao_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count("preco_num").alias("n_prices"),
            F.sum("preco_num").alias("price_sum"),
            F.min("preco_num").alias("min_price"),
            F.max("preco_num").alias("max_price"),
        )
    )
    return stats_df.withColumn("week", _week_index("market_day"))


def _aggregate_daily_prices(payload_stats_df: DataFrame) -> DataFrame:
    return payload_stats_df.groupBy("week", "market_day", "posicao_id").agg(
        F.sum("n_records").alias("n_records"),
        F.min("min_price").alias("min_price"),
        F.try_divide(F.sum("price_sum"), F.sum("n_prices")).alias("mean_price"),
        F.max("max_price").alias("max_price"),
    )

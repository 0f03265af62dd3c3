"""Streaming ingestion of round files under a root path, from directories or from its `round_files` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.schema import TRAINING_SEASONS
from roundstats.sources.file_tree import Selection, open_file_tree
from roundstats.sources.merging import make_sum_reducer, merge_into
from roundstats.sources.raw_panel import RawPanel
from roundstats.sources.stored import VersionedTable
from roundstats.sources.tables import ensure_min_partitions
from roundstats.streaming.running import TriggerConfig
from roundstats.workspace import resolve_output_folder


def stream_round_files(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    pace: TriggerConfig = TriggerConfig(),
    output: str | None = None,
) -> DataFrame:
    """Append new round files to the stored raw panel and incrementally update `round_totals`.

    Files that cannot be loaded are recorded in `raw_panel_skipped_files` and do not fail the stream.
    """
    output_dir = resolve_output_folder(spark, output)
    raw_panel = RawPanel(spark, output_dir)
    totals_table = VersionedTable(spark, f"{output_dir}/round_totals", ["year"])

    def process_batch(files_df: DataFrame, batch_id: int | None) -> None:
        raw_panel.add_batch(ensure_min_partitions(files_df), batch_id)
        # Each file belongs to exactly one batch, so distinct file counts can also be summed across batches.
        merge_into(
            totals_table,
            _compute_round_totals(raw_panel.newest_records()),
            make_sum_reducer("year", "rodada_id"),
            batch_id,
        )

    files_stream = open_file_tree(spark, root, Selection.of_rounds(seasons)).stream(
        pace.files_per_batch
    )
    return pace.run(files_stream, process_batch, totals_table)


def _compute_round_totals(records_df: DataFrame) -> DataFrame:
    has_played = F.col("entrou_em_campo")
    return records_df.groupBy("year", "rodada_id").agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_rows"),
        F.count_if(has_played).alias("n_played"),
        F.sum(F.when(has_played, F.col("pontos_num"))).alias("total_points"),
    )

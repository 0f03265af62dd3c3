"""Jobs that ingest round files and validate the source file tree.

`root` is a directory with `data/<season>/` folders at any depth below it, or one that holds such a
tree in packed form: either the `round_files` table or the archive written by `pack_round_files`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.operators import file_checks
from roundstats.operators.curation import curate_round
from roundstats.plans.inputs import load_round, build_round_selection
from roundstats.schema import CURRENT_ROUND, CURRENT_SEASON, TRAINING_SEASONS
from roundstats.sources.file_tree import (
    Selection,
    open_file_tree,
    update_file_archive,
    build_round_file_pattern,
)
from roundstats.sources.raw_panel import RawPanel
from roundstats.sources.stored import store
from roundstats.workspace import resolve_output_folder

# One cutoff per run: a backfill up to a date, a catch-up run, and a routine incremental run.
BACKFILL_CUTOFFS = ("2023-10-01 00:00:00", None, None)


def load_seasons(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    output: str | None = None,
) -> DataFrame:
    """Load the round files of the given seasons into the raw panel table, aligning columns by name.

    A rerun overwrites only these seasons. Unreadable files are skipped entirely and recorded in
    `raw_panel_skipped_files`; the job fails only if no file can be read.
    """
    panel = RawPanel(spark, resolve_output_folder(spark, output))
    panel.load(open_file_tree(spark, root, Selection.of_rounds(seasons)), seasons)
    return panel.records()


def load_history(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load every file in every season folder, regardless of file name, into the `history` table.

    If `seasons` is given, only those seasons are read and overwritten.
    """
    history = RawPanel(spark, resolve_output_folder(spark, output), "history")
    history.load(open_file_tree(spark, root, Selection.of_folders(seasons)), seasons)
    return history.records()


def resume_season_load(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    cutoffs: Sequence[str | None] = BACKFILL_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load new round files into the raw panel table and report which run loaded each file.

    Each cutoff triggers one run. A run considers the files that landed before that UTC timestamp (all
    files for None) and ingests those that no earlier run has loaded or skipped. Runs are atomic: an
    interrupted run commits nothing and is safe to retry.
    """
    panel = RawPanel(spark, resolve_output_folder(spark, output))
    tree = open_file_tree(spark, root, Selection.of_rounds(seasons))
    files = tree.files()
    for cutoff in cutoffs:
        panel.add_new(
            files
            if cutoff is None
            else files.filter(F.col("landed_at") < F.to_timestamp_ntz(F.lit(cutoff)))
        )
    panel.report_skipped(tree if None in cutoffs else None)
    grouped_by_file = panel.records("run_no").groupBy("file_path", "run_no", "year")
    return grouped_by_file.agg(
        F.count("*").alias("n_rows"), F.sum("pontos_num").alias("total_points")
    )


def prepare_current_round(
    spark: SparkSession,
    root: str,
    *,
    season: int = CURRENT_SEASON,
    round_no: int = CURRENT_ROUND,
    files: Sequence[str] | None = None,
    transliterate: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load a single round's files and curate its records for scoring, independently of other rounds.

    Reads each league's file for the round by default. `files` overrides this with paths relative to `root`.
    """
    selection = build_round_selection(season, round_no, files)
    return curate_round(
        load_round(
            spark, root, selection, season, resolve_output_folder(spark, output)
        ),
        transliterate,
    )


def pack_round_files(
    spark: SparkSession, root: str, *, output: str | None = None
) -> DataFrame:
    """Compact a tree of small files into `round_archive`, which supports selective reads by season or round.

    The output folder can then be used as the `root` of any load. A rerun adds newly landed files.
    Returns the archived files with the size and SHA-256 checksum of their contents.
    """
    archive_df = update_file_archive(
        open_file_tree(spark, root), resolve_output_folder(spark, output)
    )
    return archive_df.withColumn("sha256", F.sha2("file_bytes", 256)).drop("file_bytes")


def audit_round_files(
    spark: SparkSession, root: str, *, seasons: Sequence[int] = TRAINING_SEASONS
) -> DataFrame:
    """Report whether the season load ingests each file in the tree, with the reason if it does not."""
    return file_checks.get_file_statuses(
        open_file_tree(spark, root), build_round_file_pattern(seasons)
    )


def missing_round_files(
    spark: SparkSession, root: str, *, seasons: Sequence[int] = TRAINING_SEASONS
) -> DataFrame:
    """List each league's missing round files, distinguishing gaps from upcoming rounds."""
    return file_checks.find_missing_rounds(open_file_tree(spark, root).paths(), seasons)


def header_drift(
    spark: SparkSession, root: str, *, seasons: Sequence[int] = TRAINING_SEASONS
) -> DataFrame:
    """Report schema drift in the round files by season, including missing required columns."""
    return file_checks.summarize_column_usage(
        open_file_tree(spark, root, Selection.of_rounds(seasons)).files()
    )


def union_extra_columns(
    spark: SparkSession, root: str, *, seasons: Sequence[int] = TRAINING_SEASONS
) -> DataFrame:
    """Unpivot the columns present in only some round files to long format, so no published value is lost."""
    return file_checks.extract_extra_fields(
        open_file_tree(spark, root, Selection.of_rounds(seasons)).files()
    )


def quarantine_bad_cells(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] = TRAINING_SEASONS,
    output: str | None = None,
) -> DataFrame:
    """Write to `bad_cells` the values that the season load sets to null because they fail type casting."""
    cast_failures = file_checks.find_cast_failures(
        open_file_tree(spark, root, Selection.of_rounds(seasons)).files()
    )
    return store(cast_failures, f"{resolve_output_folder(spark, output)}/bad_cells")

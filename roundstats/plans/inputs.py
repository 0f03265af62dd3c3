"""Input loaders shared across jobs.

A data folder normally contains the `player_rounds` table. If not, it may be the output folder of an
earlier job: reports then read its `appearances` table as is, or fall back to curating its `raw_panel`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roundstats.ml.model import PointsModel
from roundstats.ml.splitting import assign_split
from roundstats.operators.curation import (
    CuratedAppearances,
    Curation,
    curate,
    curate_round,
)
from roundstats.operators.panel import standardize_current_round, filter_seasons
from roundstats.sources.file_tree import Selection, open_file_tree
from roundstats.sources.raw_panel import RawPanel
from roundstats.sources.stored import VersionedTable, store
from roundstats.sources.tables import has_table, read_panel, read_table
from roundstats.workspace import stage

APPEARANCES_TABLE = "appearances"


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows from `player_rounds`, falling back to a raw panel previously loaded into the folder."""
    if (
        has_table(spark, data_dir, "player_rounds")
        or not RawPanel(spark, data_dir).table.exists
    ):
        return read_panel(spark, data_dir)
    return RawPanel(spark, data_dir).records()


def read_curation(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int],
    transliterate: bool = False,
) -> Curation:
    """Build a `Curation` for the given seasons of the panel, treating the latest as the current season."""
    return Curation(
        read_raw_rows(spark, data_dir), seasons, max(seasons), transliterate
    )


def read_curated(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int],
    transliterate: bool = False,
) -> Curation | CuratedAppearances:
    """Return a source of the seasons' appearances and totals: the stored table if usable, else a new `Curation`."""
    if not has_table(spark, data_dir, "player_rounds"):
        appearances_table = VersionedTable(spark, f"{data_dir}/{APPEARANCES_TABLE}")
        if appearances_table.exists:
            return CuratedAppearances(
                filter_seasons(appearances_table.read(), seasons), transliterate
            )
    return read_curation(spark, data_dir, seasons, transliterate)


def read_appearances(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int],
    transliterate: bool = False,
) -> DataFrame:
    return read_curated(spark, data_dir, seasons, transliterate).appearances()


def read_examples(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int],
    transliterate: bool = False,
) -> DataFrame:
    """Return the appearances with `split` and `fold` columns, materialized because training makes many passes."""
    return stage(
        assign_split(read_appearances(spark, data_dir, seasons, transliterate))
    )


def read_round_appearances(
    spark: SparkSession, data_dir: str, season: int, transliterate: bool = False
) -> DataFrame:
    """Read the current round and curate it independently of the panel."""
    return curate_round(
        standardize_current_round(read_table(spark, data_dir, "current_round"), season),
        transliterate,
    )


def load_appearances(
    spark: SparkSession,
    root: str,
    selection: Selection,
    output_dir: str,
    transliterate: bool = False,
) -> DataFrame:
    """Load the selected round files into `raw_panel` and curate them into `appearances`, both under `output_dir`."""
    panel = RawPanel(spark, output_dir)
    seasons = selection.seasons
    panel.load(open_file_tree(spark, root, selection), seasons)
    panel.require_feed_columns(seasons)
    return store(
        curate(panel.records(), seasons, max(seasons), transliterate),
        f"{output_dir}/{APPEARANCES_TABLE}",
    )


def build_round_selection(
    season: int, round_no: int, files: Sequence[str] | None
) -> Selection:
    """Select `files` (paths relative to the root) if given, otherwise each league's file for the round."""
    return (
        Selection.of_paths(files)
        if files
        else Selection.of_rounds([season], [round_no])
    )


def load_round(
    spark: SparkSession, root: str, selection: Selection, season: int, output_dir: str
) -> DataFrame:
    """Load a single round's files into `round_lines` and validate that all feed columns are present."""
    round_panel = RawPanel(spark, output_dir, "round_lines")
    round_panel.load(open_file_tree(spark, root, selection, season), seasons=None)
    round_panel.require_feed_columns([season])
    return round_panel.records()


def ensure_model(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[int],
    path: str,
    transliterate: bool = False,
) -> str:
    """Fit the points model on the panel and save it to `path`, unless a saved model already exists there."""
    if not PointsModel.is_saved(spark, path):
        PointsModel.fit(
            read_examples(spark, data_dir, seasons, transliterate),
            transliterate=transliterate,
        ).save(path)
    return path

"""The raw panel table and its log of processed files.

Records and file entries are partitions of the same table. Both are written in a single pass and
committed atomically, so a file is never logged without its records or loaded without being logged.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.operators.joins import Lookup, join_lookup
from roundstats.schema import FEED_COLUMNS, require_columns
from roundstats.sources.file_tree import FileTree
from roundstats.sources.merging import append_batch, compact
from roundstats.sources.round_files import STATUS_LOADED, RECORD_COLUMNS, parse_files
from roundstats.sources.stored import ALL_PARTITIONS, StagedWrite, VersionedTable, store

log = logging.getLogger(__name__)

_RECORDS_PARTITION = {"entry": "record"}
_LOADED_FILES_PARTITION = {"entry": "loaded_file"}
_SKIPPED_FILES_PARTITION = {"entry": "skipped_file"}


class NoReadableFilesError(RuntimeError):
    """Raised when a load finds no readable files, usually because of a wrong root path or season."""


class RawPanel:
    """Manages the table `<folder>/<name>` and its report `<folder>/<name>_skipped_files`."""

    def __init__(self, spark: SparkSession, folder: str, name: str = "raw_panel"):
        self.table = VersionedTable(spark, f"{folder}/{name}", ["entry", "year"])
        self._report_path = f"{folder}/{name}_skipped_files"

    def records(self, *extra_columns: str) -> DataFrame:
        """Return the typed records. `extra_columns` may include `run_no`, the write that added each record."""
        return self.table.read([_RECORDS_PARTITION]).select(
            *RECORD_COLUMNS, *extra_columns
        )

    def newest_records(self) -> DataFrame:
        """Return the records added by the latest run."""
        return self.table.read_last_write([_RECORDS_PARTITION]).select(*RECORD_COLUMNS)

    def handled_files(self, seasons: Sequence[int] | None = None) -> DataFrame:
        """Return all loaded or skipped files, optionally filtered by season."""
        file_specs = [_LOADED_FILES_PARTITION, _SKIPPED_FILES_PARTITION]
        partitions = (
            file_specs
            if seasons is None
            else [{**spec, "year": season} for spec in file_specs for season in seasons]
        )
        return self.table.read(partitions).select(
            "file_path", "year", "status", "run_no"
        )

    def load(self, tree: FileTree, seasons: Sequence[int] | None) -> None:
        """Overwrite the given seasons, or the whole panel, with the files in `tree`."""
        staged = self._stage(tree.files())
        if not staged.has(_LOADED_FILES_PARTITION):
            raise NoReadableFilesError(
                f"None of the wanted round files under {tree.root} exists and can be read"
            )
        self.table.publish(
            staged,
            (
                ALL_PARTITIONS
                if seasons is None
                else [{"year": season} for season in seasons]
            ),
        )
        self.report_skipped(tree)

    def add_new(self, files_df: DataFrame, batch_id: int | None = None) -> None:
        """Append the files that no earlier run has processed."""
        self.table.publish(
            self._stage(self._unhandled(files_df) if self.table.exists else files_df),
            [],
            batch_id,
        )

    def add_batch(self, files_df: DataFrame, batch_id: int | None) -> None:
        """Append a micro-batch's new files and add its skipped files to the report. Idempotent on replay."""
        if not self.table.has_batch(batch_id):
            compact(self.table)
            self.add_new(files_df, batch_id)
        skipped_df = self.table.read_last_write([_SKIPPED_FILES_PARTITION]).select(
            "file_path", "year", "status"
        )
        append_batch(
            VersionedTable(self.table.spark, self._report_path), skipped_df, batch_id
        )

    def report_skipped(self, scanned_tree: FileTree | None = None) -> None:
        """Write the report of skipped files with their `status`.

        `scanned_tree` is a tree that the runs have fully scanned. Its files that failed to read are
        also reported, but are not marked as processed, so the next run retries them.
        """
        skipped_df = self.table.read([_SKIPPED_FILES_PARTITION]).select(
            "file_path", "year", "status"
        )
        log.info("Skipped files are listed in %s", self._report_path)
        store(
            (
                skipped_df
                if scanned_tree is None
                else scanned_tree.with_unread(skipped_df, self.handled_files())
            ),
            self._report_path,
        )

    def require_feed_columns(self, seasons: Sequence[int]) -> None:
        """Raise if a feed column is missing from every loaded file of these seasons, as it would be all null."""
        files_df = self.table.read(
            [{**_LOADED_FILES_PARTITION, "year": season} for season in seasons]
        )
        column_names_df = files_df.select(F.explode("header").alias("name")).filter(
            F.col("name").isin(*FEED_COLUMNS)
        )
        require_columns(
            column_names_df.agg(F.collect_set("name")).first()[0],
            FEED_COLUMNS,
            "every round file",
        )

    def _unhandled(self, files_df: DataFrame) -> DataFrame:
        """Find unprocessed files by path within their seasons, reading content only from the earliest new `landed_at` on."""
        seasons = files_df.agg(F.collect_set("year")).first()[0]
        new_paths_df = files_df.select("file_path", "landed_at").join(
            self.handled_files(seasons), "file_path", "left_anti"
        )
        new_files = Lookup.of(new_paths_df, since=F.min("landed_at").cast("string"))
        if not new_files.n_rows:
            return files_df.limit(0)
        landed_at = F.col("landed_at")
        recent_df = files_df.filter(
            landed_at.isNull()
            | (landed_at >= F.lit(new_files.totals["since"]).cast("timestamp_ntz"))
        )
        return join_lookup(
            recent_df, new_files.select("file_path"), ["file_path"], "left_semi"
        )

    def _stage(self, files_df: DataFrame) -> StagedWrite:
        entry_type = (
            F.when(F.col("record_no") > 0, _RECORDS_PARTITION["entry"])
            .when(F.col("status") == STATUS_LOADED, _LOADED_FILES_PARTITION["entry"])
            .otherwise(_SKIPPED_FILES_PARTITION["entry"])
        )
        run_no = F.lit(self.table.version + 1)
        return self.table.stage(
            parse_files(files_df).withColumns({"run_no": run_no, "entry": entry_type})
        )

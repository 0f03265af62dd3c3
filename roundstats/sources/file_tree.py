"""Discovery of round files stored at `<any folders>/data/<season>/rodada-<round>.csv`.

A root holds a file tree in one of three layouts: an archive written by `update_file_archive`, a flat
`round_files` table with one row per file, or plain directories. All return the same columns: `file_path`,
`landed_at`, `file_bytes` and `year` (the season). Each prunes unselected files as early as possible.
"""

import functools
import operator
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roundstats.functions.literals import create_empty_df
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.ordering import get_latest_per_key
from roundstats.schema import ROUNDS_PER_SEASON, TABLE_SCHEMAS
from roundstats.sources.folders import HadoopFolder, escape_glob
from roundstats.sources.merging import rebalance_for_write, merge_into
from roundstats.sources.stored import ALL_PARTITIONS, VersionedTable
from roundstats.sources.tables import (
    build_file_stream_reader,
    has_table,
    modification_time,
    read_table,
    ensure_min_partitions,
    stream_table,
)
from roundstats.workspace import materialize

PACKED_FILES_TABLE = "round_files"
ARCHIVE_TABLE = "round_archive"
ALL_ROUNDS = range(1, ROUNDS_PER_SEASON + 1)

_FILES_PER_TASK = 2_000
_BYTES_PER_TASK = 128 * 1024 * 1024
# Sentinel archive partition value for files outside a season folder or without a round file name.
_MISSING_NUMBER = -1
# Above this many rounds, filtering on the season folder is cheaper than filtering on each file name.
_MAX_PUSHDOWN_ROUNDS = 4
# Globs cannot negate a whole name, so these patterns match every name starting with "d" except `data`.
_NON_DATA_D_GLOBS = "d,d[!a]*,da,da[!t]*,dat,dat[!a]*,data?*"


def build_round_file_pattern(
    seasons: Iterable[int] | None, rounds: Iterable[int] = ALL_ROUNDS
) -> str:
    """Build a regex for the file paths of the given rounds. Group 1 is the season and group 2 the round."""
    return rf"/data/({_build_number_pattern(seasons)})/rodada-({_build_number_pattern(rounds)})\.csv\z"


def build_season_folder_pattern(seasons: Iterable[int] | None = None) -> str:
    """Build a regex for any file in the given season folders (all by default). Group 1 is the season."""
    return rf"/data/({_build_number_pattern(seasons)})/[^/]+\z"


@dataclass(frozen=True)
class Selection:
    """Selects files whose path matches `pattern` (all by default). The other fields are pruning hints."""

    pattern: str = ""
    seasons: Sequence[int] | None = None
    rounds: Sequence[int] | None = None
    paths: Sequence[str] | None = None

    @classmethod
    def of_rounds(
        cls, seasons: Sequence[int], rounds: Sequence[int] = ALL_ROUNDS
    ) -> "Selection":
        return cls(build_round_file_pattern(seasons, rounds), seasons, rounds)

    @classmethod
    def of_folders(cls, seasons: Sequence[int] | None = None) -> "Selection":
        """Select every file in the given season folders (all by default), regardless of file name."""
        return cls(build_season_folder_pattern(seasons), seasons)

    @classmethod
    def of_paths(cls, paths: Iterable[str]) -> "Selection":
        """Select exactly the given paths, relative to the root."""
        paths = [path.removeprefix("./") for path in paths]
        return cls(rf"^(?:\./)?(?:{'|'.join(map(re.escape, paths))})\z", paths=paths)

    def without(self, other: "Selection") -> "Selection":
        return replace(
            self, pattern=rf"(?s)^(?!.*?(?:{other.pattern})).*?(?:{self.pattern})"
        )

    def coarse_filter(self) -> Column:
        """Return a predicate that matches a superset of the selection and, unlike the regex, supports Parquet pushdown."""
        path = F.col("file_path")
        if self.paths is not None:
            return path.isin(*self.paths, *(f"./{name}" for name in self.paths))
        if self.seasons is None:
            return F.lit(True)
        if self.rounds is None or len(self.rounds) > _MAX_PUSHDOWN_ROUNDS:
            predicates = [path.contains(f"/data/{season}/") for season in self.seasons]
        else:
            predicates = [
                path.endswith(f"/data/{season}/rodada-{round_no}.csv")
                for season in self.seasons
                for round_no in self.rounds
            ]
        return functools.reduce(operator.or_, predicates, F.lit(False))


def open_file_tree(
    spark: SparkSession,
    root: str,
    selection: Selection = Selection(),
    season: int | None = None,
) -> "FileTree":
    """Return a `FileTree` for the selected files under `root`. `season` overrides the season parsed from each path."""
    if VersionedTable(spark, f"{root}/{ARCHIVE_TABLE}").exists:
        return ArchivedTree(spark, root, selection, season)
    return (PackedTree if has_table(spark, root, PACKED_FILES_TABLE) else FolderTree)(
        spark, root, selection, season
    )


def update_file_archive(tree: "FileTree", output_dir: str) -> DataFrame:
    """Upsert a tree's files into the archive in `output_dir` and return its rows with `year`, `round_no` and `n_bytes`.

    Only new, redelivered or previously unreadable files are fetched, and only their partitions
    are rewritten. Files deleted from the source tree are retained in the archive.
    """
    archive = VersionedTable(
        tree.spark, f"{output_dir}/{ARCHIVE_TABLE}", ["season", "round"]
    )
    files_df = tree.files()
    if archive.exists:
        archived_df = archive.read().filter("readable").select("file_path", "landed_at")
        unchanged_df = (
            tree.arrivals()
            .join(archived_df, ["file_path", "landed_at"], "left_semi")
            .select("file_path")
        )
        pending_paths = Lookup.of(
            tree.paths()
            .join(unchanged_df, "file_path", "left_anti")
            .select("file_path")
        )
        fetched_df = tree.with_unread(
            join_lookup(files_df, pending_paths, ["file_path"], "left_semi")
        )
        updates_df = _to_archive_rows(
            join_lookup(fetched_df, pending_paths, ["file_path"], "left_semi")
        )
        merge_into(
            archive,
            updates_df,
            lambda versions_df: get_latest_per_key(
                versions_df, ["file_path"], ["readable", "landed_at"]
            ),
        )
    else:
        archive.replace(
            rebalance_for_write(_to_archive_rows(tree.with_unread(files_df)), archive)
        )
    derived_cols = {
        name: F.nullif(partition_col, F.lit(_MISSING_NUMBER))
        for name, partition_col in (("year", "season"), ("round_no", "round"))
    }
    return (
        archive.read()
        .withColumns(derived_cols)
        .select("file_path", "landed_at", *derived_cols, "n_bytes", "file_bytes")
    )


@dataclass
class FileTree(ABC):
    spark: SparkSession
    root: str
    wanted: Selection
    season: int | None

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return `file_path`, `landed_at` and `year` for the files, without reading their contents."""

    def paths(self) -> DataFrame:
        """Return `file_path` and `year` for every file, without reading its contents."""
        return self.arrivals().drop("landed_at")

    @abstractmethod
    def files(self) -> DataFrame:
        """Return the files with their binary contents."""

    @abstractmethod
    def stream(self, files_per_batch: int) -> DataFrame:
        """Return the same rows as `files` as a streaming DataFrame."""

    def with_unread(
        self, report_df: DataFrame, processed_df: DataFrame | None = None
    ) -> DataFrame:
        """Append the files skipped by `files` to a report, setting `status` to 'unread' if that column exists.

        `processed_df` holds the `file_path` of every file read by a full scan. It defaults to `report_df`.
        """
        return report_df

    def _select(self, files_df: DataFrame) -> DataFrame:
        season_from_path = F.regexp_extract(
            "file_path", build_season_folder_pattern(), 1
        ).try_cast("int")
        season = season_from_path if self.season is None else F.lit(self.season)
        selected_df = files_df.filter(
            self.wanted.coarse_filter() & F.col("file_path").rlike(self.wanted.pattern)
        )
        return selected_df.withColumn("year", season)


class PackedTree(FileTree):
    """A file tree backed by a flat table. Files that were unreadable when it was written have null `file_bytes`."""

    def arrivals(self) -> DataFrame:
        return self._select(self._table().select("file_path", "landed_at"))

    def files(self) -> DataFrame:
        return ensure_min_partitions(self._select(self._table()))

    def stream(self, files_per_batch: int) -> DataFrame:
        return self._select(
            stream_table(self.spark, self.root, PACKED_FILES_TABLE, files_per_batch)
        )

    def _table(self) -> DataFrame:
        return read_table(self.spark, self.root, PACKED_FILES_TABLE)


class ArchivedTree(PackedTree):
    """A file tree backed by a table partitioned by season and round. Only selected partitions are listed and read."""

    def stream(self, files_per_batch: int) -> DataFrame:
        raise ValueError(
            f"Files do not land in the archive at {self.root}. Stream the tree that it was packed from."
        )

    def _table(self) -> DataFrame:
        seasons = self.wanted.seasons
        rounds = self.wanted.rounds
        partitions = (
            ALL_PARTITIONS
            if seasons is None
            else [{"season": season} for season in seasons]
        )
        if rounds is not None:
            partitions = [
                {**partition, "round": round_no}
                for partition in partitions
                for round_no in rounds
            ]
        archive = VersionedTable(self.spark, f"{self.root}/{ARCHIVE_TABLE}")
        return archive.read(partitions).select("file_path", "landed_at", "file_bytes")


class FolderTree(FileTree):
    """A file tree backed by directories. As usual in Spark, names starting with a dot or an underscore are ignored.

    `files` skips files that are corrupt or deleted during the read, and `with_unread` reports them. A
    stream would never revisit a skipped file, so it fails the micro-batch instead, allowing a retry.
    Spark returns no row for a zero-byte file, so such files have a path but no `landed_at` timestamp.
    """

    _SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

    def arrivals(self) -> DataFrame:
        return self._found.select("file_path", "landed_at", "year")

    def paths(self) -> DataFrame:
        if self._scan is None:
            return super().paths()
        # Build the listing from Spark's file index inside the JVM to avoid transferring the paths to Python.
        jvm = self.spark._jvm
        input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._scan._jdf.inputFiles()
        )
        listing = self.spark._jsparkSession.createDataset(
            input_files, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return self._select(
            DataFrame(listing.toDF(), self.spark).select(self._relative(F.col("value")))
        )

    def files(self) -> DataFrame:
        files_df = self._found.drop("length")
        empty_files_df = self.paths().join(
            files_df.select("file_path"), "file_path", "left_anti"
        )
        # Spark packs only a few dozen files into a split, however small they are. Coalesce to avoid small output files.
        n_files, n_bytes = self._found.agg(
            F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
        ).first()
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            n_files // _FILES_PER_TASK,
            n_bytes // _BYTES_PER_TASK,
        )
        return files_df.coalesce(n_partitions).unionByName(
            empty_files_df.withColumn("file_bytes", F.lit(b"")),
            allowMissingColumns=True,
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        reader = build_file_stream_reader(self.spark, self._SCHEMA, files_per_batch)
        return self._as_files(
            reader.load(self.root, "binaryFile", recursiveFileLookup=True)
        )

    def with_unread(
        self, report_df: DataFrame, processed_df: DataFrame | None = None
    ) -> DataFrame:
        if processed_df is None:
            report_df = processed_df = materialize(report_df)
        unread_df = self.paths().join(
            processed_df.select("file_path"), "file_path", "left_anti"
        )
        unread_df = unread_df.withColumn("status", F.lit("unread"))
        return report_df.unionByName(unread_df, allowMissingColumns=True).select(
            report_df.columns
        )

    @functools.cached_property
    def _folder(self) -> HadoopFolder:
        return HadoopFolder(self.spark, self.root)

    @functools.cached_property
    def _scan(self) -> DataFrame | None:
        """A `binaryFile` scan of the paths that may contain selected files, or None if no such path exists."""
        reader = self.spark.read.options(
            ignoreMissingFiles=True, ignoreCorruptFiles=True
        )
        if not self.wanted.pattern:
            return reader.load(self.root, "binaryFile", recursiveFileLookup=True)
        explicit_paths = self.wanted.paths
        patterns = (
            self._season_folders()
            if explicit_paths is None
            else map(escape_glob, explicit_paths)
        )
        input_globs = [
            self._folder.glob(pattern)
            for pattern in patterns
            if self._folder.has_match(pattern)
        ]
        return (
            reader.load(input_globs, "binaryFile", recursiveFileLookup=True)
            if input_globs
            else None
        )

    @property
    def _found(self) -> DataFrame:
        if self._scan is None:
            return self._select(
                create_empty_df(
                    self.spark,
                    StructType.fromDDL(
                        f"{TABLE_SCHEMAS[PACKED_FILES_TABLE]}, length bigint"
                    ),
                )
            )
        return self._as_files(self._scan, "length")

    def _season_folders(self) -> Iterable[str]:
        """Yield globs for the selected season folders at each depth where the tree has a `data` folder.

        The traversal skips subfolders of `data` whose names start with a digit, so other seasons are not listed.
        """
        seasons = self.wanted.seasons
        season_glob = (
            "[0-9]" * 4 if seasons is None else f"{{{','.join(map(str, seasons))}}}"
        )
        pending_prefixes = [""]
        while pending_prefixes:
            prefix = pending_prefixes.pop()
            in_data_dir = prefix.endswith("data/")
            if in_data_dir:
                yield prefix + season_glob
            non_data_glob = (
                f"{{[!d._{'0-9' if in_data_dir else ''}]*,{_NON_DATA_D_GLOBS}}}"
            )
            pending_prefixes += [
                f"{prefix}{segment}/"
                for segment in ("data", non_data_glob)
                if self._folder.has_match(prefix + segment)
            ]

    def _as_files(self, scan_df: DataFrame, *extra_cols: str) -> DataFrame:
        # Filtering on _metadata prunes the file listing, so files for other rounds are never opened.
        path = self._relative(F.col("_metadata.file_path"))
        landed_at = modification_time().alias("landed_at")
        return self._select(
            scan_df.select(
                path, landed_at, F.col("content").alias("file_bytes"), *extra_cols
            )
        )

    def _relative(self, uri: Column) -> Column:
        """Convert a file URI to a `file_path` relative to the root. A top-level `data` folder becomes `./data`."""
        root_pattern = re.escape(self._folder.absolute_path)
        decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
        relative_path = F.regexp_replace(
            decoded_uri, rf"^[^:/]+:(?://[^/]*)?{root_pattern}/", ""
        )
        return F.regexp_replace(relative_path, "^data/", "./data/").alias("file_path")


def _to_archive_rows(files_df: DataFrame) -> DataFrame:
    round_no = F.regexp_extract(
        "file_path", build_round_file_pattern(None), 2
    ).try_cast("int")
    return files_df.select(
        "file_path",
        "landed_at",
        F.col("file_bytes").isNotNull().alias("readable"),
        F.octet_length("file_bytes").cast("bigint").alias("n_bytes"),
        "file_bytes",
        F.coalesce("year", F.lit(_MISSING_NUMBER)).alias("season"),
        F.coalesce(round_no, F.lit(_MISSING_NUMBER)).alias("round"),
    )


def _build_number_pattern(numbers: Iterable[int] | None) -> str:
    """Build a regex that matches any of `numbers`, or any four-digit season if None."""
    return (
        "[0-9]{4}"
        if numbers is None
        else "|".join(str(int(number)) for number in numbers) or "(?!)"
    )

"""Versioned Parquet output tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, and its append mode exposes
partial output after a crash. Here every write goes to a new folder, and a small manifest then
lists the folders that make up the table:

    <table>/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/_versions/<number>.json

An interrupted job leaves the table unchanged, and a job can read the table it is overwriting.
Nothing is ever deleted; `unused_folders` lists what a retention job can remove. A table supports
only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roundstats.functions.literals import create_empty_df
from roundstats.sources.folders import HadoopFolder, ManifestLog

# A partition spec maps some or all partition columns to values; an empty spec matches the whole table.
PartitionSpec = Mapping[str, int | str]
ALL_PARTITIONS: Sequence[PartitionSpec] = ({},)

_WRITE_KEY = "write"


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to the table."""

    schema: StructType
    folders: list[str]

    def has(self, partition: PartitionSpec) -> bool:
        return any(_matches_partitions(folder, [partition]) for folder in self.folders)


class VersionedTable:
    """A table at `path`. Partition columns are saved in the manifest and must hold non-null integers or plain words."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.path = path
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self._versions = ManifestLog(self._folder)
        self.partition_by = list(partition_by) or self._versions.newest.get(
            "partition_by", []
        )

    @property
    def version(self) -> int:
        """The number of writes committed so far."""
        return self._versions.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def folders(self) -> list[str]:
        """The folders in the current version, as paths relative to the table root."""
        return self._versions.newest.get("folders", [])

    @property
    def partitions(self) -> list[PartitionSpec]:
        """The non-empty partitions, with their values as strings."""
        return [_parse_partition_spec(name) for name in self.folders]

    @property
    def last_written(self) -> list[PartitionSpec]:
        """The partitions written by the latest version."""
        return [
            _parse_partition_spec(name)
            for name in self._versions.newest.get("added", [])
        ]

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this micro-batch is already committed, meaning the stream is replaying it after a restart."""
        last_batch = self._versions.newest.get("batch")
        if batch is None or last_batch is None:
            return False
        if batch < last_batch:
            raise ValueError(
                f"{self.path} is at batch {last_batch}, ahead of the stream's saved progress at {batch}"
            )
        return batch == last_batch

    def read(self, partitions: Sequence[PartitionSpec] = ALL_PARTITIONS) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._scan(
            [name for name in self.folders if _matches_partitions(name, partitions)]
        )

    def read_last_write(self, partitions: Sequence[PartitionSpec]) -> DataFrame:
        """Read the rows that the latest version added to the given partitions."""
        return self._scan(
            [
                name
                for name in self._versions.newest["added"]
                if _matches_partitions(name, partitions)
            ]
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[PartitionSpec] = ALL_PARTITIONS,
        batch: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        self.publish(self.stage(rows), partitions, batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        self.publish(self.stage(rows), [], batch)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write `rows` to a new folder that is not yet visible to readers."""
        write_dir = f"{_WRITE_KEY}=w{uuid.uuid4().hex}"
        rows.write.partitionBy(*self.partition_by).parquet(self._folder / write_dir)
        return StagedWrite(rows.schema, self._partition_folders(write_dir))

    def publish(
        self,
        staged: StagedWrite,
        replaced_partitions: Sequence[PartitionSpec],
        batch: int | None = None,
    ) -> None:
        """Atomically commit a staged write and remove the existing `replaced_partitions` from the manifest."""
        self._publish(
            staged,
            [
                name
                for name in self.folders
                if not _matches_partitions(name, replaced_partitions)
            ],
            batch,
        )

    def rewrite(
        self, folders: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the given folders with the result of applying `transform` to their rows."""
        staged = self.stage(transform(self._scan(list(folders))))
        self._publish(
            staged, [name for name in self.folders if name not in folders], None
        )

    def _publish(
        self, staged: StagedWrite, retained_folders: list[str], batch: int | None
    ) -> None:
        self._versions.publish(
            batch=self._versions.newest.get("batch") if batch is None else batch,
            schema=staged.schema.jsonValue(),
            partition_by=self.partition_by,
            folders=retained_folders + staged.folders,
            added=staged.folders,
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of uncommitted writes and superseded partitions. Call only while no job is writing."""
        active_folders = set(self.folders)
        active_write_dirs = {name.split("/")[0] for name in active_folders}
        unused = []
        for write_dir in self._folder.names():
            if write_dir in active_write_dirs:
                unused += [
                    name
                    for name in self._partition_folders(write_dir)
                    if name not in active_folders
                ]
            elif write_dir.startswith(f"{_WRITE_KEY}="):
                unused.append(write_dir)
        return [self._folder / name for name in unused]

    def _partition_folders(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for column in self.partition_by:
            children = (
                (parent, name)
                for parent in folders
                for name in self._folder.names(parent)
            )
            folders = [
                f"{parent}/{name}"
                for parent, name in children
                if name.startswith(f"{column}=")
            ]
        return folders

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._versions.newest["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(self._folder / name for name in folders)).drop(_WRITE_KEY)
        # Restore the column order, since partition discovery moves the partition columns to the end.
        return df if df.columns == schema.names else df.to(schema.toNullable())


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = VersionedTable(rows.sparkSession, path, partition_by)
    table.replace(rows)
    return table.read()


def read_versioned_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at `path`."""
    return VersionedTable(spark, path).read()


def _parse_partition_spec(folder: str) -> PartitionSpec:
    return dict(segment.split("=") for segment in folder.split("/")[1:])


def _matches_partitions(folder: str, partitions: Sequence[PartitionSpec]) -> bool:
    folder_spec = _parse_partition_spec(folder)
    return any(
        all(folder_spec[column] == str(value) for column, value in spec.items())
        for spec in partitions
    )

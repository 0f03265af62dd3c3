"""The incrementally updated appearances table and its per-run change log.

The change log is a write-ahead log: it is committed first and contains full rows. A run that fails before
updating the table is recovered by replaying the log, so no change is lost or logged twice.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roundstats.operators.joins import Lookup, join_lookup
from roundstats.schema import get_row_key
from roundstats.sources.merging import compact
from roundstats.sources.stored import VersionedTable

_ADDED_PARTITION = {"change": "added"}
_REMOVED_PARTITION = {"change": "removed"}


class CuratedTable:
    """The tables `<folder>/appearances` and `<folder>/appearance_changes`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/appearances", ["year"])
        self.log = VersionedTable(
            spark, f"{folder}/appearance_changes", ["change", "year"]
        )

    @property
    def n_runs(self) -> int:
        return self.log.version

    @property
    def is_empty(self) -> bool:
        return not self.table.folders

    def refresh(self, appearances_df: DataFrame) -> None:
        """Sync the table to match `appearances_df` and log the changes as a new run.

        Unless the table is empty, the input is evaluated twice, so it should be backed by stored or staged data.
        """
        self.catch_up()
        run_no = F.lit(self.n_runs + 1)
        if self.is_empty:
            changes_df = _with_change_type(appearances_df, _ADDED_PARTITION)
            removed_keys = None
        else:
            key_cols = get_row_key(appearances_df)
            added_keys, removed_keys, min_removed_year = _diff_keys(
                appearances_df, self.table.read(), key_cols
            )
            changes_df = _with_change_type(
                join_lookup(appearances_df, added_keys, key_cols, "left_semi"),
                _ADDED_PARTITION,
            )
            if removed_keys.n_rows:
                existing_df = self.table.read().filter(
                    F.col("year") >= min_removed_year
                )
                changes_df = changes_df.unionByName(
                    _with_change_type(
                        join_lookup(existing_df, removed_keys, key_cols, "left_semi"),
                        _REMOVED_PARTITION,
                    )
                )
        self.log.append(changes_df.withColumn("run_no", run_no))
        self.catch_up(removed_keys)

    def catch_up(self, removed_keys: Lookup | None = None) -> None:
        """Apply the latest logged run if it is still pending. Only season partitions with deletes are rewritten.

        If `removed_keys` is not provided, the keys to delete are read from the change log.
        """
        if not self.n_runs or self.table.has_batch(self.n_runs):
            return
        compact(self.table)
        output_df = self.log.read_last_write([_ADDED_PARTITION]).drop(
            "change", "run_no"
        )
        partitions_to_rewrite = [
            {"year": partition["year"]}
            for partition in self.log.last_written
            if partition["change"] == _REMOVED_PARTITION["change"]
        ]
        if partitions_to_rewrite:
            key_cols = get_row_key(output_df)
            removed_keys = removed_keys or Lookup.of(
                self.log.read_last_write([_REMOVED_PARTITION])
                .select(*key_cols)
                .distinct()
            )
            removed_keys = replace(
                removed_keys, rows=removed_keys.rows.dropna(), may_have_null_keys=False
            )
            output_df = output_df.unionByName(
                join_lookup(
                    self.table.read(partitions_to_rewrite),
                    removed_keys,
                    key_cols,
                    "left_anti",
                )
            )
        self.table.replace(output_df, partitions_to_rewrite, self.n_runs)


def _diff_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> tuple[Lookup, Lookup, int | None]:
    """Return the added keys, the removed keys and the earliest season with a removed key.

    Keys containing a null never match. Only the key and season columns are shuffled, in a single pass,
    which avoids shuffling the full contents of unchanged rows.
    """
    is_incoming = F.col("is_now")
    existing_keys_df = existing_df.select(
        *key_cols, "year", F.lit(False).alias("is_now")
    )
    all_keys_df = incoming_df.select(
        *key_cols, F.lit(True).alias("is_now")
    ).unionByName(existing_keys_df, allowMissingColumns=True)
    has_null_key = F.array_contains(
        F.array(*(F.isnull(name) for name in key_cols)), True
    )
    min_existing_year = F.min("year")
    observation = Observation()
    change_type = (
        F.when(min_existing_year.isNull(), "new")
        .when(~F.bool_or(is_incoming), "gone")
        .alias("kind")
    )
    changed_keys_df = (
        all_keys_df.groupBy(*key_cols, has_null_key & is_incoming)
        .agg(change_type, min_existing_year.alias("year"))
        .dropna(subset="kind")
    )
    changed_keys_df = changed_keys_df.observe(
        observation,
        min_existing_year.alias("year"),
        F.count_if(has_null_key).alias("nulls"),
    )
    lookups = Lookup.by_kind(
        changed_keys_df.select(*key_cols, "kind"), "kind", ["new", "gone"]
    )
    added_keys, removed_keys = (
        replace(
            lookup.select(*key_cols), may_have_null_keys=observation.get["nulls"] > 0
        )
        for lookup in lookups.values()
    )
    return added_keys, removed_keys, observation.get["year"]


def _with_change_type(df: DataFrame, partition: dict[str, str]) -> DataFrame:
    return df.withColumn("change", F.lit(partition["change"]))

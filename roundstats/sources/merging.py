"""Incremental table updates whose cost scales with the size of the update rather than the table.

Updates that affect few partitions are merged by rewriting only those partitions. Updates spread across
all keys are appended instead, merged on read, and compacted periodically.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.sources.folders import HadoopFolder
from roundstats.sources.stored import ALL_PARTITIONS, PartitionSpec, VersionedTable
from roundstats.workspace import materialize_with

# Number of similarly sized writes to a partition that triggers their compaction into one.
COMPACTION_FAN_IN = 8

Reducer = Callable[[DataFrame], DataFrame]


def rebalance_for_write(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Rebalance rows to write few, evenly sized files. AQE splits a large partition across multiple tasks."""
    return df.hint("rebalance", *table.partition_by)


def materialize_with_affected_partitions(
    updates_df: DataFrame, table: VersionedTable
) -> tuple[DataFrame, list[PartitionSpec]]:
    """Materialize the updates and return them with the table partitions they affect."""
    updates_df, metrics = materialize_with(
        updates_df, partitions=F.to_json(F.collect_set(F.struct(*table.partition_by)))
    )
    return updates_df, json.loads(metrics["partitions"])


def merge_into(
    table: VersionedTable,
    updates_df: DataFrame,
    reducer: Reducer,
    batch_id: int | None = None,
) -> None:
    """Overwrite the affected partitions with `reducer` applied to the union of their rows and the updates.

    An already committed micro-batch is skipped, so replaying it after a restart is idempotent.
    """
    if table.has_batch(batch_id):
        return
    affected_partitions = ALL_PARTITIONS
    if table.exists:
        updates_df, affected_partitions = materialize_with_affected_partitions(
            updates_df, table
        )
        updates_df = table.read(affected_partitions).unionByName(
            updates_df, allowMissingColumns=True
        )
    table.replace(
        rebalance_for_write(reducer(updates_df), table), affected_partitions, batch_id
    )


def append_batch(
    table: VersionedTable,
    df: DataFrame,
    batch_id: int | None = None,
    reducer: Reducer = lambda df: df,
) -> None:
    """Compact earlier writes and append the reduced rows, unless this micro-batch is already committed."""
    if not table.has_batch(batch_id):
        compact(table, reducer)
        table.append(reducer(df), batch_id)


def compact(table: VersionedTable, reducer: Reducer = lambda df: df) -> None:
    """Run size-tiered compaction, merging a partition's similarly sized folders once there are enough of them.

    A large folder is not rewritten until others reach its size tier. Both write amplification and
    the number of folders per partition therefore grow only logarithmically with table size.
    """
    if len(table.folders) < COMPACTION_FAN_IN:
        return
    table_dir = HadoopFolder(table.spark, table.path)
    tiers = defaultdict(list)
    for name in table.folders:
        partition = name.partition("/")[2]
        size_bytes = max(table_dir.n_bytes(name), 1)
        tiers[partition, int(math.log(size_bytes, COMPACTION_FAN_IN))].append(name)
    if folders_to_compact := {
        name
        for tier in tiers.values()
        if len(tier) >= COMPACTION_FAN_IN
        for name in tier
    }:
        table.rewrite(
            folders_to_compact, lambda df: rebalance_for_write(reducer(df), table)
        )


def make_sum_reducer(*keys: str) -> Reducer:
    """Return a reducer that groups by `keys` and sums all other columns, which must be sums or counts."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )

"""Sharding by best-fit-decreasing bin packing, keeping each group of rows in a single shard.

Groups are processed in descending order of size. Each goes to the shard with the least free space
that still fits it, looked up in a balanced tree. Groups of equal size are interchangeable: the
best-fit shard for one remains the best fit for the next until it is full. The plan for the whole
table can therefore be computed from a histogram of group sizes, and maps rank ranges of the sorted
groups to shards. Spark sorts and ranks the groups, which are never collected to the driver.

Sizes are rounded up to `_SIZE_BITS` significant bits. This caps the histogram at about 100,000
entries for any table and wastes at most 0.05% of a shard.
"""

import bisect
import functools
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.llm.search_tree import SearchTree
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.ordering import add_global_row_number, add_group_row_number
from roundstats.workspace import materialize, prepare_workers

_SIZE_BITS = 12
_CAPACITY_PRECISION = 1e-4

# (group size, group count) pairs, sorted by size in descending order.
Histogram = list[tuple[int, int]]


@dataclass
class ShardPlan:
    """Maps rank ranges to shards: groups ranked in [`first_ranks[i]`, `first_ranks[i + 1]`) go to `shards[i]`."""

    first_ranks: list[int] = field(default_factory=list)
    shards: list[int] = field(default_factory=list)
    n_shards: int = 0


def best_fit_decreasing(histogram: Histogram, *capacities: int) -> ShardPlan:
    """Bin-pack groups into fixed-capacity shards. An oversized group gets its own shard.

    Multiple capacities apply to the shards in order, and the last one is used for all remaining shards.
    """
    plan = ShardPlan()
    open_shards = SearchTree()
    rank = 0
    for size, n_remaining in histogram:
        while n_remaining:
            new_shard = (
                capacities[min(plan.n_shards, len(capacities) - 1)],
                plan.n_shards,
            )
            free_space, shard = open_shards.pop_ceiling((size, 0)) or new_shard
            plan.n_shards = max(plan.n_shards, shard + 1)
            n_assigned = min(n_remaining, max(free_space // size, 1))
            if free_space > n_assigned * size:
                open_shards.add((free_space - n_assigned * size, shard))
            if plan.shards[-1:] != [shard]:
                plan.first_ranks.append(rank)
                plan.shards.append(shard)
            rank = rank + n_assigned
            n_remaining = n_remaining - n_assigned
    return plan


def plan_balanced_shards(histogram: Histogram, n_shards: int) -> ShardPlan:
    """Pack groups at the smallest capacity that needs at most `n_shards` shards, using a MULTIFIT-style search."""
    # A group larger than the mean shard size gets its own shard, so exclude it from the capacity lower bound.
    total_size = sum(size * count for size, count in histogram)
    free_shards = n_shards
    for size, count in histogram:
        if size * free_shards <= total_size or count >= free_shards:
            break
        total_size = total_size - size * count
        free_shards = free_shards - count
    lower_bound = max(math.ceil(total_size / free_shards), 1)
    step = math.ceil(lower_bound * _CAPACITY_PRECISION)
    pack = functools.cache(functools.partial(best_fit_decreasing, histogram))
    capacity = (
        lower_bound
        - 1
        + step
        * _search_min_sufficient(
            lambda n: pack(lower_bound - 1 + step * n).n_shards <= n_shards
        )
    )
    if capacity < lower_bound + step:
        return pack(capacity)

    # The groups are coarse-grained: giving every shard this capacity would leave the last ones underfilled or empty.
    def pack_with_large_shards(count: int) -> ShardPlan:
        return pack(*[capacity] * min(count, n_shards), capacity - step)

    return pack_with_large_shards(
        _search_min_sufficient(
            lambda count: pack_with_large_shards(count).n_shards <= n_shards
        )
    )


def _search_min_sufficient(predicate: Callable[[int], bool]) -> int:
    """Find the smallest positive integer that satisfies `predicate`, using exponential then binary search."""
    upper_bound = 1
    while not predicate(upper_bound):
        upper_bound *= 2
    return bisect.bisect_left(
        range(upper_bound), True, upper_bound // 2 + 1, key=predicate
    )


def assign_shards(
    rows: DataFrame,
    group: Column | str,
    size: Column | str,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    order: Column | str = "doc_id",
) -> DataFrame:
    """Add or replace the `shard` and `slot` (position within the shard) columns, both zero-based and contiguous.

    Pass either `capacity`, to pack into a small number of shards within that size, or `n_shards`, to
    get at most that many balanced shards. Rows with the same `group`, including null, get consecutive
    slots in one shard, sorted by `order`. Groups are never split, so a group that exceeds the capacity
    produces an oversized shard. A null or negative `size` counts as 0, and the minimum group size is 1.
    Duplicate rows each get their own slot. The result is independent of input partitioning because
    ties between equal-sized groups are broken by hash.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    prepare_workers(rows.sparkSession)
    # Hash collisions are harmless: the colliding groups just end up in the same shard.
    key_col = f"group_{uuid.uuid4().hex}"
    keyed_df = rows.withColumn(key_col, F.xxhash64(group))
    group_size = F.greatest(F.sum(F.greatest(size, F.lit(0)).cast("long")), F.lit(1))
    groups_df = materialize(
        keyed_df.groupBy(key_col).agg(_round_up_size(group_size).alias("size"))
    )
    histogram = sorted(
        map(tuple, groups_df.groupBy("size").count().collect()), reverse=True
    )
    plan = (
        best_fit_decreasing(histogram, capacity)
        if capacity
        else plan_balanced_shards(histogram, n_shards)
    )

    ranked_df = add_global_row_number(
        groups_df, [F.desc("size"), key_col], "rank", first=0
    )
    shard_lookup = Lookup.of(
        ranked_df.select(key_col, _lookup_shard("rank", plan).alias("shard"))
    )
    # Nest the input columns in a struct to avoid column name collisions.
    nested_df = keyed_df.select(
        key_col, F.struct(order).alias("order"), F.struct(rows["*"]).alias("row")
    )
    assigned_df = add_group_row_number(
        join_lookup(nested_df, shard_lookup, [key_col]),
        ["shard"],
        [key_col, "order"],
        "slot",
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.select(*input_cols, "shard", (F.col("slot") - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    dropped_bits = F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    return size + F.pmod(-size, F.pow(2, dropped_bits).cast("long"))


def _lookup_shard(rank_col: str, plan: ShardPlan) -> Column:
    first_ranks = np.array(plan.first_ranks, np.int64)
    shards = np.array(plan.shards, np.int32)

    def find_shards(ranks: pa.Array) -> pa.Array:
        return pa.array(
            shards[np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1]
        )

    return F.arrow_udf(find_shards, "int")(rank_col)

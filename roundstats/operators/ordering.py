"""Row numbering, top-k and deduplication operators that avoid shuffling a whole group into one task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundstats.concurrency import estimate_num_partitions
from roundstats.functions.literals import typed_literal
from roundstats.operators.joins import Lookup, join_lookup
from roundstats.workspace import materialize

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1
_NUM_KEY_BUCKETS = 1 << 12


def range_partition_rows(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows by `order_by` into evenly sized, sorted partitions.

    Adds the partition id `_slice` and the row offset `_place`, both zero-based. The result is checkpointed,
    because range boundaries are sampled and must not change between actions. Ties are broken by source
    partition id, so that even a large run of equal values can be split across partitions.
    """
    with_source_df = rows.withColumn("_source", F.spark_partition_id())
    partitioned_df = (
        with_source_df.repartitionByRange(*order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
    )
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return materialize(
        partitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_place": row_offset}
        )
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add a consecutive global row number, starting at `first`. Only one count per partition is collected."""
    partitioned_df = range_partition_rows(rows, order_by)
    return partitioned_df.withColumn(
        output_col,
        _partition_offset(partitioned_df, F.lit(1)) + F.col("_place") + first,
    ).drop("_slice", "_place")


def add_running_total(
    rows: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer `value_col` over all preceding rows. Only one sum per partition is collected."""
    partitioned_df = range_partition_rows(rows, order_by)
    preceding_window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = _partition_offset(partitioned_df, F.col(value_col)) + F.coalesce(
        F.sum(value_col).over(preceding_window), F.lit(0)
    )
    return partitioned_df.withColumn(output_col, running_total).drop("_slice", "_place")


def _partition_offset(partitioned_df: DataFrame, value: Column) -> Column:
    """Return the sum of `value` over all partitions that precede the row's partition."""
    partition_sums = dict(partitioned_df.groupBy("_slice").agg(F.sum(value)).collect())
    offsets = itertools.accumulate(
        (
            partition_sums.get(partition_id) or 0
            for partition_id in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    return typed_literal(list(offsets), "array<bigint>")[F.col("_slice")]


def add_group_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window function, this spreads a large group over many tasks."""
    numbered_df = add_global_row_number(rows, [*group_cols, *order_by], output_col)
    group_starts = Lookup.of(
        numbered_df.groupBy(*group_cols).agg(F.min(output_col).alias("_start"))
    )
    return (
        join_lookup(numbered_df, group_starts, group_cols)
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_start")
    )


def top(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task keeps its local top `k`, and the window sees only `k` rows."""
    top_k_df = rows.orderBy(*order_by).limit(k)
    return top_k_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def get_top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark pushes a small rank limit below the shuffle, so a group's task receives at most `k` rows
    from each upstream task. A `k` above that threshold falls back to `add_group_row_number`.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked_df = add_group_row_number(rows, group_cols, order_by, "rank")
    return ranked_df.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the full row with the highest `version` per key, and add `aggregates` over all of the key's rows.

    This uses an aggregation, so the versions of a hot key are combined map-side before the shuffle.
    An aggregate replaces an input column of the same name.
    """
    retained_cols = [name for name in rows.columns if name not in aggregates]
    latest_row = F.max(
        F.struct(
            *version, *(name for name in retained_cols if name not in (*keys, *version))
        )
    )
    aggregated_df = rows.groupBy(*keys).agg(
        latest_row.alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return aggregated_df.select(
        *(name if name in keys else f"_row.{name}" for name in retained_cols),
        *aggregates,
    )


def get_latest_per_key_partitioned(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `get_latest_per_key`, for input that is cheap to rescan and mostly has one version per key.

    Map-side aggregation would sort entire input splits for no benefit, so the rows are range-partitioned by
    key into partitions of bounded size instead. Keys are first counted in a fixed number of hash buckets,
    and only the buckets with a hot key are aggregated before the shuffle.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_KEY_BUCKETS))
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_counts.values())
    num_partitions = estimate_num_partitions(rows.sparkSession, n_rows)
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > n_rows / _NUM_KEY_BUCKETS + n_rows / num_partitions
    ]
    is_hot = bucket.isin(hot_buckets) if hot_buckets else F.lit(False)
    non_skewed_df = get_latest_per_key(
        rows.filter(~is_hot).repartitionByRange(num_partitions, *keys),
        keys,
        version,
        **aggregates,
    )
    return (
        non_skewed_df.unionByName(
            get_latest_per_key(rows.filter(is_hot), keys, version, **aggregates)
        )
        if hot_buckets
        else non_skewed_df
    )

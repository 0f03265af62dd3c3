"""Helpers for running vectorized text processing inside Spark tasks, in chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.llm.arrays import get_bytes_and_offsets, run_offsets, iter_row_slices
from roundstats.workspace import prepare_workers

CHUNK_BYTES = 1 << 21

_SMALL_TABLE_BYTES_PER_CORE = 1 << 22
_MIN_BYTES_PER_TASK = 1 << 19
_DUPLICATE_BATCH_SIZE = 1 << 12


def map_text_chunks(
    func: Callable[..., pa.Array],
    schema: str,
    text: Column | str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to `text` and any `extra_cols` as an Arrow UDF, one chunk of rows at a time.

    Texts are never split. Memory use scales with `chunk_bytes` or the longest single text, not Spark's batch size.
    """
    prepare_workers(SparkSession.active())

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_row_slices(get_bytes_and_offsets(columns[0])[1], chunk_bytes)
        result = pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )
        # Arrow's pool retains freed memory, which would add to NumPy's allocations in later jobs on this worker.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply_in_chunks, schema)(text, *extra_cols)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield each group in a partition sorted by a non-null `key`. Cheaper than a grouped UDF for tiny groups."""
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        offsets = run_offsets(keys)
        for start, length in zip(offsets, np.diff(offsets)):
            if buffer and keys[start] != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, length))
            current_key = keys[start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is small enough to be a single row group. Larger tables are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if _MIN_BYTES_PER_TASK < size_bytes <= cores * _SMALL_TABLE_BYTES_PER_CORE:
        return df.repartition(min(cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)))
    return df


def repartition_groups_evenly(
    df: DataFrame, group_col: str, n_groups: int
) -> DataFrame:
    """Distribute groups with zero-based IDs evenly across partitions, which hash partitioning does not guarantee."""
    return df.repartitionById(
        min(n_groups, _get_shuffle_partitions(df)), F.col(group_col).cast("int")
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number exact duplicate rows from 0, as a salt that lets hash partitioning spread them across tasks.

    Duplicates are counted before the shuffle and regenerated after it, so numbering is deterministic across task retries.
    """

    def make_range(start: Column) -> Column:
        return F.array(
            start, F.least(start + _DUPLICATE_BATCH_SIZE, F.col(output_col)) - 1
        )

    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias(output_col))
    range_starts = F.sequence(
        F.lit(0), F.col(output_col) - 1, F.lit(_DUPLICATE_BATCH_SIZE)
    )
    ranges_df = counts_df.withColumn(
        output_col, F.explode(F.transform(range_starts, make_range))
    )
    repartitioned_df = ranges_df.repartition(
        _get_shuffle_partitions(df), *ranges_df.columns
    )
    return repartitioned_df.withColumn(
        output_col, F.explode(F.sequence(F.col(output_col)[0], F.col(output_col)[1]))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

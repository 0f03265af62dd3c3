"""Skew-tolerant joins of a large table to a lookup table, for data where one key can have a third of the rows.

Lookups such as the current nicknames grow with the data, so each is materialized and measured
before a join strategy is chosen. A lookup within the size limit is broadcast, which avoids
shuffling the large side. Otherwise both sides are shuffled, and the hot keys are salted.
"""

import contextlib
import functools
import math
import operator
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.concurrency import estimate_num_partitions
from roundstats.functions.literals import typed_literal
from roundstats.schema import get_row_key
from roundstats.workspace import materialize_with

BROADCAST_LIMIT_SETTING = "spark.roundstats.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_HASH_ENTRY_BYTES = 48
_NUM_KEY_BUCKETS = 1 << 16
# The random suffix avoids collisions with the caller's column names.
_SALT_COLUMN = f"_salt_{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with scalar columns, at most one row per key and a known size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, Any] = field(default_factory=dict)
    # Without null keys the join can use plain equality, which lets Spark build a smaller hash table for integer keys.
    may_have_null_keys: bool = True

    @classmethod
    def of(cls, rows: DataFrame, **aggregates: Column) -> "Lookup":
        """Materialize and measure `rows`. Extra `aggregates` are computed in the same pass and stored in `totals`."""
        materialized_df, metrics = materialize_with(
            rows,
            n_rows=F.count("*"),
            n_bytes=F.sum(_estimate_row_bytes(rows)),
            **aggregates,
        )
        return cls(
            materialized_df, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
        )

    @classmethod
    def by_kind(
        cls, rows: DataFrame, kind_col: str, kinds: Sequence[str]
    ) -> dict[str, "Lookup"]:
        """Materialize `rows` in one pass and split them by `kind_col` into separately measured lookups."""
        row_bytes = _estimate_row_bytes(rows)
        aggregates = {}
        for kind in kinds:
            aggregates[f"rows_{kind}"] = F.count(F.when(F.col(kind_col) == kind, 1))
            aggregates[f"bytes_{kind}"] = F.sum(
                F.when(F.col(kind_col) == kind, row_bytes)
            )
        materialized_df, metrics = materialize_with(rows, **aggregates)
        return {
            kind: cls(
                materialized_df.filter(F.col(kind_col) == kind),
                metrics[f"rows_{kind}"],
                metrics[f"bytes_{kind}"] or 0,
            )
            for kind in kinds
        }

    def select(self, *columns: Column | str) -> "Lookup":
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def join_lookup(
    rows: DataFrame,
    lookup: Lookup,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` on the `on` columns, using null-safe equality.

    `how` is inner, left, left_semi or left_anti. The result has the columns of `rows`, plus the
    lookup's non-key columns for inner and left joins. If `rows` is the output of other joins, pass
    their input as `skewed_like` so that hot key detection does not recompute them.
    """
    lookup_df, join_keys = lookup.rows, list(on)
    use_broadcast = lookup.fits_broadcast
    if use_broadcast:
        # Coalesce first, or collecting a small table spread over thousands of shuffle partitions takes as many tasks.
        lookup_df = lookup_df.coalesce(
            rows.sparkSession.sparkContext.defaultParallelism
        )
    else:
        rows, replicate_lookup = _salt_hot_keys(
            rows, join_keys, rows if skewed_like is None else skewed_like
        )
        lookup_df, join_keys = replicate_lookup(lookup_df), [*join_keys, _SALT_COLUMN]
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    key_pairs = [(F.col(a), F.col(b)) for a, b in key_aliases.items()]
    key_conditions = (
        a.eqNullSafe(b) if lookup.may_have_null_keys else a == b for a, b in key_pairs
    )
    join_condition = functools.reduce(operator.and_, key_conditions)
    return rows.join(
        F.broadcast(lookup_df) if use_broadcast else lookup_df, join_condition, how
    ).drop(_SALT_COLUMN, *key_aliases.values())


@contextlib.contextmanager
def repeated_join(
    rows: DataFrame, like: Lookup, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` on non-null keys to any table the size of `like`, for iterative jobs.

    Nothing is broadcast, since that would go through the driver on every iteration. `rows` is salted,
    repartitioned, sorted and persisted once, so each join shuffles only the other table.
    It should come from a checkpoint, from which Spark can recover partitions after an executor is lost.
    """
    salted_df, replicate_lookup = _salt_hot_keys(rows, list(on), rows)
    join_keys = [*on, _SALT_COLUMN]
    num_partitions = estimate_num_partitions(
        rows.sparkSession, rows.count() + like.n_rows
    )
    cached_df = (
        salted_df.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        cached_df.count()
        yield lambda lookup_df: cached_df.join(
            replicate_lookup(lookup_df).hint("merge"), join_keys
        ).drop(_SALT_COLUMN)
    finally:
        cached_df.unpersist()


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's size in bytes in the hash table of a broadcast join."""
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return sum(
        byte_lengths, F.lit(_HASH_ENTRY_BYTES + 8 * len(rows.columns)).cast("bigint")
    )


def _salt_hot_keys(
    rows: DataFrame, join_keys: list[str], skew_source_df: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Salt hot join keys so that none has much more than one task's share of rows.

    Return the salted DataFrame and a function that replicates a lookup's rows for each salt value.
    Keys are counted in a fixed number of hash buckets, which bounds what the driver collects. Only
    lookup rows in hot buckets are replicated. The salt is a hash of the row's identifying columns, so
    a retried task sends the row to the same partition. The hash excludes doubles, since a recomputed
    sum may differ in its last digit, and the types that Spark cannot hash.
    """
    # Equal numbers of different types hash differently, so cast the keys of both sides to the types in `rows`.
    typed_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in join_keys]
    bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(_NUM_KEY_BUCKETS))
    bucket_counts = dict(skew_source_df.groupBy(bucket).count().collect())
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salted keys hash to arbitrary partitions and can collide, so keep each well below the average partition size.
    rows_per_salt = max(
        1, sum(bucket_counts.values()) // min(4 * num_partitions, _NUM_KEY_BUCKETS // 4)
    )
    salt_counts = {
        bucket_id: math.ceil(count / rows_per_salt)
        for bucket_id, count in bucket_counts.items()
        if count > rows_per_salt
    }
    salt_count_map = F.map_from_arrays(
        typed_literal(list(salt_counts), "array<bigint>"),
        typed_literal(list(salt_counts.values()), "array<int>"),
    )
    num_salts = F.coalesce(F.try_element_at(salt_count_map, bucket), F.lit(1))
    stable_col_indices = (
        index
        for index, (_, dtype) in enumerate(rows.dtypes)
        if not re.search("double|map<|variant", dtype)
    )
    hash_cols = get_row_key(rows) or [
        f"`{rows.columns[index].replace('`', '``')}`" for index in stable_col_indices
    ]
    salt = F.pmod(F.xxhash64(*hash_cols), num_salts).cast("int")
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return rows.withColumn(_SALT_COLUMN, salt), lambda lookup_df: lookup_df.withColumn(
        _SALT_COLUMN, exploded_salts
    )

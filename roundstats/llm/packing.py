"""Pack examples into training sequences under simultaneous limits on tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector
Bin Packing" (2011): of the pieces that fit, the open sequence takes the one whose demands best match
its remaining capacity. Limiting loss tokens (those that contribute to the loss) balances the weight of
sequences in instruction data, where some examples are mostly prompt and others mostly response.

A single shuffle hash-partitions the examples into pools. This mixes the sources, bounds the search,
and makes the output deterministic across clusters and retries. If a row has more duplicates than the
pool size, as in an upsampled dataset, they are assigned to pools in groups of that size.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    list_column,
    lengths_to_offsets,
    row_sums,
    struct_column,
)
from roundstats.llm.tasks import repartition_groups_evenly, number_duplicates
from roundstats.llm.tokens import ID_TYPE
from roundstats.workspace import prepare_workers

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, n_loss_tokens long, ids binary, loss_mask binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

# A pool with more tokens than this, or with far more examples than the pool size, is packed in several batches.
_PACKING_BATCH_TOKENS = 1 << 22
_ACCEPTABLE_BIN_RATIO = 1.01


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, separately attended segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class _Example(NamedTuple):
    pool: int
    doc_id: int | None
    ids: np.ndarray
    mask: np.ndarray


class _Piece(NamedTuple):
    example: _Example
    start: int
    end: int


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    doc_id: Column | str = "doc_id",
    ids: Column | str = "ids",
    loss_mask: Column | str | None = None,
    pool_size: int = 1024,
) -> DataFrame:
    """Pack token ids (see `tokens`) into unpadded sequences, returning one `SEQUENCE_SCHEMA` row per sequence.

    An example is split only if it exceeds a limit on its own, and every token appears in exactly one piece.
    `loss_mask` has one byte per token; if it is omitted or null, all tokens contribute to the loss. Null or
    empty `ids` produce no pieces. Duplicate rows are each packed once, and a null `doc_id` stays null.
    Sequence ids are unique but not consecutive. Other columns are ignored.
    """
    prepare_workers(examples.sparkSession)
    mask = F.lit(None).cast("binary") if loss_mask is None else loss_mask
    df = examples.select(doc_id, ids, mask).toDF("doc_id", "ids", "mask")
    pooled_df = _partition_into_pools(
        df.withColumn("doc_id", F.col("doc_id").cast("long")), pool_size
    )

    def pack_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, pool_examples in itertools.groupby(
            _iter_examples(batches), lambda example: example.pool
        ):
            next_id = pool << 32
            for packing_batch in _iter_packing_batches(
                pool_examples, limits, 4 * pool_size
            ):
                sequences = _build_sequences(packing_batch, limits, next_id)
                next_id += len(sequences)
                yield sequences

    return pooled_df.sortWithinPartitions("pool", "draw").mapInArrow(
        pack_pools, SEQUENCE_SCHEMA
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Assign items to bins with the dot-product heuristic. Each item is a non-zero row of `demands`.

    Each dimension is weighted by its share of the total demand, so the scarcest resource is matched
    first. Ties go to the first item. The plain dot product favours large items, and can leave many small
    ones whose bins hit the segment limit. If the bin count is well above the lower bound, packing is
    retried with demands normalized to unit length, which ignores item size, and the better result is used.
    """
    relative_demands = demands / capacity
    if (relative_demands > 1).any():
        raise ValueError("An item exceeds the capacity.")
    weighted = relative_demands * relative_demands.mean(axis=0)
    bins = _pack_greedily(demands, capacity, weighted)
    if len(bins) > _ACCEPTABLE_BIN_RATIO * math.ceil(
        relative_demands.sum(axis=0).max()
    ):
        normalized_bins = _pack_greedily(
            demands,
            capacity,
            weighted
            / np.sqrt((weighted * relative_demands).sum(axis=1, keepdims=True)),
        )
        bins = min(bins, normalized_bins, key=len)
    return bins


def _pack_greedily(
    demands: np.ndarray, capacity: np.ndarray, score_vectors: np.ndarray
) -> list[list[int]]:
    demands_by_dim = demands.T.astype(float, order="C")
    score_vectors = (score_vectors / capacity).T.copy()
    bins, n_unpacked = [], len(demands)
    while n_unpacked:
        remaining_capacity = capacity.astype(float)
        bin_items = []
        while True:
            scores = (remaining_capacity @ score_vectors) * (
                demands_by_dim <= remaining_capacity[:, None]
            ).all(axis=0)
            best_item = int(scores.argmax())
            if not scores[best_item]:
                break
            bin_items.append(best_item)
            remaining_capacity -= demands_by_dim[:, best_item]
            demands_by_dim[0, best_item] = math.inf
        bins.append(bin_items)
        n_unpacked -= len(bin_items)
    return bins


def _partition_into_pools(df: DataFrame, pool_size: int) -> DataFrame:
    """Add a row hash (`draw`) and the `pool` derived from it, then repartition by pool."""
    counts = df.groupBy("doc_id").count().agg(F.sum("count"), F.max("count"))
    n_rows, max_rows_per_id = (count or 0 for count in counts.first())
    if max_rows_per_id > pool_size:
        df = number_duplicates(df, "poolful").withColumn(
            "poolful", F.floor(F.col("poolful") / pool_size)
        )
    n_pools = max(1, round(n_rows / pool_size))
    hashed_df = df.withColumn("draw", F.xxhash64(*df.columns))
    return repartition_groups_evenly(
        hashed_df.withColumn("pool", F.pmod("draw", F.lit(n_pools))), "pool", n_pools
    )


def _iter_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[_Example]:
    for batch in batches:
        (id_bytes, id_offsets), (mask_bytes, mask_offsets) = get_bytes_and_offsets(
            batch["ids"]
        ), get_bytes_and_offsets(batch["mask"])
        for row, (pool, doc_id) in enumerate(
            zip(batch["pool"].to_pylist(), batch["doc_id"].to_pylist())
        ):
            token_ids = id_bytes[id_offsets[row] : id_offsets[row + 1]].view(ID_TYPE)
            mask = mask_bytes[mask_offsets[row] : mask_offsets[row + 1]]
            if len(mask) not in (0, len(token_ids)):
                raise ValueError(
                    f"Example {doc_id} has {len(token_ids)} ids but a loss mask of {len(mask)}."
                )
            yield _Example(
                pool,
                doc_id,
                token_ids.copy(),
                mask != 0 if len(mask) else np.ones(len(token_ids), bool),
            )


def _iter_packing_batches(
    examples: Iterable[_Example], limits: SequenceLimits, max_pieces: int
) -> Iterator[list[_Piece]]:
    batch, n_tokens = [], 0
    for example in examples:
        for piece in _split_example(example, limits):
            batch.append(piece)
            n_tokens += piece.end - piece.start
            if n_tokens >= _PACKING_BATCH_TOKENS or len(batch) >= max_pieces:
                yield batch
                batch, n_tokens = [], 0
    if batch:
        yield batch


def _split_example(example: _Example, limits: SequenceLimits) -> Iterator[_Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    start = 0
    while start < len(example.ids):
        end = min(start + limits.tokens, len(example.ids))
        if np.count_nonzero(example.mask[start:end]) > limits.loss_tokens:
            end = start + int(
                np.flatnonzero(example.mask[start:end])[limits.loss_tokens]
            )
        yield _Piece(example, start, end)
        start = end


def _build_sequences(
    batch: list[_Piece], limits: SequenceLimits, first_id: int
) -> pa.RecordBatch:
    demands = np.array(
        [
            (end - start, 1, np.count_nonzero(example.mask[start:end]))
            for example, start, end in batch
        ]
    )
    bins = pack_bins(demands, np.array(astuple(limits)))
    order = np.concatenate(bins)
    ordered_pieces, (lengths, _, loss_token_counts) = [
        batch[index] for index in order
    ], demands[order].T
    piece_offsets = lengths_to_offsets([len(bin_items) for bin_items in bins])
    token_offsets = lengths_to_offsets(lengths)
    sequence_offsets = token_offsets[piece_offsets]
    pieces = struct_column(
        doc_id=pa.array([piece.example.doc_id for piece in ordered_pieces], pa.int64()),
        start=pa.array([piece.start for piece in ordered_pieces], pa.int64()),
        length=lengths,
        doc_tokens=pa.array(
            [len(piece.example.ids) for piece in ordered_pieces], pa.int64()
        ),
        offset=token_offsets[:-1]
        - np.repeat(sequence_offsets[:-1], np.diff(piece_offsets)),
    )
    ids = np.concatenate(
        [example.ids[start:end] for example, start, end in ordered_pieces]
    )
    mask = np.concatenate(
        [example.mask[start:end] for example, start, end in ordered_pieces]
    )
    columns = {
        "sequence_id": first_id + np.arange(len(bins)),
        "n_tokens": np.diff(sequence_offsets),
        "n_loss_tokens": row_sums(loss_token_counts, piece_offsets),
        "ids": binary_column(ids, sequence_offsets),
        "loss_mask": binary_column(mask.view(np.uint8), sequence_offsets),
        "pieces": list_column(pieces, piece_offsets),
    }
    return pa.record_batch(columns)

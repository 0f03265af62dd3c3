"""Level-wise training of several random forests at once, with one pass over the data per tree level.

This follows Panda et al., "PLANET: Massively Parallel Learning of Tree Ensembles with MapReduce"
(2009), and exploits the sparsity of one-hot rows. A row falls in one bin per numeric feature and sets one
indicator per categorical column, so each level is one aggregation of weight and label sum by tree, node,
feature index (`place`) and bin. An indicator's sums for 0 are the node totals minus its sums for 1. Tasks
pre-aggregate their rows into histograms, Spark shuffles these by tree and feature bucket (`slice`), and
only each node's best split is collected. Every category is a split candidate at every node.

The cardinality of nicknames and clubs grows with the data, and so would their histograms. The rows are therefore
stored in two copies, one sorted by each. A category contained in one task's row range is fully aggregated
there, and only the best such category per node is shuffled. Large categories are split across tasks.

A task holds one chunk of rows at a time and aggregates it by tree, by column and a few categories at a time,
so its memory use is independent of the data size. Histogram updates dominate its runtime, so weight and
label are packed into one number, and pairs of low-cardinality columns share a joint histogram.
Numeric features are stored and held in memory as bin indices, which usually take one byte instead of eight.

On large datasets, the trees mostly choose the same splits. Chunks are then aggregated by `regions.Region` instead:
a region's rows are sorted once, and every sum for each of its trees is a reduction over a contiguous range.
The spread of a category's labels also gives an upper bound on its gain in all those trees, so the category is
pruned unless it could reach a node's gain threshold (`floors`). A node whose best split is below its threshold is
searched again with that split's gain as the threshold. A category that would have won or tied is never missed.

Bootstrap weights are derived from the row key and all sums are exact, so partitioning does not affect the trees.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.ml.batches import StoredBatches
from roundstats.ml.regions import Region, build_open_regions
from roundstats.ml.trees import INDICATOR_THRESHOLD, LEAF, ColumnarRows, Trees, leaves
from roundstats.schema import SEED
from roundstats.workspace import ship_package

ROW_HEAD = ("label", "fold", "draw", "copy", "position")

# Labels are quantized to multiples of this, so sums of up to four billion points are exact in any order.
_LABEL_UNIT = 2.0**-21
# Inverse CDF lookup table for Poisson(1), mapping 16 random bits to a row's bootstrap weight.
_DRAWS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(1 << 16) / (1 << 16),
).astype(np.uint8)
_MOST_DRAWS = int(_DRAWS.max())
# A packed integer stores the weight in this many low bits and the quantized label sum in the high bits.
_WEIGHT_BITS = 19
# Histogram cell. The real part of `sums` is the weight, and the imaginary part is the label sum.
_CELL = np.dtype([("key", "i8"), ("sums", "c16")])
_SPLIT_SCHEMA = (
    "node long, gain double, place long, bin long, weight double, total double"
)

_LEAST_GAIN = 1e-9
_ROWS_AT_ONCE = 1 << 18
_ROWS_IN_CACHE = 1 << 15
_SUMS_AT_ONCE = 1 << 16
_CELLS_AT_ONCE = 1 << 18
_ROWS_PER_COMBINATION = 8
_LARGE_REGION = 1 / 16
# Break-even points for aggregating by region: total weight, then trees and per-chunk weight in the average region.
_LEAST_DRAWS_FOR_REGIONS = 50_000_000
_LEAST_TREES_PER_REGION = 8
_LEAST_DRAWS_PER_REGION = 15_000
# A node's initial gain threshold, as a fraction of its parent's gain per unit weight. Affects runtime, not splits.
_EXPECTED_GAIN = 1 / 32
_LEAST_DRAWS_FOR_FLOOR = 2_000
_ROWS_PER_SLICE = 1 << 19
# Every chunk emits a row per tree and slice, so cap the slices to keep both counts from growing with the data.
_MOST_SLICES = 16
# Values whose relative difference is below about 1 / this are never separated by a threshold.
_VALUE_RESOLUTION = 200
_MOST_LEAVES = 1 << 20


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each tree trains on a bootstrap sample and considers every feature at each split."""

    trees: int = 100
    max_depth: int = 8
    min_leaf_rows: int = 2
    max_bins: int = 32
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.trees, self.max_depth + 1, self.min_leaf_rows, self.max_bins - 1)
            < 1
        ):
            raise ValueError(
                "A forest needs a tree, a depth from 0, a row per leaf and two bins"
            )
        if self.trees << self.max_depth > _MOST_LEAVES:
            raise ValueError(
                f"Every executor gets the trees, so they may have {_MOST_LEAVES} leaves at most"
            )


# Histogram entries with nonzero weight: row group, bin ID (feature index and bin as one integer) and packed sums.
_Sums = tuple[np.ndarray, np.ndarray, np.ndarray]
# Pairs of a tree index and histogram cells for that tree.
_TreeCells = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class _Piece:
    """One or two columns over a `span` of a chunk's rows, encoded once to build histograms for every tree.

    `touched` holds each column's bin IDs, which combine feature index and bin. `numbers` holds each row's
    flat index into their combinations, left-shifted by `depth` to leave room for the row's group.
    """

    span: slice
    touched: Sequence[np.ndarray]
    numbers: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, span: slice, bin_ids: Sequence[np.ndarray], ranks: np.ndarray, depth: int
    ) -> "_Piece":
        index_dtype = np.min_scalar_type(-(math.prod(map(len, bin_ids)) + 1) << depth)
        return cls(span, bin_ids, ranks.astype(index_dtype) << depth, depth)

    def sums(self, groups: np.ndarray, sample: np.ndarray) -> Iterator[_Sums]:
        """Yield each column's histogram of a bootstrap sample, grouped by the node that each row has reached."""
        for bin_ids, (keys, sums) in zip(
            self.touched, self._keyed_sums(groups[self.span], sample[self.span])
        ):
            yield keys & ((1 << self.depth) - 1), bin_ids.take(keys >> self.depth), sums

    def _keyed_sums(
        self, groups: np.ndarray, sample: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        shape = (*map(len, self.touched), 1 << self.depth)
        if len(self.touched) == 1 and math.prod(shape) >= max(
            8 * len(sample), 2 * _SUMS_AT_ONCE
        ):
            return [_sum_by_key(np.add(self.numbers, groups, dtype=np.int64), sample)]
        hist = np.zeros(shape, sample.dtype)
        for block in _iter_block_slices(len(sample)):
            np.add.at(
                hist.ravel(),
                (self.numbers[block] + groups[block]).astype(np.int64),
                sample[block],
            )
        return [
            _filled(marginal.ravel())
            for marginal in (
                [hist] if len(self.touched) == 1 else [hist.sum(1), hist.sum(0)]
            )
        ]


@dataclass(frozen=True)
class ForestGrower:
    """Trains one forest per entry of `left_out`, which is the fold to hold out, or 0 for none.

    Input rows have the `ROW_HEAD` columns, then the features that `trees.Trees` expects. `draw` is 64 random bits.
    Each row is replicated once per entry of `sorted_columns`, and `copy` is that entry's zero-based index. Rows
    with consecutive `position` values are adjacent in their copy's sort order.
    """

    cuts: list[np.ndarray]
    first_places: list[int]
    width: int
    sorted_columns: list[int]
    left_out: Sequence[int]
    settings: ForestSettings

    def grow(
        self, rows: StoredBatches, n_rows: int, mean_labels: Sequence[float]
    ) -> Trees:
        ship_package(rows.sparkSession)
        trees = Trees(self._roots(rows, mean_labels), self.first_places)
        first_open = 0
        n_slices = min(math.ceil(n_rows / _ROWS_PER_SLICE), _MOST_SLICES)
        for depth in range(self.settings.max_depth):
            splits = self._best_splits(rows, trees, first_open, depth, n_slices)
            if not len(splits):
                break
            trees, first_open = replace(
                trees, nodes=self._divided(trees.nodes, splits)
            ), len(trees.nodes)
        return trees

    def binned(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace numeric features with bin indices, which produce the same trees in less memory and time."""
        for column, field_idx in enumerate(
            range(len(ROW_HEAD), len(ROW_HEAD) + len(self.cuts))
        ):
            batch = batch.set_column(
                field_idx,
                batch.schema.names[field_idx],
                pa.array(self._bins(column, batch[field_idx].to_numpy())),
            )
        return batch

    def _bins(self, column: int, values: np.ndarray) -> np.ndarray:
        """Bin a numeric feature. One-hot indices and already binned (unsigned) values are returned unchanged."""
        if column >= len(self.cuts) or values.dtype.kind == "u":
            return values
        return np.searchsorted(self.cuts[column], values).astype(
            np.min_scalar_type(len(self.cuts[column]))
        )

    def _on_bins(self, trees: Trees) -> Trees:
        """Convert the trees for binned rows, replacing each numeric threshold with the last bin that goes left."""
        nodes = trees.nodes.copy()
        for column, thresholds in enumerate(self.cuts):
            uses_column = nodes["place"] == column
            nodes["threshold"][uses_column] = np.searchsorted(
                thresholds, nodes["threshold"][uses_column]
            )
        return replace(trees, nodes=nodes)

    def _roots(self, rows: StoredBatches, mean_labels: Sequence[float]) -> np.ndarray:
        """Build the root nodes. An empty bootstrap sample, possible on tiny inputs, gets the mean label at weight 1."""

        def sum_chunk(chunk: list[np.ndarray]) -> pa.RecordBatch:
            weight, total = np.array(
                [_unpack_sums(sample.sum()) for sample in self._samples(*chunk[:3])]
            ).T
            return pa.record_batch(
                {"tree": np.arange(len(weight)), "weight": weight, "total": total}
            )

        def sum_first_copy(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                sum_chunk,
                _iter_column_chunks(
                    batch.filter(batch["copy"].to_numpy() == 0) for batch in batches
                ),
            )

        partial_sums_df = rows.mapInArrow(
            sum_first_copy, "tree long, weight double, total double"
        )
        tree_totals = (
            partial_sums_df.groupBy("tree")
            .sum("weight", "total")
            .toArrow()
            .sort_by("tree")
        )
        tree_ids, weights, label_sums = (
            column.to_numpy() for column in tree_totals.columns
        )
        means = np.repeat(mean_labels, self.settings.trees)
        return leaves(
            tree_ids, np.maximum(weights, 1), np.where(weights > 0, label_sums, means)
        )

    def _best_splits(
        self,
        rows: StoredBatches,
        trees: Trees,
        first_open: int,
        depth: int,
        n_slices: int,
    ) -> pa.Table:
        trees = self._on_bins(trees)
        if trees.nodes["weight"][first_open:].sum() >= _LEAST_DRAWS_FOR_REGIONS:
            roots = self._regions(trees, np.arange(len(trees.nodes)) >= first_open)
            if _worth_regions(roots, trees):
                return self._best_by_region(rows, trees, roots, first_open, n_slices)
        return self._search(
            rows,
            trees,
            n_slices,
            functools.partial(self._cells, first_open=first_open, depth=depth),
        )

    def _best_by_region(
        self,
        rows: StoredBatches,
        trees: Trees,
        roots: list[Region],
        first_open: int,
        n_slices: int,
    ) -> pa.Table:
        floors = _estimate_initial_gain_bounds(trees)
        best_gains = np.zeros(len(trees.nodes))
        aggregate_fn = functools.partial(
            self._cells_by_region, roots=roots, floors=floors
        )
        splits = self._search(rows, trees, n_slices, aggregate_fn)
        best_gains[splits["node"].to_numpy()] = splits["gain"].to_numpy()
        needs_retry = (best_gains < floors) & (np.arange(len(best_gains)) >= first_open)
        if not needs_retry.any():
            return splits
        aggregate_fn = functools.partial(
            aggregate_fn,
            roots=self._regions(trees, needs_retry),
            floors=best_gains,
            only_sorted=True,
        )
        splits = pa.concat_tables(
            [splits, self._search(rows, trees, n_slices, aggregate_fn)]
        ).sort_by("place")
        return splits.take(
            _argmax_gain_by_node(splits["node"].to_numpy(), splits["gain"].to_numpy())
        )

    def _regions(self, trees: Trees, is_open: np.ndarray) -> list[Region]:
        return build_open_regions(trees, is_open, len(self.cuts), self.settings.trees)

    def _search(
        self,
        rows: StoredBatches,
        trees: Trees,
        n_slices: int,
        aggregate_fn: Callable[..., _TreeCells],
    ) -> pa.Table:
        """Find each node's best split in one pass, using the histogram cells that `aggregate_fn` builds per chunk."""
        trees_bc, aggregate_fn_bc = map(
            rows.sparkSession.sparkContext.broadcast, (trees, aggregate_fn)
        )

        def aggregate_chunk(chunk: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for tree, cells in aggregate_fn_bc.value(chunk, trees_bc.value):
                yield self._sliced(tree, cells, n_slices)

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Unlike a for loop, this releases each chunk before reading the next.
            return itertools.chain.from_iterable(
                map(aggregate_chunk, _iter_column_chunks(batches))
            )

        def select_best_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(0, _CELL)
            for batch in batches:
                cells = np.frombuffer(
                    b"".join([cells.tobytes(), *batch["cells"].to_pylist()]), _CELL
                )
                cells = _build_cells(*_sum_by_key(cells["key"], cells["sums"]))
            yield self._splits_of(cells, trees_bc.value.nodes)

        partial_sums_df = rows.mapInArrow(
            aggregate_partition, "tree long, slice long, cells binary"
        )
        splits_df = partial_sums_df.groupBy("tree", "slice").applyInArrow(
            select_best_splits, _SPLIT_SCHEMA
        )
        if n_slices > 1:
            best_split = F.max_by(
                F.struct(*splits_df.columns), F.struct("gain", -F.col("place"))
            )
            splits_df = (
                splits_df.groupBy("node").agg(best_split.alias("best")).select("best.*")
            )
        try:
            return splits_df.toArrow().sort_by("node")
        finally:
            trees_bc.destroy()
            aggregate_fn_bc.destroy()

    def _cells_by_region(
        self,
        chunk: list[np.ndarray],
        trees: Trees,
        roots: list[Region],
        floors: np.ndarray,
        only_sorted: bool = False,
    ) -> _TreeCells:
        """Like `_cells`, but prune categories that cannot reach `floors`. A tree may be yielded more than once."""
        labels, folds, hashes, copies, _, *features = chunk
        features = [
            self._bins(column, values) for column, values in enumerate(features)
        ]
        ranked_columns = (
            []
            if only_sorted
            else [self._ranked(features, column) for column in self._unsorted(features)]
        )
        scaled_labels = np.round(labels / _LABEL_UNIT)
        categories = features[self.sorted_columns[copies[0]]]
        n_copies = len(self.sorted_columns)
        is_assigned = hashes.astype(np.uint8) % n_copies == copies[0]
        multipliers = np.tile(_get_hash_multipliers(self.settings), len(self.left_out))
        stride = self.width * self.settings.max_bins

        def aggregate_region(
            node_ids: np.ndarray, region_rows: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nodes = trees.nodes.take(node_ids)

            def iter_samples(
                rows: np.ndarray,
            ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
                return _iter_stacked_samples(
                    scaled_labels.take(rows),
                    hashes.take(rows),
                    multipliers[nodes["tree"]],
                )

            # Only one copy of a row aggregates its unsorted columns, chosen by hash in large regions, else round-robin.
            if nodes["weight"][0] > _LARGE_REGION * trees.nodes["weight"][0]:
                assigned_rows = region_rows.compress(is_assigned.take(region_rows))
            else:
                assigned_rows = (
                    region_rows
                    if node_ids[0] // 2 % n_copies == copies[0]
                    else region_rows[:0]
                )
            for rows in _split_into_blocks(assigned_rows) if ranked_columns else ():
                yield _sum_by_rank(
                    iter_samples(rows),
                    [(bin_ids, ranks.take(rows)) for bin_ids, ranks in ranked_columns],
                )
            for rows in _split_into_blocks(
                _filter_candidate_rows(
                    region_rows,
                    scaled_labels,
                    categories,
                    nodes,
                    floors.take(node_ids).min(),
                )
            ):
                yield self._sums_by_place(
                    iter_samples(rows), categories.take(rows), nodes
                )

        buffer, n_buffered = [], 0
        for holdout, root in zip(self.left_out, roots):
            train_rows = np.flatnonzero((folds != holdout) | (holdout == 0))
            for node_ids, region_rows in root.divide(
                train_rows, features, len(self.cuts)
            ):
                for bin_ids, hist in aggregate_region(node_ids, region_rows):
                    nonzero_idx, sums = _filled(hist.ravel())
                    buffer.append(
                        _build_cells(
                            (bin_ids + node_ids[:, None] * stride).take(nonzero_idx),
                            sums,
                        )
                    )
                    n_buffered += len(nonzero_idx)
                    if n_buffered >= _CELLS_AT_ONCE:
                        yield from _drain_by_tree(buffer, trees.nodes, stride)
                        n_buffered = 0
        if n_buffered:
            yield from _drain_by_tree(buffer, trees.nodes, stride)

    def _sums_by_place(
        self,
        samples: Iterable[tuple[np.ndarray, np.ndarray]],
        places: np.ndarray,
        nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bin IDs and sums per node for both boundary categories (possibly partial) and the best inner one."""
        run_starts = _find_run_starts(places)
        places = places.take(run_starts).astype(np.int64)
        boundary = slice(None, None, max(len(run_starts) - 1, 1))
        selected = np.append(places[boundary], places[1:-1][:1])[None].repeat(
            len(nodes), 0
        )
        node_sums = []
        for node_idx, sample in samples:
            sums = np.add.reduceat(sample, run_starts, 1)
            if len(places) > 2:
                best = (
                    self._gains(nodes, node_idx[:, None], *_unpack_sums(sums))[
                        :, 1:-1
                    ].argmax(1)
                    + 1
                )
                selected[node_idx, -1] = places.take(best)
                sums = np.column_stack(
                    [sums[:, boundary], sums[np.arange(len(best)), best]]
                )
            node_sums.append(sums)
        return selected * self.settings.max_bins, np.concatenate(node_sums)

    def _samples(
        self, labels: np.ndarray, folds: np.ndarray, hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each row's bootstrap weight and weighted label, one array per tree. The output buffer is reused.

        Both are packed into one number so that a single pass sums them, and `_unpack_sums` separates them. The
        number is an integer if no sum over these rows can overflow its bit field, and complex otherwise.
        """
        packed = np.empty(len(labels), np.int64)
        sum_dtype = np.min_scalar_type(255 * len(labels))
        for holdout in self.left_out:
            is_train = (folds != holdout) | (holdout == 0)
            scaled_labels = np.where(is_train, np.round(labels / _LABEL_UNIT), 0)
            # By the Cauchy-Schwarz inequality, neither sum overflows if the squared weights total under 1 / load_factor.
            load_factor = np.maximum(
                len(scaled_labels) / 4**_WEIGHT_BITS,
                np.square(scaled_labels).sum() / 4 ** (62.9 - _WEIGHT_BITS),
            )
            unweighted = (
                (scaled_labels.astype(np.int64) << _WEIGHT_BITS) + is_train
                if load_factor < 1
                else None
            )
            for weights in iter_bootstrap_weights(hashes, self.settings, np.uint8):
                if (
                    unweighted is not None
                    and np.square(weights).sum(dtype=sum_dtype) * load_factor < 1
                ):
                    yield np.multiply(weights, unweighted, out=packed)
                else:
                    yield np.column_stack(
                        [weights * is_train, weights * scaled_labels * _LABEL_UNIT]
                    ).view(complex).ravel()

    def _cells(
        self, chunk: list[np.ndarray], trees: Trees, first_open: int, depth: int
    ) -> _TreeCells:
        """Yield each tree's histogram cells for a chunk, keyed by open node, feature index and bin."""
        labels, folds, hashes, copies, _, *features = chunk
        features = [
            self._bins(column, values) for column, values in enumerate(features)
        ]
        rows = ColumnarRows(features, len(self.cuts))
        active_trees = set(np.unique(trees.nodes["tree"][first_open:]))
        inner_pieces, boundary_pieces = self._sorted_pieces(
            features[self.sorted_columns[copies[0]]], depth
        )
        partial_pieces = [
            *boundary_pieces,
            *self._unsorted_pieces(features, copies[0], depth),
        ]
        for tree, sample in enumerate(self._samples(labels, folds, hashes)):
            if tree not in active_trees:
                continue
            node_ids, groups = trees.group(tree, rows, depth)
            complete_sums = (
                hist for piece in inner_pieces for hist in piece.sums(groups, sample)
            )
            partial_sums = [
                hist for piece in partial_pieces for hist in piece.sums(groups, sample)
            ]
            group, bin_ids, sums = map(
                np.concatenate,
                zip(
                    *partial_sums,
                    *self._contenders(trees.nodes[node_ids], complete_sums),
                ),
            )
            if len(open_idx := np.flatnonzero(node_ids[group] >= first_open)):
                keys = (
                    node_ids[group[open_idx]] * self.width * self.settings.max_bins
                    + bin_ids[open_idx]
                )
                yield tree, _build_cells(keys, sums[open_idx])

    def _sorted_pieces(
        self, column: np.ndarray, depth: int
    ) -> tuple[list[_Piece], list[_Piece]]:
        """Return batched pieces for a chunk's inner categories, and one per boundary category, which may be partial."""
        offsets = np.append(_find_run_starts(column), len(column))
        categories = column[offsets[:-1]].astype(np.int64)
        step = max(_SUMS_AT_ONCE >> depth, 1)

        def build_piece(start: int, end: int) -> _Piece:
            span = slice(offsets[start], offsets[end])
            span_categories = categories[start:end]
            return _Piece.of(
                span,
                [span_categories * self.settings.max_bins],
                np.searchsorted(span_categories, column[span]),
                depth,
            )

        last = len(categories) - 1
        inner_pieces = [
            build_piece(start, min(start + step, last))
            for start in range(1, last, step)
        ]
        return inner_pieces, [build_piece(i, i + 1) for i in {0, last}]

    def _unsorted_pieces(
        self, features: list[np.ndarray], copy: int, depth: int
    ) -> Iterator[_Piece]:
        """Yield pieces for this copy's unsorted columns, paired when the joint histogram has fewer cells than rows."""
        unsorted = self._unsorted(features)
        pairs = [unsorted[i : i + 2] for i in range(0, len(unsorted), 2)]
        n_copies = len(self.sorted_columns)
        # The first copy has the most categories, so it is assigned column pairs last.
        for pair in pairs[n_copies - 1 - copy :: n_copies]:
            bin_ids, ranks = zip(*(self._ranked(features, column) for column in pair))
            shape = tuple(map(len, bin_ids))
            if math.prod(shape) << depth < len(ranks[0]):
                yield _Piece.of(
                    slice(None), bin_ids, np.ravel_multi_index(ranks, shape), depth
                )
            else:
                yield from (
                    _Piece.of(slice(None), [ids], rank, depth)
                    for ids, rank in zip(bin_ids, ranks)
                )

    def _unsorted(self, features: list[np.ndarray]) -> list[int]:
        return [
            column
            for column in range(len(features))
            if column not in self.sorted_columns
        ]

    def _ranked(
        self, features: list[np.ndarray], column: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode a column, returning its bin IDs and each row's index into them."""
        if column < len(self.cuts):
            return (
                column * self.settings.max_bins + np.arange(len(self.cuts[column]) + 1),
                features[column],
            )
        categories = np.unique(features[column])
        ranks = np.searchsorted(categories, features[column]).astype(
            np.min_scalar_type(len(categories))
        )
        return categories.astype(np.int64) * self.settings.max_bins, ranks

    def _contenders(
        self, nodes: np.ndarray, complete_sums: Iterable[_Sums]
    ) -> Iterator[_Sums]:
        """Yield each node's highest-gain entry among fully aggregated sums, keeping the first on ties."""
        max_gains = np.full(len(nodes), _LEAST_GAIN)
        candidates = []
        for group, bin_ids, sums in complete_sums:
            gains = self._gains(nodes, group, *_unpack_sums(sums))
            improved = np.flatnonzero(gains > max_gains.take(group))
            np.maximum.at(max_gains, group[improved], gains[improved])
            improved = improved[gains[improved] == max_gains.take(group[improved])]
            candidates.append(
                (group[improved], bin_ids[improved], sums[improved], gains[improved])
            )
        if candidates:
            group, bin_ids, sums, gains = map(np.concatenate, zip(*candidates))
            best = _argmax_gain_by_node(group, gains)
            yield group[best], bin_ids[best], sums[best]

    def _sliced(self, tree: int, cells: np.ndarray, n_slices: int) -> pa.RecordBatch:
        """Partition a tree's cells into slices, keeping all bins of the same node and feature together."""
        slice_ids = cells["key"] // self.settings.max_bins % n_slices
        order = np.argsort(
            slice_ids.astype(np.min_scalar_type(n_slices)), kind="stable"
        )
        run_starts = _find_run_starts(slice_ids[order])
        payloads = [
            part.tobytes() for part in np.split(cells.take(order), run_starts[1:])
        ]
        return pa.record_batch(
            {
                "tree": [tree] * len(payloads),
                "slice": slice_ids[order[run_starts]],
                "cells": payloads,
            }
        )

    def _gains(
        self, nodes: np.ndarray, node: np.ndarray, weight: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        """Return each split's squared error reduction given one child's sums, or 0 if either child is too small."""
        parent_weight = nodes["weight"].take(node)
        parent_total = nodes["total"].take(node)
        sibling_weight = parent_weight - weight
        gain = (
            (total - weight * parent_total / parent_weight) ** 2
            * parent_weight
            / np.maximum(weight * sibling_weight, 1)
        )
        return gain * (
            np.minimum(weight, sibling_weight) >= self.settings.min_leaf_rows
        )

    def _splits_of(self, cells: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        """Return each node's best split from cells sorted by key, with the cumulative sums through its bin."""
        feature_keys = cells["key"] // self.settings.max_bins
        node_ids = feature_keys // self.width
        run_starts = _find_run_starts(feature_keys)
        weight, total = (
            _segmented_cumsum(part, run_starts)
            for part in (cells["sums"].real, cells["sums"].imag)
        )
        gain = self._gains(nodes, node_ids, weight, total)
        best = _argmax_gain_by_node(node_ids, gain)
        feature_idx = feature_keys[best] % self.width
        last_bin = cells["key"][best] % self.settings.max_bins
        columns = [
            node_ids[best],
            gain[best],
            feature_idx,
            last_bin,
            weight[best],
            total[best],
        ]
        return pa.record_batch(
            columns, ["node", "gain", "place", "bin", "weight", "total"]
        )

    def _divided(self, nodes: np.ndarray, splits: pa.Table) -> np.ndarray:
        """Apply the splits and append their children. A split's sums are for the left child (right for indicators)."""
        node_ids, _, feature_idx, last_bin, *sums = (
            column.to_numpy() for column in splits.columns
        )
        nodes, child_sums = nodes.copy(), []
        nodes["place"][node_ids], nodes["left"][node_ids] = feature_idx, len(
            nodes
        ) + 2 * np.arange(len(node_ids))
        nodes["threshold"][node_ids] = INDICATOR_THRESHOLD
        for column, thresholds in enumerate(self.cuts):
            nodes["threshold"][node_ids[feature_idx == column]] = thresholds[
                last_bin[feature_idx == column]
            ]
        for name, split_sums in zip(("weight", "total"), sums):
            pairs = np.column_stack([split_sums, nodes[name][node_ids] - split_sums])
            child_sums.append(
                np.where(
                    feature_idx[:, None] < len(self.cuts), pairs, pairs[:, ::-1]
                ).ravel()
            )
        return np.concatenate(
            [nodes, leaves(np.repeat(nodes["tree"][node_ids], 2), *child_sums)]
        )


def iter_bootstrap_weights(
    hashes: np.ndarray, settings: ForestSettings, dtype: type = np.int64
) -> Iterator[np.ndarray]:
    """Yield each tree's bootstrap weights, derived from a 64-bit hash per row."""
    for multiplier in _get_hash_multipliers(settings):
        weights = np.empty(len(hashes), np.uint8)
        for block in _iter_block_slices(len(hashes)):
            weights[block] = _compute_bootstrap_weights(hashes[block], multiplier)
        yield weights.astype(dtype, copy=False)


def find_bin_thresholds(
    rows: DataFrame, numeric_cols: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return each feature's thresholds for approximately equal-frequency bins.

    Values are counted in logarithmic buckets. This bounds the data collected to the driver and, unlike a
    quantile sketch, gives the same thresholds regardless of partitioning.
    """
    values_df = rows.select(
        F.posexplode(F.array(*(F.col(name).cast("double") for name in numeric_cols)))
    )
    value = F.col("col")
    bucket = F.floor(F.log(F.abs(value)) * _VALUE_RESOLUTION)
    buckets_df = values_df.groupBy("pos", value > 0, bucket).agg(
        F.max(value).alias("top"), F.count("*").alias("n")
    )
    feature_idx, bucket_maxes, counts = (
        column.to_numpy()
        for column in buckets_df.select("pos", "top", "n").toArrow().sort_by("top")
    )
    thresholds = []
    for i in range(len(numeric_cols)):
        edges = bucket_maxes[feature_idx == i]
        cum_counts = np.cumsum(counts[feature_idx == i])
        if len(edges) > max_bins:
            edges = edges[
                np.unique(
                    np.searchsorted(
                        cum_counts, np.linspace(0, cum_counts[-1], max_bins + 1)[1:]
                    )
                )
            ]
        thresholds.append(edges[:-1])
    return thresholds


def _get_hash_multipliers(settings: ForestSettings) -> np.ndarray:
    """Return one odd multiplier per tree for multiply-shift hashing of the row hashes."""
    return np.random.PCG64(settings.seed).random_raw(settings.trees) | 1


def _compute_bootstrap_weights(
    hashes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    mixed = hashes.view(np.uint64) * multipliers
    mixed >>= 48
    return _DRAWS.take(mixed.view(np.int64), mode="wrap")


def _iter_stacked_samples(
    scaled_labels: np.ndarray, hashes: np.ndarray, multipliers: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like `ForestGrower._samples` for a row block, but yield batches of tree indices and their stacked samples."""
    if (
        len(scaled_labels) * _MOST_DRAWS < 1 << _WEIGHT_BITS
        and np.abs(scaled_labels).sum() * _MOST_DRAWS < 1 << 63 - _WEIGHT_BITS
    ):
        unweighted = (scaled_labels.astype(np.int64) << _WEIGHT_BITS) + 1
    else:
        unweighted = (
            np.column_stack([np.ones(len(scaled_labels)), scaled_labels * _LABEL_UNIT])
            .view(complex)
            .ravel()
        )
    step = max(_ROWS_IN_CACHE // len(scaled_labels), 1)
    for start in range(0, len(multipliers), step):
        batch_multipliers = multipliers[start : start + step, None]
        yield np.arange(
            start, start + len(batch_multipliers)
        ), _compute_bootstrap_weights(hashes, batch_multipliers) * unweighted


def _worth_regions(roots: list[Region], trees: Trees) -> bool:
    """Return whether the trees share enough nodes for aggregating by region to be faster than by tree."""
    region_nodes = [
        region.nodes for root in roots for region in root.walk() if region.nodes
    ]
    trees_per_region = np.average(
        list(map(len, region_nodes)),
        weights=trees.nodes["weight"][[nodes[0] for nodes in region_nodes]],
    )
    return trees_per_region >= _LEAST_TREES_PER_REGION and _ROWS_AT_ONCE * len(
        trees
    ) >= _LEAST_DRAWS_PER_REGION * len(region_nodes)


def _estimate_initial_gain_bounds(trees: Trees) -> np.ndarray:
    """Estimate a likely lower bound on each node's best gain. Roots have no estimate, so they are searched twice."""
    nodes = trees.nodes
    bounds = np.full(len(trees.nodes), np.inf)
    parents = np.flatnonzero(nodes["place"] != LEAF)
    gain_per_weight = trees.gains[parents] / nodes["weight"][parents]
    for children in (nodes["left"][parents], nodes["left"][parents] + 1):
        bounds[children] = _EXPECTED_GAIN * gain_per_weight * nodes["weight"][children]
    return np.where(nodes["weight"] < _LEAST_DRAWS_FOR_FLOOR, 0, bounds)


def _filter_candidate_rows(
    rows: np.ndarray,
    scaled_labels: np.ndarray,
    places: np.ndarray,
    nodes: np.ndarray,
    min_gain: float,
) -> np.ndarray:
    """Return a region's rows whose category could reach `min_gain` in one of its nodes or continue in another chunk.

    By the Cauchy-Schwarz inequality, splitting off w of a node's W samples gains at most W / (W - w) times their squared
    deviations from the node mean. The bound is highest when every row has the maximum weight. Margins cover rounding error.
    """
    categories = places.take(rows)
    means = nodes["total"] / nodes["weight"]
    min_weight = nodes["weight"].min()
    run_starts = _find_run_starts(categories)
    mean_spread = np.abs(means - means[0]).max() + 1e-12 * abs(means[0])
    deviations = np.abs(scaled_labels.take(rows) * _LABEL_UNIT - means[0]) + mean_spread
    run_lengths = np.diff(run_starts, append=len(rows))
    bound_numerator = np.add.reduceat(np.square(deviations), run_starts) * (
        1.001 * _MOST_DRAWS * min_weight
    )
    is_candidate = (
        bound_numerator / np.maximum(min_weight - _MOST_DRAWS * run_lengths, 1)
        >= min_gain
    )
    is_candidate[0] |= categories[0] == places[0]
    is_candidate[-1] |= categories[-1] == places[-1]
    return (
        rows.compress(is_candidate.repeat(run_lengths))
        if is_candidate.any()
        else rows[:0]
    )


def _sum_by_rank(
    samples: Iterable[tuple[np.ndarray, np.ndarray]],
    columns: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin IDs present in dictionary-encoded columns, and a matrix of their sums with one row per tree.

    Columns with low joint cardinality are pre-aggregated together, so they share a single scan of the rows.
    """
    groups, bin_ids, plans = [], [], []
    sized_columns = [
        (int(ranks.max()) - int(ranks.min()) + 1, values, ranks)
        for values, ranks in columns
    ]
    for column in sorted(sized_columns, key=lambda column: -column[0]):
        capacity = len(column[2]) / _ROWS_PER_COMBINATION / column[0]
        if (
            group := next(
                (
                    candidate
                    for candidate in groups
                    if math.prod(size for size, *_ in candidate) <= capacity
                ),
                None,
            )
        ) is None:
            groups.append(group := [])
        group.append(column)
    for group in groups:
        shape, values, ranks = zip(*group)
        joint_runs = None
        if len(group) > 1:
            joint_ranks = np.ravel_multi_index(ranks, shape, mode="wrap")
            order, run_starts = joint_runs = _sort_into_runs(
                joint_ranks.astype(np.min_scalar_type(math.prod(shape)))
            )
            ranks = [rank.take(order.take(run_starts)) for rank in ranks]
        column_runs = list(map(_sort_into_runs, ranks))
        bin_ids += [
            ids.take(rank.take(order.take(run_starts)))
            for ids, rank, (order, run_starts) in zip(values, ranks, column_runs)
        ]
        plans.append((joint_runs, column_runs))

    def sum_runs(
        table: np.ndarray, order: np.ndarray, run_starts: np.ndarray
    ) -> np.ndarray:
        return np.add.reduceat(table.take(order, 1, mode="wrap"), run_starts, 1)

    def iter_column_sums(sample: np.ndarray) -> Iterator[np.ndarray]:
        for joint_runs, column_runs in plans:
            table = sum_runs(sample, *joint_runs) if joint_runs else sample
            yield from (sum_runs(table, *runs) for runs in column_runs)

    return np.concatenate(bin_ids), np.concatenate(
        [np.concatenate(list(iter_column_sums(sample)), 1) for _, sample in samples]
    )


def _sort_into_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of `values` and the offset in it where each run of equal values starts."""
    order = values.argsort(kind="stable")
    return order, _find_run_starts(values.take(order))


def _split_into_blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (rows[block] for block in _iter_block_slices(len(rows)))


def _drain_by_tree(
    buffer: list[np.ndarray], nodes: np.ndarray, stride: int
) -> _TreeCells:
    """Yield the buffered cells grouped by tree and clear the buffer. A cell's node ID is `key // stride`."""
    cells = np.frombuffer(b"".join(part.view(np.uint8) for part in buffer), _CELL)
    buffer.clear()
    tree_ids = (
        nodes["tree"]
        .astype(np.min_scalar_type(nodes["tree"].max()))
        .take(cells["key"] // stride)
    )
    order = np.argsort(tree_ids, kind="stable")
    for indices in np.split(order, _find_run_starts(tree_ids.take(order))[1:]):
        yield tree_ids.item(indices[0]), cells.take(indices)


def _iter_column_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield column arrays for chunks of contiguous rows within one copy. Larger chunks reduce the shuffle size."""
    buffer, expected_next = [], None
    for batch in batches:
        copies = batch["copy"].to_numpy()
        positions = batch["position"].to_numpy()
        run_starts = np.union1d(
            _find_run_starts(copies),
            _find_run_starts(positions - np.arange(len(batch))),
        )
        for start, end in itertools.pairwise([*run_starts, len(batch)]):
            if buffer and (
                (copies[start], positions[start]) != expected_next
                or sum(map(len, buffer)) >= _ROWS_AT_ONCE
            ):
                yield _drain_batches(buffer)
            buffer.append(batch.slice(start, end - start))
            expected_next = copies[start], positions[end - 1] + 1
    if buffer:
        yield _drain_batches(buffer)


def _drain_batches(buffer: list[pa.RecordBatch]) -> list[np.ndarray]:
    """Concatenate the buffered batches into columns and clear the buffer, so the rows are not in memory twice."""
    columns = [
        np.concatenate([part.to_numpy() for part in parts])
        for parts in zip(*(batch.columns for batch in buffer))
    ]
    buffer.clear()
    return columns


def _iter_block_slices(n_rows: int) -> Iterator[slice]:
    """Yield row slices small enough for intermediate results to fit in the CPU cache."""
    return (
        slice(start, start + _ROWS_IN_CACHE)
        for start in range(0, n_rows, _ROWS_IN_CACHE)
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by key, returning the sorted keys with nonzero weight and their sums."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), values.dtype)
    np.add.at(totals, inverse, values)
    nonzero_idx, sums = _filled(totals)
    return unique_keys[nonzero_idx], sums


def _filled(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the entries with nonzero weight."""
    nonzero_idx = np.flatnonzero(table.real != 0)
    return nonzero_idx, table.take(nonzero_idx)


def _unpack_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed sums into weights and label sums."""
    if sums.dtype == complex:
        return sums.real, sums.imag
    return (sums & ((1 << _WEIGHT_BITS) - 1)).astype(float), (
        sums >> _WEIGHT_BITS
    ) * _LABEL_UNIT


def _build_cells(keys: np.ndarray, sums: np.ndarray) -> np.ndarray:
    cells = np.empty(len(keys), _CELL)
    cells["key"], (cells["sums"].real, cells["sums"].imag) = keys, _unpack_sums(sums)
    return cells


def _argmax_gain_by_node(nodes: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Return the index of each node's maximum gain, keeping the first on ties. Omit nodes with negligible gain."""
    max_gains = np.zeros(nodes.max(initial=0) + 1)
    np.maximum.at(max_gains, nodes, gains)
    best = np.flatnonzero((gains == max_gains.take(nodes)) & (gains > _LEAST_GAIN))
    return best[np.unique(nodes[best], return_index=True)[1]]


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def _segmented_cumsum(values: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at each index in `segment_starts`."""
    sums = np.cumsum(values)
    return sums - np.repeat(
        sums[segment_starts] - values[segment_starts],
        np.diff(segment_starts, append=len(values)),
    )

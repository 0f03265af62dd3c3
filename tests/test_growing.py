"""Tests for how a single Spark task processes its partition while growing one tree level."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from roundstats.ml import growing
from roundstats.ml.batches import staged_batches
from roundstats.ml.growing import (
    ForestSettings,
    ForestGrower,
    _unpack_sums,
    iter_bootstrap_weights,
)
from roundstats.ml.trees import ColumnarRows, Trees, leaves

BATCH_SIZE = 10_000
N_PLAYERS = 30_000


def generate_batches(n_rows: int, n_numeric: int):
    rng = np.random.default_rng(1)
    for start in range(0, n_rows, BATCH_SIZE):
        position = np.arange(start, start + BATCH_SIZE)
        zeros = np.zeros(BATCH_SIZE, np.int32)
        base_cols = {
            "label": rng.normal(size=BATCH_SIZE),
            "fold": zeros,
            "draw": rng.integers(1 << 62, size=BATCH_SIZE),
        }
        numeric_cols = {f"number_{i}": rng.random(BATCH_SIZE) for i in range(n_numeric)}
        categorical_cols = {
            "player": (n_numeric + position // 20).astype(np.int32),
            "club": zeros + n_numeric + N_PLAYERS,
        }
        yield pa.record_batch(
            base_cols
            | {"copy": zeros, "position": position}
            | numeric_cols
            | categorical_cols
        )


def build_level_task(n_numeric: int, depth: int):
    """Return the `mapInArrow` function that grows the next level of a full tree of the given depth."""
    feature_offsets = [*range(n_numeric + 1), n_numeric + N_PLAYERS]
    bin_edges = [np.arange(1, 32) / 32] * n_numeric
    grower = ForestGrower(
        bin_edges,
        feature_offsets,
        feature_offsets[-1] + 1,
        [n_numeric, n_numeric + 1],
        [0],
        ForestSettings(trees=1),
    )
    nodes, frontier_start = leaves([0], [1e7], [0.0]), 0
    for level in range(depth):
        split = {
            "gain": 1.0,
            "place": level % n_numeric,
            "bin": 15 - level,
            "weight": 5e6 / 2**level,
            "total": 0.0,
        }
        splits = pa.Table.from_pylist(
            [{"node": node, **split} for node in range(frontier_start, len(nodes))]
        )
        nodes, frontier_start = grower._divided(nodes, splits), len(nodes)
    mock_df = mock.MagicMock()
    mock_df.sparkSession.sparkContext.broadcast = lambda value: mock.Mock(value=value)
    grower._best_splits(
        mock_df, Trees(nodes, feature_offsets), frontier_start, depth, 1
    )
    return mock_df.mapInArrow.call_args.args[0]


@pytest.mark.parametrize("n_numeric", [2, 5, 7])
def test_task_peak_memory_stays_close_to_one_chunk(n_numeric):
    task = build_level_task(n_numeric, depth=7)
    tracemalloc.start()
    try:
        assert sum(map(len, task(generate_batches(600_000, n_numeric)))) == 3
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 64e6


@pytest.mark.parametrize("n_numeric", [2, 7])
def test_peak_memory_for_binned_rows_stays_bounded_as_rows_and_features_grow(n_numeric):
    task = build_level_task(n_numeric, depth=5)
    peaks = []
    grower = ForestGrower(
        [np.arange(1, 32) / 32] * n_numeric, [], 0, [], [0], ForestSettings()
    )
    for n_rows in (600_000, 3_600_000):
        tracemalloc.start()
        try:
            assert sum(
                map(len, task(map(grower.binned, generate_batches(n_rows, n_numeric))))
            )
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peaks[1] < min(1.05 * peaks[0], 32e6)


def test_growing_does_not_traverse_tree_from_root_per_row():
    with mock.patch.object(Trees, "route", side_effect=AssertionError):
        assert list(build_level_task(5, depth=7)(generate_batches(BATCH_SIZE, 5)))


def test_rows_are_accumulated_as_one_packed_integer_per_column_pair():
    task = build_level_task(4, depth=2)
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        assert list(task(generate_batches(BATCH_SIZE, 4)))
    added_values = [call.args[2] for call in add_spy.at.call_args_list]
    assert sum(map(len, added_values)) == 2 * BATCH_SIZE and all(
        values.dtype == np.int64 for values in added_values
    )


@pytest.mark.parametrize(
    ("n_rows", "label"),
    [(270_000, -4.5), (270_000, 21), (270_000, 32), (600_000, 1), (9, 1e8)],
)
def test_sums_stay_exact_when_integer_packing_would_overflow(n_rows, label):
    settings = ForestSettings(trees=2)
    random_bits = np.random.default_rng(1).integers(1 << 62, size=n_rows)
    samples = ForestGrower([], [], 0, [], [0], settings)._samples(
        np.full(n_rows, label, float), np.zeros(n_rows), random_bits
    )
    for sample, weights in zip(
        samples, iter_bootstrap_weights(random_bits, settings), strict=True
    ):
        assert _unpack_sums(sample.sum()) == (weights.sum(), weights.sum() * label)


def test_slices_per_chunk_do_not_grow_with_row_count():
    grower = ForestGrower([], [], 0, [], [0], ForestSettings())
    mock_roots = mock.Mock(return_value=leaves([0], [1], [0]))
    with mock.patch.multiple(
        ForestGrower, _roots=mock_roots, _best_splits=mock.Mock(return_value=[])
    ):
        with mock.patch("roundstats.ml.growing.ship_package"):
            grower.grow(mock.Mock(), 10**8, [0])
            grower.grow(mock.Mock(), 10**9, [0])
        n_slices_small, n_slices_large = (
            call.args[-1] for call in ForestGrower._best_splits.call_args_list
        )
    assert n_slices_small == n_slices_large


def test_staged_batches_store_one_row_per_batch_and_round_trip(spark):
    df = spark.range(0, 2 * BATCH_SIZE, numPartitions=2).selectExpr(
        "id", "nullif(id % 7, 0) / 2 AS half"
    )
    with staged_batches(df) as batches:
        assert batches.table.count() == 2
        assert (
            sorted(
                batches.mapInArrow(
                    lambda batch_iter: batch_iter, "id long, half double"
                ).collect()
            )
            == df.collect()
        )


@pytest.mark.parametrize(("place", "scans"), [(0, 0), (3, 1), (4, 0), (9, 0)])
def test_skips_row_scan_for_absent_category(place, scans):
    nodes = leaves([0, 0, 0], [2, 1, 1], [0, 0, 0])
    feature_indices = np.array([3, 5, 3, 1], np.int32)
    nodes["place"][0], nodes["left"][0] = place, 1
    with mock.patch.object(np, "packbits", wraps=np.packbits) as packbits_spy:
        node_by_group, group_ids = Trees(nodes, [0]).group(
            0, ColumnarRows([feature_indices], 0), 1
        )
    assert (
        list(node_by_group[group_ids]) == list(1 + (feature_indices == place))
        and packbits_spy.call_count == scans
    )


def build_identical_trees_task(n_numeric: int, n_trees: int, depth: int):
    """Like `build_level_task`, but for many trees with identical, strong splits over a very large dataset."""
    feature_offsets = [*range(n_numeric + 1), 10**6]
    bin_edges = [np.arange(1, 32) / 32] * n_numeric
    grower = ForestGrower(
        bin_edges,
        feature_offsets,
        10**6 + 1,
        [n_numeric, n_numeric + 1],
        [0],
        ForestSettings(trees=n_trees),
    )
    nodes, frontier_start = leaves(np.arange(n_trees), 1e7, 0.0), 0
    for level in range(depth):
        split = {
            "gain": 1.0,
            "place": level % n_numeric,
            "bin": 15 - level,
            "weight": 5e6 / 2**level,
            "total": 1e6,
        }
        splits = pa.Table.from_pylist(
            [{"node": node, **split} for node in range(frontier_start, len(nodes))]
        )
        nodes, frontier_start = grower._divided(nodes, splits), len(nodes)
    mock_df = mock.MagicMock(**{"mapInArrow.side_effect": InterruptedError})
    mock_df.sparkSession.sparkContext.broadcast = lambda value: mock.Mock(value=value)
    with pytest.raises(InterruptedError):
        grower._best_splits(
            mock_df, Trees(nodes, feature_offsets), frontier_start, depth, 1
        )
    return lambda n_rows: mock_df.mapInArrow.call_args.args[0](
        map(grower.binned, generate_batches(n_rows, n_numeric))
    )


def test_identical_trees_share_routing_and_prune_low_gain_categories():
    task = build_identical_trees_task(5, n_trees=100, depth=3)
    with mock.patch.object(Trees, "group", side_effect=AssertionError):
        with mock.patch.object(ForestGrower, "_gains", side_effect=AssertionError):
            assert {
                tree for batch in task(BATCH_SIZE) for tree in batch["tree"].to_pylist()
            } == set(range(100))


def test_keeps_category_if_gain_upper_bound_reaches_threshold_or_at_chunk_boundary():
    feature_indices = np.arange(5)
    labels = np.array([1, 1, 9, 2, 1])
    nodes = leaves([0, 1], [50, 60], [50, 66])
    grower = ForestGrower([], [], 0, [], [0], ForestSettings())
    max_weight = growing._MOST_DRAWS
    min_gain = grower._gains(nodes, np.arange(2), max_weight, max_weight * 9).max()
    assert list(
        growing._filter_candidate_rows(
            np.arange(5), labels / growing._LABEL_UNIT, feature_indices, nodes, min_gain
        )
    ) == [0, 2, 4]

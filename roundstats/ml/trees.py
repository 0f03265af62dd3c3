"""Array-backed regression trees and vectorised tree traversal.

Rows use a sparse encoding: the numeric features, followed by the active one-hot feature index of each
categorical column, or -1 if there is none. A split on a one-hot feature checks whether the row has that index.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

LEAF = -1
# `place` is the split's feature index, `weight` the node's sample count and `total` its label sum.
# The right child is stored directly after the left one.
NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("place", "i4"),
        ("threshold", "f8"),
        ("left", "i8"),
        ("weight", "f8"),
        ("total", "f8"),
    ]
)
INDICATOR_THRESHOLD = 0.5

# A path takes one bit per level, so this many levels fit in a byte.
_BITMAP_LEVELS = 8
_MAX_BITMAPS = 256


class ColumnarRows:
    """Rows in columnar layout. Trees evaluate the same few splits repeatedly, so the results are cached as bitmaps."""

    def __init__(self, columns: Sequence[np.ndarray], n_numeric: int):
        @functools.lru_cache(_MAX_BITMAPS)
        def evaluate_split(column: int, value: float) -> np.ndarray:
            # Comparing with a float would upcast a narrow integer column.
            value = (
                int(value)
                if columns[column].dtype.kind != "f" and value.is_integer()
                else value
            )
            return np.packbits(
                columns[column] > value
                if column < n_numeric
                else columns[column] == value
            )

        self.columns = columns
        self.n_numeric = n_numeric
        self._passing = evaluate_split
        self._places = [
            np.unique(feature_indices) for feature_indices in columns[n_numeric:]
        ]

    def __len__(self) -> int:
        return len(self.columns[0])

    def going_right(self, column: int, value: float) -> np.ndarray | None:
        """Return the bitmap of rows that go right at a split, or None if no row has the split's category."""
        if column >= self.n_numeric:
            feature_indices = self._places[column - self.n_numeric]
            pos = feature_indices.searchsorted(feature_indices.dtype.type(value))
            if pos == len(feature_indices) or feature_indices[pos] != value:
                return None
        return self._passing(column, value)

    @functools.cached_property
    def by_row(self) -> np.ndarray:
        return np.stack(self.columns, axis=1, dtype=float)


@dataclass(frozen=True)
class Trees:
    """A tree ensemble with nodes ordered by level and then by tree, so node `t` is the root of tree `t`.

    `first_places` holds the first feature index of each input column.
    """

    nodes: np.ndarray
    first_places: list[int]

    def __len__(self) -> int:
        return int(self.nodes["tree"].max()) + 1

    @property
    def columns(self) -> np.ndarray:
        """The column that each node splits on, or -1 for a leaf."""
        return np.searchsorted(self.first_places, self.nodes["place"], "right") - 1

    @property
    def gains(self) -> np.ndarray:
        """The reduction in squared error from each node's split."""
        explained = self.nodes["total"] ** 2 / self.nodes["weight"]
        splits = np.flatnonzero(self.nodes["place"] != LEAF)
        gains = np.zeros(len(self.nodes))
        left = self.nodes["left"][splits]
        gains[splits] = np.maximum(
            explained[left] + explained[left + 1] - explained[splits], 0
        )
        return gains

    def route(
        self, start: int | np.ndarray, rows: np.ndarray, n_numeric: int, steps: int
    ) -> np.ndarray:
        """Return the node that each row reaches `steps` levels below `start`, stopping early at a leaf."""
        column, threshold, left, feature_index = self._tests
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        node_ids = np.full(len(rows), start)
        for _ in range(steps):
            split_column = column.take(node_ids)
            value = flat_values.take(row_offsets + split_column)
            node_ids = left.take(node_ids) + np.where(
                split_column < n_numeric,
                value > threshold.take(node_ids),
                value == feature_index.take(node_ids),
            )
        return node_ids

    def group(
        self, tree: int, rows: ColumnarRows, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `route`, for large batches: return at most 2**steps nodes, and each row's index into them.

        In the upper levels a node's rows are held as a bitmap, so splits are applied with bitwise operations.
        """
        column, threshold, left, feature_index = self._tests
        levels = min(steps, _BITMAP_LEVELS)
        n_bytes = (len(rows) + 7) // 8
        node_by_path = np.full(1 << levels, tree)
        right_bitmaps = np.zeros((levels, n_bytes), np.uint8)
        stack = [(tree, 0, 0, np.full(n_bytes, 255, np.uint8))]
        while stack:
            node, level, path, node_mask = stack.pop()
            node_by_path[path] = node
            if level == levels or (child := left.item(node)) == node:
                continue
            split_column = column.item(node)
            split_mask = rows.going_right(
                split_column,
                (threshold if split_column < rows.n_numeric else feature_index).item(
                    node
                ),
            )
            if split_mask is not None:
                right_mask = node_mask & split_mask
                np.bitwise_or(
                    right_bitmaps[level], right_mask, out=right_bitmaps[level]
                )
                stack.append((child + 1, level + 1, path | 1 << level, right_mask))
                if level + 1 < levels:
                    node_mask ^= right_mask
            stack.append((child, level + 1, path, node_mask))
        paths = np.zeros(len(rows), np.uint8)
        for bitmap in right_bitmaps[::-1]:
            paths += paths
            paths += np.unpackbits(bitmap, count=len(rows))
        if steps == levels:
            return node_by_path, paths
        return np.unique(
            self.route(
                node_by_path[paths], rows.by_row, rows.n_numeric, steps - levels
            ),
            return_inverse=True,
        )

    def mean(self, rows: np.ndarray, n_numeric: int, depth: int) -> np.ndarray:
        """Return the mean prediction of all trees, each truncated at `depth`."""
        values = self.nodes["total"] / self.nodes["weight"]
        return sum(
            values.take(self.route(tree, rows, n_numeric, depth))
            for tree in range(len(self))
        ) / len(self)

    def part(self, start: int, count: int) -> "Trees":
        """Return `count` consecutive trees beginning at `start`, renumbered from 0."""
        mask = (self.nodes["tree"] >= start) & (self.nodes["tree"] < start + count)
        nodes = self.nodes[mask]
        nodes["tree"] -= start
        nodes["left"] = np.where(
            nodes["place"] == LEAF, LEAF, np.cumsum(mask)[nodes["left"]] - 1
        )
        return replace(self, nodes=nodes)

    @functools.cached_property
    def _tests(self) -> tuple[np.ndarray, ...]:
        """Per-node split arrays. A leaf gets an always-false condition and is its own left child."""
        nodes = self.nodes
        is_leaf = self.nodes["place"] == LEAF
        left = np.where(is_leaf, np.arange(len(nodes)), nodes["left"])
        return (
            np.maximum(self.columns, 0),
            np.where(is_leaf, np.inf, nodes["threshold"]),
            left,
            nodes["place"] * 1.0,
        )


def leaves(
    tree_ids: np.ndarray, weights: np.ndarray, label_sums: np.ndarray
) -> np.ndarray:
    nodes = np.zeros(len(tree_ids), NODE_DTYPE)
    nodes["place"] = nodes["left"] = LEAF
    nodes["tree"], nodes["weight"], nodes["total"] = tree_ids, weights, label_sums
    return nodes

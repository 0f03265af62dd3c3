"""Grouping of nodes from different trees that cover the same rows.

As the data grows, the trees' samples differ less and the trees choose the same splits more often.
The rows of such nodes only need to be selected and sorted once for the whole group.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from roundstats.ml.trees import LEAF, Trees


@dataclass
class Region:
    """The rows that satisfy an unordered set of split conditions, and the open `nodes` that cover exactly those rows.

    Each entry of `parts` is a tuple of (column, threshold or one-hot feature index, goes right, subregion).
    """

    nodes: list[int] = field(default_factory=list)
    parts: list[tuple[int, int, bool, "Region"]] = field(default_factory=list)

    def walk(self) -> Iterator["Region"]:
        yield self
        for *_, subregion in self.parts:
            yield from subregion.walk()

    def prune(self) -> bool:
        """Drop subregions that contain no open node, and return whether this region is still non-empty."""
        self.parts = [part for part in self.parts if part[-1].prune()]
        return bool(self.nodes or self.parts)

    def divide(
        self, row_indices: np.ndarray, columns: Sequence[np.ndarray], n_numeric: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (open nodes, matching row indices) for this region and its subregions, preserving row order."""
        if not len(row_indices):
            return
        if self.nodes:
            yield np.array(self.nodes), row_indices
        for column, split_value, is_right, subregion in self.parts:
            values = columns[column].take(row_indices)
            right_mask = (
                values > split_value if column < n_numeric else values == split_value
            )
            yield from subregion.divide(
                row_indices.compress(right_mask if is_right else ~right_mask),
                columns,
                n_numeric,
            )


def build_open_regions(
    trees: Trees, is_open: np.ndarray, n_numeric: int, trees_per_forest: int
) -> list[Region]:
    """Return each forest's root region, pruned to paths that lead to open nodes. `trees` must split on binned features."""
    roots = [Region() for _ in range(math.ceil(len(trees) / trees_per_forest))]
    forest_ids = (trees.nodes["tree"] // trees_per_forest).tolist()
    pending = {tree: (roots[forest_ids[tree]], {}) for tree in range(len(trees))}
    region_cache = {}
    splits = zip(
        trees.columns.tolist(), trees.nodes[["place", "threshold", "left"]].tolist()
    )
    for node, (column, (feature_index, threshold, left)) in enumerate(splits):
        region, conditions = pending.pop(node)
        if is_open[node]:
            region.nodes.append(node)
        if feature_index == LEAF:
            continue
        split_value = int(threshold) if column < n_numeric else feature_index
        for is_right in (False, True):
            # Neither side of a split is empty, so a later bound on a feature is tighter than the one it replaces.
            child_conditions = conditions | {(feature_index, is_right): split_value}
            key = forest_ids[node], frozenset(child_conditions.items())
            if key not in region_cache:
                region_cache[key] = Region(), child_conditions
                region.parts.append(
                    (column, split_value, is_right, region_cache[key][0])
                )
            pending[left + is_right] = region_cache[key]
    for root in roots:
        root.prune()
    return roots

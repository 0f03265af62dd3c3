"""A minimal AVL tree for best-fit bin packing. `add` and `pop_ceiling` both run in O(log n) time."""

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: "_Node | None"
    key: Any
    right: "_Node | None"
    height: int


class SearchTree:
    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, min_key: Any) -> Any:
        """Remove and return the smallest key greater than or equal to `min_key`, or None if there is none."""
        self._root, ceiling = _remove_ceiling(self._root, min_key)
        return ceiling


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _remove_ceiling(node: _Node | None, min_key: Any) -> tuple[_Node | None, Any]:
    if node is None:
        return None, None
    if node.key < min_key:
        right, ceiling = _remove_ceiling(node.right, min_key)
        return _rebalance(node.left, node.key, right), ceiling
    left, ceiling = _remove_ceiling(node.left, min_key)
    if ceiling is not None:
        return _rebalance(left, node.key, node.right), ceiling
    right, successor = _remove_ceiling(node.right, node.key)
    return (
        node.left if successor is None else _rebalance(node.left, successor, right)
    ), node.key


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, applying a single or double rotation if needed."""
    if _height(left) > _height(right) + 1:
        outer, inner = left.left, left.right
        if _height(outer) >= _height(inner):
            return _make_node(outer, left.key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, left.key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, outer = right.left, right.right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), right.key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, right.key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0

"""An AVL tree with O(log n) insertion and ceiling removal, used for best-fit bin packing."""

from typing import Any

Node = tuple[Any, "Node | None", "Node | None", int]
"""A tuple of (key, left subtree, right subtree, height)."""


class BalancedTree:
    """A sorted collection of keys."""

    def __init__(self):
        self._root: Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, key: Any) -> Any | None:
        """Remove and return the smallest key greater than or equal to ``key``, or None if there is no such key."""
        ceiling, self._root = _pop_ceiling(self._root, key)
        return ceiling


def _height(node: Node | None) -> int:
    return node[3] if node else 0


def _make_node(key: Any, left: Node | None, right: Node | None) -> Node:
    return key, left, right, max(_height(left), _height(right)) + 1


def _rebalance(key: Any, left: Node | None, right: Node | None) -> Node:
    """Join subtrees whose heights differ by at most two, applying a single or double rotation if unbalanced."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        child_key, outer, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(child_key, outer, _make_node(key, inner, right))
        return _make_node(
            inner[0],
            _make_node(child_key, outer, inner[1]),
            _make_node(key, inner[2], right),
        )
    if balance_factor < -1:
        child_key, inner, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(child_key, _make_node(key, left, inner), outer)
        return _make_node(
            inner[0],
            _make_node(key, left, inner[1]),
            _make_node(child_key, inner[2], outer),
        )
    return _make_node(key, left, right)


def _insert(node: Node | None, new_key: Any) -> Node:
    if node is None:
        return new_key, None, None, 1
    key, left, right, _ = node
    return (
        _rebalance(key, _insert(left, new_key), right)
        if new_key < key
        else _rebalance(key, left, _insert(right, new_key))
    )


def _pop_ceiling(node: Node | None, lower_bound: Any) -> tuple[Any | None, Node | None]:
    if node is None:
        return None, None
    key, left, right, _ = node
    if key < lower_bound:
        ceiling, right = _pop_ceiling(right, lower_bound)
        return ceiling, node if ceiling is None else _rebalance(key, left, right)
    ceiling, left = _pop_ceiling(left, lower_bound)
    if ceiling is not None:
        return ceiling, _rebalance(key, left, right)
    successor, right = _pop_ceiling(right, key)
    return key, left if successor is None else _rebalance(successor, left, right)

"""A balanced search tree of bins ordered by remaining capacity, for best-fit bin packing."""

import random
from dataclasses import dataclass

Bin = tuple[int, int]
"""Remaining capacity and bin ID."""


@dataclass(slots=True)
class _Node:
    key: Bin
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


def _split(node: _Node | None, key: Bin) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with the keys less than ``key`` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


class OpenBinTreap:
    """A treap of open bins. All operations run in expected O(log n) time."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, capacity: int, bin_id: int) -> None:
        left, right = _split(self._root, (capacity, bin_id))
        self._root = _merge(
            _merge(left, _Node((capacity, bin_id), self._priorities.random())), right
        )

    def take_tightest(self, size: int) -> Bin | None:
        """Pop the bin with the least remaining capacity that fits ``size``, breaking ties by lowest bin ID."""
        node, best_fit = self._root, None
        while node:
            node, best_fit = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_fit)
            )
        if best_fit:
            left, right = _split(self._root, best_fit)
            self._root = _merge(left, _split(right, (best_fit[0], best_fit[1] + 1))[1])
        return best_fit

    def take_emptiest(self) -> Bin:
        node = self._root
        while node.right:
            node = node.right
        return self.take_tightest(node.key[0])

"""Best-fit-decreasing bin packing of a bounded list of items."""

import random
from collections.abc import Sequence

BinKey = tuple[int, int]


class _TreapNode:
    """A node in a treap: a binary search tree ordered by `key` and balanced by random priorities."""

    def __init__(self, key: BinKey, priority: float) -> None:
        self.key, self.priority = key, priority
        self.left: _TreapNode | None = None
        self.right: _TreapNode | None = None


class OpenBins:
    """Bins ordered by (remaining capacity, bin id), with logarithmic insertion and search."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._priorities = random.Random(0)

    def add(self, remaining: int, bin_id: int) -> None:
        """Insert a bin with the given remaining capacity."""
        node = _TreapNode((remaining, bin_id), self._priorities.random())
        left, right = _split(self._root, node.key)
        self._root = _join(_join(left, node), right)

    def take_tightest(self, size: int) -> BinKey | None:
        """Remove and return the bin with the least remaining capacity that fits `size`, or None if no bin fits."""
        too_small, candidates = _split(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            remaining, bin_id = best_fit.key
            _, candidates = _split(candidates, (remaining, bin_id + 1))
        self._root = _join(too_small, candidates)
        return best_fit.key if best_fit else None


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the zero-based bin id assigned to each item.

    In descending size order, each item goes to the fullest bin it fits in, or to a new bin. Ties are broken by input
    order for items and by lowest id for bins. An item larger than `capacity` gets its own bin.
    """
    open_bins = OpenBins()
    num_bins = 0
    assignments = [0] * len(sizes)
    min_size = min(sizes, default=0)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        remaining, bin_id = open_bins.take_tightest(sizes[item]) or (capacity, num_bins)
        num_bins = max(num_bins, bin_id + 1)
        assignments[item] = bin_id
        if remaining - sizes[item] >= min_size:
            open_bins.add(remaining - sizes[item], bin_id)
    return assignments


def find_min_capacity(sizes: Sequence[int], max_bins: int) -> int:
    """Binary search for a capacity that needs at most `max_bins` bins, to within 0.001% of an infeasible capacity."""
    remaining_size, free_bins = sum(sizes), max_bins
    for size in sorted(sizes, reverse=True):
        if free_bins == 1 or size * free_bins <= remaining_size:
            break
        remaining_size = remaining_size - size
        free_bins = free_bins - 1

    def is_feasible(capacity: int) -> bool:
        return max(best_fit_decreasing(sizes, capacity), default=0) < max_bins

    lower_bound = -(-remaining_size // free_bins) - 1
    precision = step = max(lower_bound // 100_000, 1)
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > precision:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + step


def _split(
    node: _TreapNode | None, key: BinKey
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap in two: keys less than `key`, and keys greater than or equal to it."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _join(left: _TreapNode | None, right: _TreapNode | None) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _join(left.right, right)
        return left
    right.left = _join(left, right.left)
    return right

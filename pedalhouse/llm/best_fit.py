"""Best-fit-decreasing bin packing with a segment tree over capacities (Ding et al., 2024)."""

from collections import defaultdict
from collections.abc import Sequence


class OpenBins:
    """Open bins indexed by remaining capacity.

    Leaf ``r`` of the segment tree stores ``r`` if any bin has exactly that capacity left, and each
    internal node stores the maximum of its subtree. A lookup takes O(log capacity) time regardless
    of the number of bins.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_by_room: dict[int, list[list[int]]] = defaultdict(list)

    def take_tightest(self, size: int) -> tuple[list[int], int] | None:
        """Pop the best-fit bin for ``size`` with its remaining capacity, or None if no bin fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        remaining = node - self._first_leaf
        best_bin = self._bins_by_room[remaining].pop()
        if not self._bins_by_room[remaining]:
            self._set_leaf(remaining, 0)
        return best_bin, remaining

    def put(self, items: list[int], remaining: int) -> None:
        if remaining:
            self._bins_by_room[remaining].append(items)
            self._set_leaf(remaining, remaining)

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack ``sizes`` (each 1 to ``capacity``) and return indices per bin. Ties keep input order."""
    bins, open_bins = [], OpenBins(capacity)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        items, remaining = open_bins.take_tightest(sizes[index]) or ([], capacity)
        if not items:
            bins.append(items)
        items.append(index)
        open_bins.put(items, remaining - sizes[index])
    return bins

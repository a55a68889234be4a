"""Partitions sizes into balanced windows by multiway differencing (Karmarkar and Karp, 1982).

Each size starts as its own partial partition: one window holds it and the others are empty. The
two most imbalanced partitions are merged, pairing the most loaded window of one with the least
loaded of the other so that their imbalances cancel. This repeats until one partition remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# (load, items). A partial partition is a heap of its non-empty windows.
Window = tuple[int, list]
# (item index, start, stop) of a slice of an item.
Part = tuple[int, int, int]


def pack_windows(
    sizes: Sequence[int], capacity: int, max_unused: float
) -> list[list[Part]]:
    """Pack positive ``sizes`` into windows of at most ``capacity`` and return each window's parts.

    Starts with the fewest windows that could hold the total and, on overflow, adds enough windows
    for the excess. Items are split only if more windows would push the unused fraction of capacity
    above ``max_unused``. The overflow is then split off and merged back as a separate partition.
    """
    n_windows = -(-sum(sizes) // capacity)
    max_windows = max(n_windows, int(sum(sizes) / capacity / (1 - max_unused)))
    while True:
        balanced = balance_windows(sizes, n_windows)
        excess = sum(max(0, load - capacity) for load, _ in balanced)
        if not excess or n_windows == max_windows:
            break
        n_windows = min(max_windows, n_windows - (-excess // capacity))

    windows = [
        (
            load,
            [(item, 0, sizes[item]) for item in sorted(items, key=sizes.__getitem__)],
        )
        for load, items in balanced
    ]
    while overflow := [
        _split_overflow(parts, load - capacity)
        for load, parts in windows
        if load > capacity
    ]:
        windows, _ = _merge_partitions(
            overflow, sorted((min(load, capacity), p) for load, p in windows), n_windows
        )
    return [parts for _, parts in windows]


def balance_windows(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Balance ``sizes`` over ``n_windows``, breaking ties by index; return the non-empty windows."""
    heap = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, first_max, first = heappop(heap)
        _, _, second_max, second = heappop(heap)
        windows, max_load = _merge_partitions(
            *sorted((first, second), key=len), n_windows
        )
        max_load = max(max_load, first_max, second_max)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heappush(heap, (min_load - max_load, tiebreaker, max_load, windows))
    return sorted(heap[0][3], reverse=True) if heap else []


def _split_overflow(parts: list[Part], excess: int) -> Window:
    """Remove ``excess`` from the end of ``parts`` in place and return it as a new window."""
    overflow, remaining = [], excess
    while remaining:
        item, start, stop = parts.pop()
        split_point = max(start, stop - remaining)
        if split_point > start:
            parts.append((item, start, split_point))
        overflow.append((item, split_point, stop))
        remaining -= stop - split_point
    return excess, overflow


def _merge_partitions(
    smaller: list[Window], larger: list[Window], n_windows: int
) -> tuple[list[Window], int]:
    """Merge ``smaller`` into the least loaded windows of ``larger``.

    Returns the merged partition and the highest load among the updated windows. Only those windows
    are touched, so the cost of a merge scales with the smaller partition.
    """
    smaller.sort(reverse=True)
    for i in range(n_windows - len(larger), len(smaller)):
        load, items = heappop(larger)
        items += smaller[i][1]
        smaller[i] = load + smaller[i][0], items
    for window in smaller:
        heappush(larger, window)
    return larger, max(load for load, _ in smaller)

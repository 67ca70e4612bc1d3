"""Karmarkar-Karp multiway differencing for partitioning items into load-balanced windows."""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

Window = tuple[int, list[int]]


class Segment(NamedTuple):
    """A contiguous slice of an item assigned to one window."""

    item: int
    start: int
    length: int


def balance(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into at most ``num_windows`` windows, returned as (load, item indices).

    Each item starts as its own partition. The two partitions with the largest difference between
    maximum and minimum load are merged repeatedly until one remains, pairing heavy windows with
    light ones so the imbalances cancel. Each partition is a min-heap of its non-empty windows,
    and the smaller heap is merged into the larger to avoid O(``num_windows``) work per merge.
    """
    queue = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(queue)
        _, _, other_max_load, other_windows = heapq.heappop(queue)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        # The heaviest incoming windows fill empty slots; the rest merge with the lightest windows.
        other_windows.sort()
        for i in reversed(range(len(windows) + len(other_windows) - num_windows)):
            load, items = heapq.heappop(windows)
            items += other_windows[i][1]
            other_windows[i] = (load + other_windows[i][0], items)
            max_load = max(max_load, other_windows[i][0])
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, windows))
    return queue[0][3] if queue else []


def fit(
    sizes: Sequence[int], capacity: int, max_overhead: float = math.inf
) -> list[list[Segment]]:
    """Pack items into balanced windows that each hold at most ``capacity``.

    The window count starts at its lower bound and, on overflow, grows by the number of windows
    needed to hold the excess. Items are repacked without splitting as long as the count exceeds
    the lower bound by at most the fraction ``max_overhead``. Beyond that, the last item of each
    overflowing window is split and the remainders are packed into additional windows.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(
            f"An item of {max(sizes)} does not fit a window of {capacity}."
        )
    min_windows = num_windows = -(-sum(sizes) // capacity)
    while True:
        windows = balance(sizes, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        num_windows += -(-overflow // capacity)
        if not overflow or num_windows > min_windows * (1 + max_overhead):
            break

    packed, remainders = [], []
    for _, items in sorted(windows, key=lambda window: min(window[1])):
        remaining_capacity, segments = capacity, []
        for item in sorted(items, key=lambda item: (sizes[item], item)):
            length = min(sizes[item], remaining_capacity)
            remaining_capacity -= length
            if length:
                segments.append(Segment(item, 0, length))
            if length < sizes[item]:
                remainders.append(Segment(item, length, sizes[item] - length))
        packed.append(segments)
    for segments in (
        fit([segment.length for segment in remainders], capacity) if remainders else []
    ):
        packed.append([remainders[segment.item] for segment in segments])
    return packed

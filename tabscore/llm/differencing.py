"""Karmarkar-Karp multiway differencing for packing items into windows of near-equal load."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# A window is a bin, represented as (total load, item indices).
Window = tuple[int, list[int]]


def partition_by_differencing(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition the items into ``n_windows`` windows and return the non-empty ones.

    Each item starts as its own partial partition. The two partitions with the largest imbalance
    (max load minus min load) are merged, pairing the heaviest windows of one with the lightest of
    the other, until one remains. Each partition is stored as a heap of its non-empty windows, so a
    merge only iterates over the windows of the smaller partition.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        _, tie_breaker, max_load, windows = heappop(partitions)
        _, _, other_max_load, other_windows = heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        # The heaviest windows on each side pair with empty ones, so only the lightest are merged.
        lightest = [
            heappop(windows)
            for _ in range(len(windows) + len(other_windows) - n_windows)
        ]
        for load, items in reversed(lightest):
            other_load, other_items = heappop(other_windows)
            max_load = max(max_load, load + other_load)
            heappush(windows, (load + other_load, items + other_items))
        for window in other_windows:
            heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heappush(partitions, (min_load - max_load, tie_breaker, max_load, windows))
    return partitions[0][3] if partitions else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack the items into balanced windows of at most ``capacity``, sorted by ascending load.

    Starts from the lower bound on the window count. While any window overflows, adds enough
    windows to hold the total overflow and partitions again.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError("An item is larger than a window")
    n_windows, overflow, windows = 0, sum(sizes), []
    while overflow:
        n_windows += -(-overflow // capacity)
        windows = partition_by_differencing(sizes, n_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
    return sorted(windows)

"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

import heapq

import numpy as np


def balance_windows(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """Return a window index for each item, such that the windows' loads are nearly equal.

    Every item starts in its own partition. The two partitions with the largest spread are merged
    repeatedly, pairing the fullest window of one with the emptiest of the other. A partition lists
    its non-empty windows in ascending load order; a window's id is the index of one of its items.
    """
    # Pack each window into one integer (load in the high bits, id in the low) for fast sorting.
    id_bits = len(sizes).bit_length()
    id_mask = (1 << id_bits) - 1
    parent = np.arange(len(sizes))
    heap = [(-size, i, [size << id_bits | i]) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, windows = heapq.heappop(heap)
        other_windows = heap[0][2]
        n_merged = max(len(windows) + len(other_windows) - n_windows, 0)
        for index, other in enumerate(reversed(other_windows[:n_merged])):
            parent[other & id_mask] = windows[index] & id_mask
            windows[index] += other & ~id_mask
        windows += other_windows[n_merged:]
        windows.sort()
        min_load = windows[0] >> id_bits if len(windows) == n_windows else 0
        heapq.heapreplace(
            heap, (min_load - (windows[-1] >> id_bits), partition_id, windows)
        )
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return np.unique(parent, return_inverse=True)[1]


def fit_windows(
    sizes: np.ndarray, capacity: int, max_windows: int
) -> np.ndarray | None:
    """Return each item's window index, or None if differencing needs more than ``max_windows``.

    The window count starts at its lower bound. Whenever a window exceeds ``capacity``, the count
    grows by enough windows to hold the total overflow. Full-size items each get their own window.
    """
    is_full = sizes == capacity
    remaining_sizes = sizes[~is_full]
    n_full = int(is_full.sum())
    n_windows = 0
    overflow = int(remaining_sizes.sum())
    window_ids = np.cumsum(is_full) - 1
    while overflow:
        n_windows += -(-overflow // capacity)
        if n_full + min(n_windows, len(remaining_sizes)) > max_windows:
            return None
        assignments = balance_windows(remaining_sizes, n_windows)
        window_ids[~is_full] = n_full + assignments
        overflow = int(
            np.maximum(np.bincount(assignments, remaining_sizes) - capacity, 0).sum()
        )
    return window_ids

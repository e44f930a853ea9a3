"""Sorted runs of 64-bit hashes, cut into hash ranges for a shuffle.

Instead of one row per hash, a task sends one row per hash range holding a
sorted array. Equal hashes are thereby merged before the shuffle, and a range
holds about the same number of distinct hashes whatever their frequencies.
"""

from __future__ import annotations

import numpy as np


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The hash range, 0 to ranges - 1, that each hash falls in; ranges are in hash order."""
    return ((hashes >> np.uint64(48)) * np.uint64(ranges) >> np.uint64(16)).astype(np.int64)


def range_start(bucket: int, ranges: int) -> np.uint64:
    """The smallest hash in a hash range."""
    return np.uint64(-(-(bucket << 16) // ranges) << 48)


def cut(sorted_hashes: np.ndarray, ranges: int) -> list[tuple[int, int, int]]:
    """(range, from, to) for each hash range that a sorted array touches."""
    edges = np.searchsorted(range_of(sorted_hashes, ranges), np.arange(ranges + 1))
    return [(k, int(edges[k]), int(edges[k + 1])) for k in np.flatnonzero(np.diff(edges))]


def packed(sorted_hashes: np.ndarray) -> bytes:
    """Hashes with all first bytes in front, then all second ones, and so on: the highest hardly change and compress well."""
    return np.ascontiguousarray(sorted_hashes.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """What `packed` was given."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def members(sorted_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values a sorted array contains."""
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)
    return sorted_set[at] == values

"""NumPy helpers for ragged arrays stored as contiguous segments of a flat array."""

from __future__ import annotations

import numpy as np


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` with a ufunc such as ``np.add``. Empty segments give 0."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs over which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_ranges(ranges: list) -> list[tuple[int, int]]:
    """Sort ``(start, end)`` ranges and merge those that are overlapping or adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(map(tuple, ranges)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged

"""Bin packing within one partition: a best-fit-decreasing heuristic and a lower bound on the bin count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_STAIRCASES = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin it fits in. Items of equal length keep their input order.

    Returns each item's bin ID (the index of the first item placed in that bin) and its offset within the bin.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    # Bit r of `free_space_mask` is set while some bin has exactly r units free.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, bin_id = capacity, item
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count using dual feasible functions (Fekete and Schepers, 2001).

    A dual feasible function resizes items so that any set that fit in a bin still fits, so the resized total bounds
    the bin count. One family drops items below a threshold and rounds items up to a full bin if they leave less than
    the threshold free. The other rounds down with a step function. Compositions of the two are also dual feasible,
    and all are evaluated.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.concatenate([[0], capacity - sizes[2 * sizes > capacity] + 1])
    thresholds = thresholds[2 * thresholds <= capacity + 1][:, None]
    resized = np.where(
        sizes > capacity - thresholds, capacity, np.where(sizes < thresholds, 0, sizes)
    )
    bounds = [-(-(resized @ counts).max() // capacity)]
    for num_steps in range(1, _STAIRCASES + 1):
        step, remainder = np.divmod(resized * (num_steps + 1), capacity)
        rounded = np.where(remainder == 0, resized * num_steps, step * capacity)
        bounds.append(-(-(rounded @ counts).max() // (capacity * num_steps)))
    return int(max(bounds))

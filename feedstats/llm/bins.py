"""Bin packing for a bounded group of items: best-fit decreasing, and a lower bound to check the packing quality."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# The bound is valid for any choice of parameters. Trying more of them can only tighten it.
_MAX_THRESHOLDS = 256
_NUM_STEP_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index. Items are assigned longest first to the fullest bin they fit in."""
    bin_ids = np.empty(len(lengths), np.int64)
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        bin_ids[item] = bin_id
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual-feasible function maps lengths so that any set of items that fits in a bin still fits. The mapped total
    divided by the mapped capacity is therefore a lower bound, often tighter than the one from the raw total.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        -(-int(mapped_sizes @ counts) // mapped_capacity)
        for mapped_sizes, mapped_capacity in _apply_dual_feasible_functions(
            sizes, capacity
        )
    )


def _apply_dual_feasible_functions(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the mapped sizes and mapped capacity for each dual-feasible function."""
    yield sizes, capacity
    # Fekete and Schepers (2001): round sizes down with a step function, then rescale.
    for n_steps in range(1, _NUM_STEP_FUNCTIONS + 1):
        step, remainder = np.divmod(sizes * (n_steps + 1), capacity)
        yield np.where(
            remainder == 0, sizes * n_steps, step * capacity
        ), capacity * n_steps
    small_sizes = sizes[2 * sizes <= capacity]
    for threshold in small_sizes[:: len(small_sizes) // _MAX_THRESHOLDS + 1].tolist():
        # Martello and Toth (1990): map sizes below the threshold to 0, and above capacity - threshold to a full bin.
        yield np.select(
            [sizes < threshold, sizes > capacity - threshold], [0, capacity], sizes
        ), capacity
        # Carlier, Clautiaux and Moukrim (2007): count how many threshold-sized items each item displaces.
        items_per_bin = capacity // threshold
        displaced = np.where(
            2 * sizes > capacity,
            items_per_bin - (capacity - sizes) // threshold,
            sizes // threshold,
        )
        yield np.where(
            2 * sizes == capacity, items_per_bin, 2 * displaced
        ), 2 * items_per_bin

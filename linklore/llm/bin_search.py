"""Bin packing for one bounded group of items: best-fit decreasing, then swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from heapq import heappop, heappush
from itertools import combinations

import numpy as np

ItemSubset = tuple[int, ...]


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin ID and offset in that bin. Lengths must be in ``[1, capacity]``."""
    bins = improve_packing(best_fit_decreasing(lengths.tolist(), capacity), capacity)
    slots = np.array(
        [(length, bin_id) for bin_id, items in enumerate(bins) for length in items],
        np.int64,
    )
    sizes, bin_ids = slots.reshape(-1, 2).T
    global_offsets = np.cumsum(sizes) - sizes
    offsets = global_offsets - global_offsets[np.searchsorted(bin_ids, bin_ids)]
    # Bins track only lengths, since equal-length items are interchangeable. Map items back to slots here.
    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(sizes, kind="stable")
    return bin_ids[slot_indices], offsets[slot_indices]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place each item, longest first, in the bin where it leaves the least free space."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[index]
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        best_bin.append(length)
        if free_space := free_space - length:
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append(best_bin)
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins while doing so increases the sum of squared fill levels.

    An exchange moves one item, swaps one for one or swaps two for one. The objective favours uneven fill
    levels, which consolidates free space until entire bins are empty.
    """
    search = _LocalSearch(bins, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


def _enumerate_subsets(items: list[int]) -> list[ItemSubset]:
    """Return all distinct subsets of one or two items."""
    counts = Counter(items)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    return [*zip(counts), *combinations(counts, 2), *equal_pairs]


class _LocalSearch:
    """Local search that indexes underfull bins' item subsets (offers) by total length, emptiest bin first."""

    def __init__(self, bins: list[list[int]], capacity: int) -> None:
        self.bins = [list(items) for items in bins]
        self._capacity = capacity
        self._fills = [sum(items) for items in bins]
        # Incrementing a bin's version invalidates its offers. Stale heap entries are deleted lazily.
        self._versions = [0] * len(bins)

    def sweep(self) -> bool:
        """Apply improving exchanges to each underfull bin, fullest first. Return whether any bin changed."""
        underfull = [
            bin_id
            for bin_id, fill in enumerate(self._fills)
            if 0 < fill < self._capacity
        ]
        self._offers: dict[int, list[tuple[int, int, int, ItemSubset]]] = defaultdict(
            list
        )
        self._least_fill = np.full(self._capacity + 1, self._capacity)
        for bin_id in underfull:
            self._offer(bin_id)
        changed = False
        for bin_id in sorted(underfull, key=self._fills.__getitem__, reverse=True):
            self._versions[bin_id] += 1
            while 0 < self._fills[bin_id] < self._capacity and self._take_best(bin_id):
                changed = True
            self._offer(bin_id)
        return changed

    def _offer(self, bin_id: int) -> None:
        fill = self._fills[bin_id]
        if fill == self._capacity:
            return
        for subset in _enumerate_subsets(self.bins[bin_id]):
            total = sum(subset)
            heappush(
                self._offers[total], (fill, bin_id, self._versions[bin_id], subset)
            )
            self._least_fill[total] = self._offers[total][0][0]

    def _drop_void_offers(self, total: int) -> None:
        offers = self._offers[total]
        while offers and offers[0][2] != self._versions[offers[0][1]]:
            heappop(offers)
        self._least_fill[total] = offers[0][0] if offers else self._capacity

    def _take_best(self, target: int) -> bool:
        """Apply the improving exchange that fills ``target`` the most. Return whether one was found."""
        fill = self._fills[target]
        outgoing_by_total = {
            sum(subset): subset
            for subset in [(), *_enumerate_subsets(self.bins[target])]
        }
        gains = np.arange(self._capacity - fill, 0, -1)[:, None]
        totals = gains + list(outgoing_by_total)
        # The sum of squares increases if and only if the target ends up fuller than the source was.
        rows, columns = np.nonzero(self._least_fill[totals] < fill + gains)
        for gain, total in zip(
            gains[rows, 0].tolist(), totals[rows, columns].tolist(), strict=True
        ):
            self._drop_void_offers(total)
            if self._least_fill[total] < fill + gain:
                _, source, _, incoming = self._offers[total][0]
                self._move(incoming, source, target)
                self._move(outgoing_by_total[total - gain], target, source)
                self._versions[source] += 1
                self._offer(source)
                return True
        return False

    def _move(self, subset: ItemSubset, source: int, target: int) -> None:
        for length in subset:
            self.bins[source].remove(length)
            self.bins[target].append(length)
            self._fills[source] -= length
            self._fills[target] += length

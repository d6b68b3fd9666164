"""Bin packing for one shard of items: best-fit decreasing, followed by a swap-based local search."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(lengths: list[int], capacity: int) -> Bins:
    """Assign each length, longest first, to the fullest bin that has room for it."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def _get_swap_candidates(bin_items: list[int]) -> dict[int, tuple[int, ...]]:
    """Return the combinations of up to two items that a bin can swap, keyed by total length."""
    counts = Counter(bin_items)
    equal_pairs = ((length, length) for length, count in counts.items() if count > 1)
    candidates = (*combinations(counts, 2), *equal_pairs, *combinations(counts, 1), ())
    return {sum(items): items for items in candidates}


class _SwapCandidateIndex:
    """Swap candidates of all partially filled bins, stored in arrays for vectorized search."""

    def __init__(self, bins: Bins, capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        # One column per candidate: bin id, total length, and the bin's free space (0 if stale).
        self._table = np.zeros((3, 0), np.int64)
        self._used = 0
        self._places: dict[int, slice] = {}
        for bin_id in range(len(bins)):
            self._publish(bin_id)

    def _publish(self, bin_id: int) -> None:
        self._table[2, self._places.pop(bin_id, slice(0))] = 0
        free_space = self._capacity - sum(self._bins[bin_id])
        if not 0 < free_space < self._capacity:
            return
        lengths = list(_get_swap_candidates(self._bins[bin_id]))
        span = self._places[bin_id] = slice(self._used, self._used + len(lengths))
        if span.stop > self._table.shape[1]:
            self._table = np.pad(self._table, ((0, 0), (0, span.stop)))
        self._table[0, span], self._table[1, span], self._table[2, span] = (
            bin_id,
            lengths,
            free_space,
        )
        self._used = span.stop

    def unload(self, source_bin: int) -> bool:
        """Apply the swap out of `source_bin` that most increases the sum of squared bin loads.

        Moving a net length d from a bin with load f to one with load g adds 2d(g + d - f).
        Returns False if no swap increases the sum.
        """
        if source_bin not in self._places:
            return False
        bin_ids, lengths, free_space = self._table[:, : self._used]
        source_candidates = _get_swap_candidates(self._bins[source_bin])
        source_lengths = np.zeros(self._capacity + 1, np.int64)
        source_lengths[list(source_candidates)] = list(source_candidates)
        outgoing_lengths = np.maximum.accumulate(source_lengths)[lengths + free_space]
        net_moved = np.maximum(outgoing_lengths - lengths, 0)
        gain = net_moved * (
            self._capacity - sum(self._bins[source_bin]) - free_space + net_moved
        )
        gain[self._places[source_bin]] = 0

        best = gain.argmax()
        if gain[best] <= 0:
            return False
        target_bin = int(bin_ids[best])
        incoming_items = _get_swap_candidates(self._bins[target_bin])[lengths[best]]
        for src, dst, items in (
            (source_bin, target_bin, source_candidates[outgoing_lengths[best]]),
            (target_bin, source_bin, incoming_items),
        ):
            for item in items:
                self._bins[src].remove(item)
                self._bins[dst].append(item)
        self._publish(source_bin)
        self._publish(target_bin)
        return True


def consolidate_bins(bins: Bins, capacity: int) -> Bins:
    """Reduce the bin count by moving or swapping up to two items each way between non-full bins.

    Each step increases the sum of squared loads, concentrating free space in the emptiest bins. The
    search stops when the bin count reaches its lower bound or no improving step remains.
    """
    bins = [list(bin_items) for bin_items in bins]
    min_bins = math.ceil(sum(map(sum, bins)) / capacity)
    improved = True
    while improved:
        bins.sort(key=sum)
        swap_index = _SwapCandidateIndex(bins, capacity)
        num_used_bins = len(bins)
        improved = False
        for source_bin in range(len(bins)):
            if num_used_bins == min_bins:
                break
            while swap_index.unload(source_bin):
                improved = True
            num_used_bins -= not bins[source_bin]
        bins = [bin_items for bin_items in bins if bin_items]
    return bins


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset in that bin. Equal lengths are placed in input order."""
    indices_by_length = defaultdict(list)
    for item_index, length in reversed(list(enumerate(lengths))):
        indices_by_length[length].append(item_index)
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_id, bin_items in enumerate(
        consolidate_bins(best_fit_decreasing(lengths, capacity), capacity)
    ):
        offset = 0
        for length in bin_items:
            item_index = indices_by_length[length].pop()
            bin_ids[item_index], offsets[item_index] = bin_id, offset
            offset += length
    return bin_ids, offsets

"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across suffix groups.

Multikey quicksort orders suffixes by their leading bytes, which resolves most of them. Suffixes
still tied at that shallow depth share long prefixes that quicksort would scan repeatedly. Each such
group is sorted with a blind trie, whose nodes store only the offset and symbol at which suffixes
diverge. A symbol is eight bytes, and each pass processes all unsorted groups together.
"""

from __future__ import annotations

import numpy as np

from pairmill.llm.arrays import (
    WORD_BYTES,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    runs,
    read_uint64_windows,
)

SHALLOW_BYTES = 24


class _SuffixSorter:
    """Builds a suffix array in place. A group is a slice of the array, given by start and size."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._symbols = read_uint64_windows(data, ">")
        self._starts = starts
        self._last = starts + lengths - WORD_BYTES
        self.order = np.arange(len(starts))
        self.differs = np.zeros(len(starts), dtype=bool)

    def _symbol(self, suffixes: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Read each suffix's symbol at `depth`.

        The last symbol overlaps the previous one to avoid reading past the end of the suffix.
        """
        positions = np.minimum(self._starts[suffixes] + depth, self._last[suffixes])
        return self._symbols[positions].astype(np.uint64)

    def _goes_on(self, suffixes: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return self._starts[suffixes] + depth < self._last[suffixes] + WORD_BYTES

    def _still_open(self, groups: np.ndarray) -> np.ndarray:
        """Mark the boundaries of new (start, size, depth) groups and return the unsorted ones."""
        groups = groups[:, groups[1] > 0]
        start, size, depth = groups
        self.differs[start] = True
        return groups[:, (size > 1) & self._goes_on(self.order[start], depth)]

    def quicksort(self, groups: np.ndarray, shallow_depth: int) -> np.ndarray:
        """Partition groups around pivot symbols and return those still tied at `shallow_depth`."""
        deep_groups = [groups[:, :0]]
        while (groups := self._still_open(groups)).size:
            deep_groups.append(groups[:, groups[2] >= shallow_depth])
            start, size, depth = groups[:, groups[2] < shallow_depth]
            group_offsets = lengths_to_offsets(size)
            group_idx = get_parent_indices(size)
            suffixes = self.order[concat_ranges(start, size)]
            symbol = self._symbol(suffixes, depth[group_idx])
            pivot_idx = (mix64((start * 31 + size).view(np.uint64)) >> 1).view(
                np.int64
            ) % size
            pivot = symbol[group_offsets[:-1] + pivot_idx][group_idx]

            partitions = []
            for mask, step in (
                (symbol < pivot, 0),
                (symbol == pivot, 1),
                (symbol > pivot, 0),
            ):
                members = np.flatnonzero(mask)
                count = np.bincount(group_idx[members], minlength=len(size))
                self.order[concat_ranges(start, count)] = suffixes[members]
                partitions.append([start, count, depth + step * WORD_BYTES])
                start = start + count
            groups = np.hstack(partitions)
        return np.hstack(deep_groups)

    def blind_tries(self, groups: np.ndarray) -> None:
        """Sort each group with a blind trie, built one path at a time.

        A subtree's first suffix defines a path. Every other suffix is compared with it once to find
        the offset and symbol at which it diverges. Suffixes that diverge with the same offset and
        symbol form the next subtree. Traversing the branches left to right gives the sort order.
        """
        while (groups := self._still_open(groups)).size:
            start, size, depth = groups
            slots, group_idx = concat_ranges(start, size), get_parent_indices(size)
            suffixes, leaves, offset = (
                self.order[slots],
                self.order[start][group_idx],
                depth[group_idx],
            )
            symbol, side = np.zeros(len(slots), np.uint64), np.zeros(
                len(slots), np.int64
            )
            active = np.flatnonzero(suffixes != leaves)
            while len(active):
                active_suffixes = suffixes[active]
                active_offsets = offset[active]
                suffix_symbol = self._symbol(active_suffixes, active_offsets)
                leaf_symbol = self._symbol(leaves[active], active_offsets)
                mismatch = suffix_symbol != leaf_symbol
                symbol[active[mismatch]] = suffix_symbol[mismatch]
                side[active[mismatch]] = np.where(
                    suffix_symbol[mismatch] < leaf_symbol[mismatch], -1, 1
                )
                offset[active] = active_offsets = active_offsets + WORD_BYTES
                active = active[
                    ~mismatch & self._goes_on(active_suffixes, active_offsets)
                ]

            # Groups with no mismatches contain only identical suffixes and need no further sorting.
            branched = np.flatnonzero(
                np.bincount(group_idx[side != 0], minlength=len(size))[group_idx]
            )
            sort_keys = [
                key[branched] for key in (symbol, -side * offset, side, group_idx)
            ]
            trie_order = np.lexsort(sort_keys)
            self.order[slots[branched]] = suffixes[branched[trie_order]]
            subtree_starts, size = runs(*(key[trie_order] for key in sort_keys))
            heads = branched[trie_order[subtree_starts]]
            size[side[heads] == 0] = 1
            groups = np.array([slots[branched[subtree_starts]], size, offset[heads]])


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    bucket_sizes: np.ndarray,
    shallow_depth: int = SHALLOW_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of `data` by their first `lengths` bytes, within consecutive buckets.

    Lengths must be at least eight and constant within a bucket. Returns the suffix array, as
    indices into `starts`, and a mask of the entries that differ from the previous entry.
    """
    sorter = _SuffixSorter(data, starts, lengths)
    buckets = np.array(
        [
            lengths_to_offsets(bucket_sizes)[:-1],
            bucket_sizes,
            np.zeros_like(bucket_sizes),
        ]
    )
    sorter.blind_tries(sorter.quicksort(buckets, shallow_depth))
    return sorter.order, sorter.differs


def mark_duplicates(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    bucket_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the strings that duplicate an earlier string in the same bucket."""
    order, differs = sort_suffixes(data, starts, lengths, bucket_sizes)
    is_duplicate = np.ones(len(order), dtype=bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(differs))] = False
    return is_duplicate

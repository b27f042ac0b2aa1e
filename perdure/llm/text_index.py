"""A suffix array index for finding other occurrences of a substring and the lengths of those matches.

All queries are vectorized: they take arrays and process every element at once.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Range order-statistic queries over non-negative integers. Each level's nodes are contiguous in one array."""

    def __init__(self, values: np.ndarray):
        self._levels: list[tuple[int, np.ndarray]] = []
        self._end = int(values.max(initial=0)) + 1
        for bit in reversed(range(self._end.bit_length())):
            is_zero = (values & (1 << bit)) == 0
            zeros_before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zeros_before[1:])
            self._levels.append((1 << bit, zeros_before))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, start: np.ndarray, end: np.ndarray, lower_bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value in `values[start:end]` that is at least `lower_bound`, or -1 if there is none."""
        num_below = self._count_below(start, end, np.minimum(lower_bound, self._end))
        result = np.full(len(start), -1)
        matched = np.flatnonzero(num_below < end - start)
        result[matched] = self._nth_smallest(
            start[matched], end[matched], num_below[matched]
        )
        return result

    def _count_below(
        self, start: np.ndarray, end: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        count = np.zeros(len(start), np.int32)
        for weight, zeros_before in self._levels:
            left_start = zeros_before.take(start)
            left_end = zeros_before.take(end)
            go_right = (bound & weight) > 0
            count += (left_end - left_start) * go_right
            start = np.where(
                go_right, zeros_before[-1] + start - left_start, left_start
            )
            end = np.where(go_right, zeros_before[-1] + end - left_end, left_end)
        return count

    def _nth_smallest(
        self, start: np.ndarray, end: np.ndarray, nth: np.ndarray
    ) -> np.ndarray:
        value = np.zeros(len(start), np.int32)
        for weight, zeros_before in self._levels:
            left_start = zeros_before.take(start)
            left_end = zeros_before.take(end)
            go_right = nth >= left_end - left_start
            nth = nth - (left_end - left_start) * go_right
            value += np.int32(weight) * go_right
            start = np.where(
                go_right, zeros_before[-1] + start - left_start, left_start
            )
            end = np.where(go_right, zeros_before[-1] + end - left_end, left_end)
        return value


class TextIndex:
    """A suffix array over a symbol sequence, built by prefix doubling and indexed with a wavelet tree.

    A block is a substring of `2 ** level` symbols. The suffixes that start with a block form a contiguous range of the
    suffix array, and the block's rank is the start of that range. All blocks at level `levels` or above are unique.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = size = len(symbols)
        self.suffixes = np.arange(size, dtype=np.int32)
        self._ranks: list[np.ndarray] = []
        self._aligned_counts: list[np.ndarray] = []
        # The extra entry is a sentinel for out-of-bounds positions at either end.
        rank = np.full(size + 1, -1, np.int32)
        tied = np.arange(size)
        keys = symbols
        while len(tied):
            width = 1 << len(self._ranks)
            order = np.argsort(keys)
            positions = self.suffixes[tied] = self.suffixes[tied][order]
            group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            sizes = np.diff(group_starts, append=len(tied))
            rank = rank.copy()
            counts = np.ones(size, np.int32)
            group_sizes = np.repeat(sizes, sizes)
            rank[positions], counts[positions] = (
                np.repeat(tied[group_starts], sizes),
                group_sizes,
            )
            self._ranks.append(rank)
            self._aligned_counts.append(counts[::width].copy())
            tied = tied[group_sizes > 1]
            positions = positions[group_sizes > 1]
            keys = rank[positions] * np.int64(size + 1) + rank[positions + width] + 1
        self._tree = WaveletTree(self.suffixes)

    @property
    def levels(self) -> int:
        return max(len(self._ranks) - 1, 0)

    def aligned_blocks(self, level: int, min_count: int) -> np.ndarray:
        """Return the start positions of the blocks aligned to `2 ** level` that occur at least `min_count` times."""
        return np.flatnonzero(self._aligned_counts[level] >= min_count) << level

    def next_occurrence(
        self, level: int, blocks: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the first position in `[start, end)` at which each aligned block occurs, or -1 if there is none."""
        ranks = self._ranks[level][blocks]
        positions = self._tree.successor(
            ranks, ranks + self._aligned_counts[level][blocks >> level], start
        )
        return np.where(positions < end, positions, -1)

    def match_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at two different positions."""
        match_length = np.zeros(len(left), np.int64)
        for level in reversed(range(self.levels)):
            rank = self._ranks[level]
            match_length += (
                rank[left + match_length] == rank[right + match_length]
            ) << level
        return match_length

    def match_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before two positions, where `left < right`."""
        match_length = np.zeros(len(left), np.int64)
        for level in reversed(range(self.levels)):
            rank = self._ranks[level]
            lookback = match_length + (1 << level)
            match_length += (
                rank[np.maximum(left - lookback, -1)]
                == rank[np.maximum(right - lookback, 0)]
            ) << level
        return match_length

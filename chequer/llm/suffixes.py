"""Sort suffixes by comparing hashes of their prefixes.

Two suffixes are compared by the length of their common extension. That is found by binary
search, since prefixes of any length can be compared in one step through polynomial hashes
of the whole text. Sorting is a merge sort whose merges run for all pairs of runs at once.
"""

from __future__ import annotations

import numpy as np

from chequer.llm.text import INVERSE, byte_codes, powers


class HashedText:
    def __init__(self, data: np.ndarray):
        self.data = data
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_codes(False)[data] * powers(len(data)), out=self.total[1:])
        self.scale = powers(len(data) + 1, INVERSE)

    def code(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of ``length`` bytes from ``start`` on."""
        return (self.total[start + length] - self.total[start]) * self.scale[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes a and b, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        for _ in range(int(most.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            same = self.code(a, middle) == self.code(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def sort(self, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of suffixes by group, then by their bytes; ``length`` is how far each may be read."""
        n, order, width = len(start), np.argsort(group, kind="stable"), 1

        def before(x: np.ndarray, y: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
            most = np.minimum(length[x], length[y])
            k = np.where(group[x] == group[y], self.common(start[x], start[y], most), 0)
            end = k == most
            bytes_ = [self.data[np.minimum(start[i] + k, len(self.data) - 1)] for i in (x, y)]
            less = np.where(end, (length[x] < length[y]) | (length[x] == length[y]) & or_equal, bytes_[0] < bytes_[1])
            return np.where(group[x] == group[y], less, group[x] < group[y])

        while width < n:
            at = np.arange(n)
            run = at // width
            left = run % 2 == 0
            other = np.minimum((run ^ 1) * width, n)  # where the run begins that each entry merges with
            low, high = other.copy(), np.minimum(other + width, n)
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                # Equal suffixes of the left run stay in front.
                smaller = before(order[middle], order[at[open_]], ~left[open_])
                low[open_] = np.where(smaller, middle + 1, low[open_])
                high[open_] = np.where(smaller, high[open_], middle)
            place = at - run * width + low - other + np.minimum(run, run ^ 1) * width
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, 2 * width
        return order

    def longest_common(self, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The longest extension that each suffix has in common with another of its group: one with a neighbour."""
        order = self.sort(start, length, group)
        a, b = order[:-1], order[1:]
        near = np.where(group[a] == group[b], self.common(start[a], start[b], np.minimum(length[a], length[b])), 0)
        out = np.zeros(len(start), np.int64)
        out[a] = near
        out[b] = np.maximum(out[b], near)
        return out

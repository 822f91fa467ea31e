"""How far two places of a sequence read alike, in constant time after sorting few suffixes.

Only the suffixes at places of a difference cover are sorted. For any two places, the cover
holds a shift below its modulus that takes both to sorted suffixes. A question compares the
symbols up to there; the rest is a range minimum over the common prefixes of neighbouring
sorted suffixes.
"""

from __future__ import annotations

import numpy as np

# Every difference modulo 13 is a difference of two of these numbers.
COVER, MODULUS = (0, 1, 3, 9), 13
# By the difference of two places modulo 13: the first place's remainder at which both are in the cover.
REMAINDER = np.array([next(c for c in COVER if (c + x) % MODULUS in COVER) for x in range(MODULUS)])


def ranked(keys: np.ndarray) -> np.ndarray:
    """Rank of each value among the different ones, from 1."""
    return np.unique(keys, return_inverse=True)[1].reshape(-1) + 1


class CommonExtensions:
    """Answers for one sequence of numbers from 0, or several put together.

    Each sequence needs a last number that occurs nowhere else; every answer stops there.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.symbols = np.concatenate((symbols.astype(np.int64) + 1, np.zeros(MODULUS, np.int64)))
        places = np.flatnonzero(np.resize(np.isin(np.arange(MODULUS), COVER), n))
        width = int(self.symbols.max()).bit_length()
        together = min(63 // width, MODULUS)  # symbols that fit into one sorting key
        now = np.zeros(len(places), np.int64)
        for first in range(0, MODULUS, together):
            key = np.zeros(len(places), np.int64)
            for k in range(first, min(first + together, MODULUS)):
                key = key << width | self.symbols[places + k]
            now = ranked(now * (len(places) + 1) + ranked(key))
        levels, step = [], MODULUS
        while True:  # ranks by prefixes of ``step`` symbols, each time twice as many
            rank = np.zeros(n, np.int32)
            rank[places] = now
            levels.append(rank)
            if now.max(initial=0) == len(places):
                break
            later = places + step
            now = ranked(now * (len(places) + 1) + np.where(later < n, rank[np.minimum(later, n - 1)], 0))
            step *= 2
        self.rank = levels[-1]  # from 1, all different
        order = places[np.argsort(now)]
        self.table = [self._neighbours(order[:-1], order[1:], levels)]
        while 2 ** len(self.table) < len(order):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[: len(last) - half], last[half:]))

    def _neighbours(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sorted suffix and the next."""
        common = np.zeros(len(a), np.int32)
        for k in range(len(levels) - 2, -1, -1):
            common += np.where(levels[k][a + common] == levels[k][b + common], MODULUS << k, 0).astype(np.int32)
        return common + self._directly(a + common, b + common, np.full(len(a), MODULUS)).astype(np.int32)

    def _directly(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal symbols from two places on, compared one by one up to ``most``."""
        common, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(int(most.max(initial=0))):
            left = left[most[left] > k]
            left = left[self.symbols[a[left] + k] == self.symbols[b[left] + k]]
            common[left] += 1
        return common

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from places ``a`` and ``b`` on, pair by pair; ``a`` and ``b`` differ everywhere."""
        shift = (REMAINDER[(b - a) % MODULUS] - a) % MODULUS
        common = self._directly(a, b, shift)
        on = np.flatnonzero(common == shift)
        x, y = self.rank[(a + shift)[on]] - 1, self.rank[(b + shift)[on]] - 1
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            common[on[of]] += np.minimum(self.table[k][low[of]], self.table[k][high[of] - (1 << k)])
        return common

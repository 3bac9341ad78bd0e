"""The suffix array of one shard of a corpus, built by prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

import numpy as np

from longshot.llm.arrays import is_run_start

SEPARATOR = 1
FIRST_SYMBOL = 2


class SuffixArray:
    """A generalized suffix array over multiple texts.

    The texts are passed as non-negative `values` delimited by `offsets`. They are stored in `symbols`,
    incremented by `FIRST_SYMBOL` and each terminated by `SEPARATOR`; text `i` begins at `starts[i]`.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.symbols = np.insert(
            values.astype(np.int32) + FIRST_SYMBOL, offsets[1:], SEPARATOR
        )
        self.starts = offsets + np.arange(len(offsets))
        self.order = np.arange(len(self.symbols))
        self._ranks_by_depth: dict[int, np.ndarray] = {}
        self._sort()

    def _sort(self) -> None:
        """Sort by the longest prefix that packs into an int64, then double the depth for tied suffixes only."""
        size = len(self.symbols)
        bits = int(self.symbols.max()).bit_length()
        depth = 63 // bits
        keys = np.zeros(size, np.int64)
        for step in range(min(depth, size)):
            keys <<= bits
            keys[: size - step] |= self.symbols[step:]
        ranks = np.zeros(size + 1, np.int32)
        slots, suffixes = np.arange(size), np.arange(size)
        while len(slots):
            sort_order = np.argsort(
                keys, kind="stable" if self._ranks_by_depth else None
            )
            suffixes = self.order[slots] = suffixes[sort_order]
            is_group_start = is_run_start(keys[sort_order])
            ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
            self._ranks_by_depth[depth] = ranks.copy()
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            slots = slots[is_tied]
            suffixes = suffixes[is_tied]
            keys = ranks[suffixes].astype(np.int64) << 32 | ranks.take(
                suffixes + depth, mode="clip"
            )
            depth *= 2

    def locate(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's text index and its offset within that text."""
        text_indices = np.repeat(
            np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts)
        )[suffixes]
        return text_indices, suffixes - self.starts[text_indices]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of distinct suffixes, including separators."""
        lcp = np.zeros(len(left), np.int64)
        single_steps = [(1, np.append(self.symbols, 0))] * (
            min(self._ranks_by_depth) - 1
        )
        for depth, ranks in [*reversed(self._ranks_by_depth.items()), *single_steps]:
            lcp += depth * (ranks[left + lcp] == ranks[right + lcp])
        return lcp

    def first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search ranges of `order` that share a `depth`-symbol prefix for the first next symbol >= `targets`."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
        return low

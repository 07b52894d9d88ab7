"""Find all occurrences of many short patterns at once using a suffix array.

Text is encoded as an array of symbols, each a code point plus one. Symbol 0 separates texts and
never occurs in a pattern, so a match cannot span two texts.
"""

from collections.abc import Sequence

import numpy as np

from airtoll.llm.arrays import concat_ranges

_BEYOND_UNICODE = 0x110001


def to_symbols(text: str) -> np.ndarray:
    """Encode a string as an array of symbols (code point + 1)."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4") + 1


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` symbols.

    Uses prefix doubling, packing as many ranks as will fit into each sort key.
    """
    rank = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        rank_bits = int(rank.max(initial=1)).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_len))
        key = rank.copy()
        for shift in range(prefix_len, prefix_len * ranks_per_key, prefix_len):
            key <<= rank_bits
            key[:-shift] |= rank[shift:]
        order = np.argsort(key)
        prefix_len *= ranks_per_key
        if prefix_len >= depth:
            return order
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)


class Patterns:
    """Non-empty strings to search for."""

    def __init__(self, patterns: Sequence[str]):
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self.depth = int(self.lengths.max(initial=1))
        symbol_mask = np.arange(self.depth) < self.lengths[:, None]
        # Pad each pattern with the min and max symbols to get its lower and upper search bounds.
        bounds = np.zeros((2, *symbol_mask.shape), np.uint32)
        bounds[1] = _BEYOND_UNICODE
        bounds[:, symbol_mask] = to_symbols("".join(patterns))
        lower_bounds, upper_bounds = bounds.view(f"U{self.depth}")[..., 0]
        self._sorted = np.argsort(lower_bounds)
        self._lowest, self._highest = (
            lower_bounds[self._sorted],
            upper_bounds[self._sorted],
        )

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's offset and pattern index, using two binary searches per pattern."""
        order = suffix_array(symbols, self.depth)
        padded = np.pad(symbols.astype(np.uint32), (0, self.depth))
        prefixes = np.ndarray(
            len(symbols), f"U{self.depth}", padded, strides=padded.strides
        )[order]
        range_starts = np.searchsorted(prefixes, self._lowest, "left")
        counts = np.searchsorted(prefixes, self._highest, "right") - range_starts
        return order[concat_ranges(range_starts, counts)], np.repeat(
            self._sorted, counts
        )

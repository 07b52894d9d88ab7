"""A minimal perfect hash using about three bits per key, built from multiple bitmap levels.

Each level hashes the remaining keys into a bitmap and places those that do not collide. A key's
index is the rank of its bit, i.e. the number of set bits before it. See Limasset et al., "Fast and
scalable minimal perfect hashing for massive key sets" (2017).
"""

import numpy as np

from airtoll.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % (64 * n_words)).astype(
        np.int64
    )


class PerfectHash:
    """Maps n distinct keys to unique indices from 0 to n - 1. A key is a row of two ``uint64``."""

    def __init__(self, bitmap: np.ndarray, level_offsets: np.ndarray):
        self.bitmap = bitmap
        self.level_offsets = level_offsets
        self._bits_before = lengths_to_offsets(np.bitwise_count(bitmap))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == 128:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_words = _BITS_PER_KEY * len(keys) // 64 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        bitmap = np.concatenate([np.empty(0, "<u8"), *levels])
        return cls(bitmap, lengths_to_offsets([len(level) for level in levels]))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(np.diff(self.level_offsets).tolist()):
            positions = _bit_positions(keys[pending], level, n_words)
            word_index = self.level_offsets[level] + (positions >> 6)
            prefix_bits = self.bitmap[word_index] << (63 - (positions & 63)).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            rank = self._bits_before[word_index] + np.bitwise_count(prefix_bits) - 1
            indices[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return indices

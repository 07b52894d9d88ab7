"""Exact top-k dot-product search using a block-max inverted index.

All posting lists are split into blocks at the same row boundaries, and each block stores its
maximum weight. These maxima give an upper bound on the score of any row in a block. A query scans
blocks in descending order of bound and stops once the bound falls below its k-th best score. See
Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

from typing import NamedTuple

import numpy as np

from airtoll.llm.arrays import (
    split_by_weight,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

BLOCK_ROWS = 64

_BOUNDS_PER_STEP = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


class SparseRows(NamedTuple):
    """Sparse rows in CSR format, with ascending term IDs and positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.terms[entries], self.weights[entries], lengths_to_offsets(lengths)
        )

    def distinct(self) -> tuple["SparseRows", np.ndarray]:
        """Return the deduplicated rows sorted by terms, and each input row's index among them."""
        records = np.rec.fromarrays([self.terms, self.weights], dtype=">u4,>f8")
        raw_bytes = records.tobytes()
        bounds = (self.offsets * records.itemsize).tolist()
        keys = np.array(
            [raw_bytes[start:end] for start, end in zip(bounds, bounds[1:])], object
        )
        _, unique_idx, inverse_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return self.take(unique_idx), inverse_idx


class BlockMaxIndex:
    """An inverted index over sparse rows. Pruning works best when similar rows are adjacent."""

    def __init__(self, rows: SparseRows, n_terms: int, block_rows: int = BLOCK_ROWS):
        self._block_rows = block_rows
        self._n_blocks = rows.n_rows // block_rows + 1
        block, slot = np.divmod(offsets_to_row_indices(rows.offsets), block_rows)
        list_ids = rows.terms * self._n_blocks + block
        order = np.argsort(list_ids, kind="stable")
        self._slots = slot[order]
        self._weights = rows.weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(list_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima, (rows.terms, block), rows.weights)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores per non-empty query, breaking ties by lowest row.

        If fewer than ``k`` rows share a term with the query, pad with row -1 and score 0.
        """
        rows = np.full((queries.n_rows, k), -1)
        scores = np.zeros((queries.n_rows, k))
        query_costs = np.diff(queries.offsets) * max(self._n_blocks, self._block_rows)
        for start, end in split_by_weight(query_costs, _BOUNDS_PER_STEP):
            self._fill(
                queries.take(np.arange(start, end)), rows[start:end], scores[start:end]
            )
        return rows, scores

    def _fill(
        self, queries: SparseRows, best_rows: np.ndarray, best_scores: np.ndarray
    ) -> None:
        contributions = self._maxima[queries.terms] * queries.weights[:, None]
        upper_bounds = np.add.reduceat(contributions, queries.offsets[:-1])
        active = np.arange(queries.n_rows)
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            bound = upper_bounds[active, blocks[active]]
            active = active[
                (bound > 0) & (bound + _ROUNDING_TOLERANCE >= best_scores[active, -1])
            ]
            if not len(active):
                return
            new_rows = blocks[active, None] * self._block_rows + np.arange(
                self._block_rows
            )
            new_scores = self._score_blocks(queries.take(active), blocks[active])
            rows = np.hstack([best_rows[active], new_rows])
            scores = np.hstack([best_scores[active], new_scores])
            top_k_idx = np.lexsort((rows, -scores))[:, : best_rows.shape[1]]
            best_rows[active] = np.take_along_axis(rows, top_k_idx, axis=1)
            best_scores[active] = np.take_along_axis(scores, top_k_idx, axis=1)

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot products of each query ``i`` with the rows in ``blocks[i]``."""
        query_idx = offsets_to_row_indices(queries.offsets)
        list_ids = queries.terms * self._n_blocks + blocks[query_idx]
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        postings = concat_ranges(self._offsets[list_ids], lengths)
        score_idx = (
            np.repeat(query_idx * self._block_rows, lengths) + self._slots[postings]
        )
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        scores = np.bincount(score_idx, products, len(blocks) * self._block_rows)
        return scores.reshape(len(blocks), self._block_rows)

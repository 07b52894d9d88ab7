"""Segment words into pieces by relaxing the edges of a lattice built with a suffix array.

Each occurrence of a piece is an edge between two positions in the concatenated words. Edges are
sorted by position and relaxed from left to right, vectorised over the n-th position of all words:

* a unigram model keeps the edge with the highest cumulative score at each position (Viterbi);
* a BPE model keeps the only edge whose piece can follow the piece chosen at the edge's start. A
  path is the BPE result if and only if every adjacent pair of pieces re-encodes to the same pair.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtoll.llm.arrays import (
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
)
from airtoll.llm.piece_model import PieceType, PieceModel
from airtoll.llm.suffix_array import Patterns, to_symbols

MAX_CACHED_PAIRS = 2_000_000

# An unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_NO_PIECE = -1


class _Edges(NamedTuple):
    """Sorted lattice edges, batched into wavefronts that each depend only on earlier ones."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    opens_segment: np.ndarray
    waves: np.ndarray

    def by_wave(self):
        for wave_start, wave_end in pairwise(self.waves.tolist()):
            yield [column[wave_start:wave_end] for column in self[:4]]


class Segmenter:
    """Encodes normalised words to the same piece ids as SentencePiece.

    Internally, an out-of-vocabulary character's id is the vocabulary size plus its symbol.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._size = len(model.pieces)
        self._normal = np.array(model.ids_of_kind(PieceType.NORMAL))
        self._patterns = Patterns([model.pieces[piece] for piece in self._normal])
        self._priority = {
            model.pieces[piece]: model.scores[piece] for piece in self._normal
        }
        self._scores = np.append(
            model.scores, min(self._priority.values()) - _UNKNOWN_PENALTY
        )
        self._byte_ids = np.array(
            sorted(model.ids_of_kind(PieceType.BYTE), key=model.pieces.__getitem__)
        )
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._forget_pairs()

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of each word."""
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        symbols = np.insert(
            to_symbols(unpack_binary_array(words)[0].tobytes().decode()), offsets[1:], 0
        )
        offsets += np.arange(len(offsets))
        edges, is_boundary = self._edges(symbols)
        last_piece, last_start = np.full((2, len(symbols) + 1), _NO_PIECE)
        relax = self._relax_merges if self._model.is_bpe else self._relax_scores
        relax(edges, last_piece, last_start)

        path_pieces = np.full(len(symbols), _NO_PIECE)
        position = np.flatnonzero(is_boundary & (last_piece != _NO_PIECE))
        while len(position):
            path_pieces[last_start[position]] = last_piece[position]
            position = last_start[position]
            position = position[~is_boundary[position]]
        starts = np.flatnonzero(path_pieces != _NO_PIECE)
        ids, id_offsets = self._spell_unknown(path_pieces[starts])
        return to_list_array(
            ids.astype(np.int32), id_offsets[np.searchsorted(starts, offsets)]
        )

    def _edges(self, symbols: np.ndarray) -> tuple[_Edges, np.ndarray]:
        """Return all edges and a mask of segment boundaries, the positions that no edge spans."""
        start, pattern = self._patterns.occurrences(symbols)
        length = self._patterns.lengths[pattern]
        is_unknown = symbols != 0
        is_unknown[start[length == 1]] = False
        unknown = np.flatnonzero(is_unknown)
        piece = np.concatenate([self._normal[pattern], self._size + symbols[unknown]])
        start, end = np.concatenate([start, unknown]), np.concatenate(
            [start + length, unknown + 1]
        )

        n_positions = len(symbols) + 1
        n_opened, n_closed = (
            np.bincount(positions, minlength=n_positions)
            for positions in (start + 1, end)
        )
        is_boundary = np.cumsum(n_opened - n_closed) == 0
        segment_start = np.maximum.accumulate(np.arange(n_positions) * is_boundary)
        depth = end - segment_start[start]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        start, wave_offsets = start[order], run_offsets(depth[order])
        return (
            _Edges(start, end[order], piece[order], is_boundary[start], wave_offsets),
            is_boundary,
        )

    def _relax_scores(
        self, edges: _Edges, last_piece: np.ndarray, last_start: np.ndarray
    ) -> None:
        best_score = np.zeros(len(last_piece))
        for start, end, piece, opens_segment in edges.by_wave():
            path_score = np.where(
                opens_segment, 0, best_score[start]
            ) + self._scores.take(piece, mode="clip")
            order = np.lexsort((start, -path_score, end))
            selected = order[run_offsets(end[order])[:-1]]
            best_score[end[selected]], last_piece[end[selected]] = (
                path_score[selected],
                piece[selected],
            )
            last_start[end[selected]] = start[selected]

    def _relax_merges(
        self, edges: _Edges, last_piece: np.ndarray, last_start: np.ndarray
    ) -> None:
        for start, end, piece, opens_segment in edges.by_wave():
            prev_piece = np.where(opens_segment, _NO_PIECE, last_piece[start])
            selected = np.flatnonzero(self._can_follow(prev_piece << 32 | piece))
            last_piece[end[selected]], last_start[end[selected]] = (
                piece[selected],
                start[selected],
            )

    def _forget_pairs(self) -> None:
        self._pairs, self._verdicts = np.array([np.iinfo(np.int64).max]), np.array(
            [False]
        )

    def _can_follow(self, pairs: np.ndarray) -> np.ndarray:
        """Apply ``_survives`` to bit-packed pairs, caching the result for each distinct pair."""
        if len(self._pairs) > MAX_CACHED_PAIRS:
            self._forget_pairs()
        distinct, codes = np.unique(pairs, return_inverse=True)
        slots = np.searchsorted(self._pairs, distinct)
        is_valid = self._verdicts[slots]
        misses = np.flatnonzero(self._pairs[slots] != distinct)
        if len(misses):
            is_valid[misses] = [
                self._survives(*divmod(p, 1 << 32)) for p in distinct[misses].tolist()
            ]
            self._pairs = np.insert(self._pairs, slots[misses], distinct[misses])
            self._verdicts = np.insert(self._verdicts, slots[misses], is_valid[misses])
        return is_valid[codes]

    def _text(self, piece: int) -> str:
        return (
            self._model.pieces[piece]
            if piece < self._size
            else chr(piece - self._size - 1)
        )

    def _survives(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same pieces."""
        expected = [self._text(piece) for piece in (left, right) if piece != _NO_PIECE]
        parts = list("".join(expected))
        while scores := [
            self._priority.get(a + b, -np.inf) for a, b in pairwise(parts)
        ]:
            if max(scores) == -np.inf:
                break
            index = scores.index(max(scores))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == expected

    def _spell_unknown(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map unknown characters to byte-fallback ids or the unknown id; return ids and offsets."""
        unknown = np.flatnonzero(pieces >= self._size)
        counts = np.ones(len(pieces), np.int64)
        fallback_ids = self._unknown_id
        if len(self._byte_ids):
            code_points = pieces[unknown] - self._size - 1
            text = code_points.astype("<u4").tobytes().decode("utf-32-le")
            fallback_ids = self._byte_ids[np.frombuffer(text.encode(), np.uint8)]
            counts[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, "right"
            )
        ids = np.repeat(pieces, counts)
        offsets = lengths_to_offsets(counts)
        ids[concat_ranges(offsets[unknown], counts[unknown])] = fallback_ids
        return ids, offsets

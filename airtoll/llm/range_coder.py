"""A range coder for token ids, driven by an adaptive mix of order-0, 1 and 2 predictions.

A block of ids is split into equal-length lanes. Each lane has its own coder state, but all share
one model, so each vectorised NumPy step codes one id per lane. The model is reset for every block
and uses only integer arithmetic, which makes decoding deterministic across machines.
"""

import struct

import numpy as np

from airtoll.llm.arrays import lengths_to_offsets

LANE_IDS = 512
MAX_ID = (1 << 22) - 1

_HEADER = struct.Struct("<II")
_WORD = np.uint64(1 << 32)
_SLOT_BITS = 18
_ORDER0_TOTAL_FREQUENCY = 1 << 19
_MAX_BOOST = 64
_REFRESH_STEPS = 64

# Prediction confidence is a saturating counter: +3 on a hit, -1 on a miss.
_LEVELS = 16
_NEXT_CONFIDENCE = np.int32(
    np.add.outer(range(_LEVELS), [-1, 3]).clip(0, _LEVELS - 1).ravel()
)


def _take_clipped(table: np.ndarray, index: np.ndarray) -> np.ndarray:
    # The indices are always in range, and clipping is cheaper than bounds checking.
    return table.take(index, axis=-1, mode="clip")


class _ContextModel:
    """Order 0 assigns each id a base frequency; orders 1 and 2 each boost the id they predict.

    Each context stores one predicted id and its confidence. The boosts are the mixing weights:
    they track the hit rate of each order for every pair of confidence levels.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self.counts = np.zeros(n_symbols, np.int64)
        self.outcomes = np.tile([8, 1, 1], 2 * _LEVELS**2)
        self.memory = np.zeros(n_symbols + (1 << _SLOT_BITS), np.int32)
        self.slots = np.zeros((2, n_lanes), np.int64)
        self.slots[1] = n_symbols
        self.recent = []
        self.n_steps = 0
        self._refresh()

    def _refresh(self) -> None:
        if self.recent:
            ids, outcomes = (np.concatenate(part) for part in zip(*self.recent))
            self.counts += np.bincount(ids, minlength=len(self.counts))
            self.outcomes += np.bincount(outcomes, minlength=len(self.outcomes))
            self.recent = []
        scaled_counts = (
            self.counts * _ORDER0_TOTAL_FREQUENCY // max(1, self.counts.sum())
        )
        self.frequencies = 1 + scaled_counts.astype(np.int32)
        self.starts = lengths_to_offsets(self.frequencies).astype(np.int32)
        self.mass = int(self.starts[-1])
        misses, *hits = self.outcomes.reshape(-1, 3).T
        weights = np.minimum(
            self.mass * np.array(hits) // misses, self.mass * _MAX_BOOST
        )
        self.weights = weights.astype(np.int32)
        self.id_at = None

    def predict(self) -> np.ndarray:
        """Look up each lane's contexts and return its total frequency."""
        entries = _take_clipped(self.memory, self.slots)
        self.expected, self.confidence = entries >> 4, entries & (_LEVELS - 1)
        orders_agree = self.expected[0] == self.expected[1]
        self.state = (
            self.confidence[0] * _LEVELS + self.confidence[1]
        ) * 2 + orders_agree
        self.boosts = _take_clipped(self.weights, self.state)
        return (self.mass + self.boosts[0] + self.boosts[1]).astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets.

        Subtracts the boosts, then looks the result up in the order-0 table.
        """
        if self.id_at is None:
            self.id_at = np.repeat(
                np.arange(len(self.counts), dtype=np.int32), self.frequencies
            )
        offsets = targets - _take_clipped(self.starts, self.expected)
        order2_is_lower = self.expected[1] < self.expected[0]
        offsets[0] -= self.boosts[1] * order2_is_lower
        offsets[1] -= self.boosts[0] * ~order2_is_lower
        boosts_below = np.minimum(np.maximum(offsets, 0), self.boosts)
        return _take_clipped(self.id_at, targets - boosts_below[0] - boosts_below[1])

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each id's interval, then update the model with the ids."""
        distance = ids - self.expected
        hit = (distance == 0).astype(np.int32)
        boosts_below = self.boosts * (distance > 0)
        hit_boosts = self.boosts * hit
        starts = _take_clipped(self.starts, ids) + boosts_below[0] + boosts_below[1]
        widths = _take_clipped(self.frequencies, ids) + hit_boosts[0] + hit_boosts[1]

        next_expected = self.expected + distance * (self.confidence == 0)
        updated = next_expected << 4 | _take_clipped(
            _NEXT_CONFIDENCE, self.confidence * 2 + hit
        )
        # When several lanes share a context, the last write wins.
        self.memory[self.slots.ravel()] = updated.ravel()
        self.recent.append((ids, self.state * 3 + (hit[0] | hit[1]) + hit[1]))
        bigram_hash = ((self.slots[0] * 40_503 + ids) * 0x9E3779B1 >> 14) & (
            (1 << _SLOT_BITS) - 1
        )
        self.slots[0], self.slots[1] = ids, len(self.counts) + bigram_hash
        self.n_steps += 1
        if self.n_steps % _REFRESH_STEPS == 0 or self.n_steps.bit_count() == 1:
            self._refresh()
        return starts.astype(np.uint64), widths.astype(np.uint64)


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_ids // LANE_IDS))
    return n_lanes, -(-n_ids // n_lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids between 0 and ``MAX_ID`` into a self-contained block."""
    n_symbols = int(ids.max(initial=0)) + 1
    if n_symbols > MAX_ID + 1 or ids.min(initial=0) < 0:
        raise ValueError(f"token ids must lie between 0 and {MAX_ID}")
    n_lanes, n_steps = _lane_shape(len(ids))
    lanes = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    model = _ContextModel(n_symbols, n_lanes)
    low, carry = np.zeros(n_lanes, np.uint64), np.zeros(n_lanes, bool)
    range_size = ~low
    words = np.zeros((n_steps + 2, n_lanes), np.uint64)
    n_words = np.zeros(n_lanes, np.int64)

    def renormalise(renorm_lanes: np.ndarray) -> None:
        words[n_words[renorm_lanes], renorm_lanes] = (low[renorm_lanes] >> 32) + carry[
            renorm_lanes
        ] * _WORD
        n_words[renorm_lanes] += 1
        carry[renorm_lanes] = False
        low[renorm_lanes] <<= 32
        range_size[renorm_lanes] <<= 32

    for step_ids in lanes.T.astype(np.int32, order="C"):
        scale = range_size // model.predict()
        starts, widths = model.observe(step_ids)
        increment = scale * starts
        low += increment
        carry |= low < increment
        range_size[:] = scale * widths
        renormalise(np.flatnonzero(range_size < _WORD))
    for _ in range(2):
        renormalise(np.arange(n_lanes))

    max_words = n_words.max()
    for position in range(max_words - 1, 0, -1):
        words[position - 1] += words[position] >> 32
    stream = words[:max_words].T[np.arange(max_words) < n_words[:, None]].astype("<u4")
    return (
        _HEADER.pack(len(ids), n_symbols)
        + n_words.astype("<u2").tobytes()
        + stream.tobytes()
    )


def decode_block(payload: bytes) -> np.ndarray:
    """Decode the output of ``encode_block`` into little-endian unsigned 32-bit ids."""
    n_ids, n_symbols = _HEADER.unpack_from(payload)
    n_lanes, n_steps = _lane_shape(n_ids)
    cursor = (
        lengths_to_offsets(np.frombuffer(payload, "<u2", n_lanes, _HEADER.size))[:-1]
        + 2
    )
    stream = np.frombuffer(payload, "<u4", offset=_HEADER.size + 2 * n_lanes).astype(
        np.uint64
    )
    model = _ContextModel(n_symbols, n_lanes)
    code = stream[cursor - 2] << 32 | stream[cursor - 1]
    range_size = ~np.zeros(n_lanes, np.uint64)
    decoded = np.empty((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        scale = range_size // model.predict()
        decoded[step] = ids = model.find((code // scale).astype(np.int32))
        starts, widths = model.observe(ids)
        code -= scale * starts
        range_size = scale * widths
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        code[renorm_lanes] = code[renorm_lanes] << 32 | stream[cursor[renorm_lanes]]
        range_size[renorm_lanes] <<= 32
        cursor[renorm_lanes] += 1
    return decoded.T.ravel()[:n_ids]

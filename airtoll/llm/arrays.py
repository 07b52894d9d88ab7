"""Array helpers for work inside tasks.

Ragged data is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finaliser.
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of consecutive rows with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of ragged data, the number of its row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of ragged integers, modulo 2**64."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs within which none of the columns changes."""
    boundary = np.zeros(len(columns[0]) + 1, bool)
    boundary[[0, -1]] = True
    for column in columns:
        boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges of at most ``limit`` weight; a heavier row stands alone."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string, the same on every machine."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def to_list_array(
    values, offsets: np.ndarray, nulls: pa.Array | None = None
) -> pa.ListArray:
    """Ragged data as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=nulls)


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow column of number lists; a null list counts as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Ragged data as an Arrow column that holds the raw bytes of each row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, content]
    )


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype="u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a string or binary column; a null counts as empty."""
    column = column.cast(pa.binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, content = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(column) + 1, 4 * column.offset)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


class EncodedParts(NamedTuple):
    """The words or lines of some texts, each coded as its index in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def dictionary_encode_parts(lists: pa.ListArray) -> EncodedParts:
    """Code the non-empty strings of split texts."""
    strings = lists.flatten()
    filled = pc.not_equal(pc.binary_length(strings), 0)
    coded = strings.filter(filled).dictionary_encode()
    all_offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    offsets = lengths_to_offsets(filled.to_numpy(zero_copy_only=False))[all_offsets]
    return EncodedParts(coded.dictionary, coded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> EncodedParts:
    """The runs of characters other than space, tab, LF, VT, FF and CR; a null text has none."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(texts))

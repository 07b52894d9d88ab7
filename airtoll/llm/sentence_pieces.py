"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

In each batch, words missing from the worker's cache are concatenated and segmented together; see
``piece_lattice``. The ids match those of the SentencePiece library, which is called only to
normalise text when the model has a character map or removes extra whitespace.
"""

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from airtoll.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    split_by_weight,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from airtoll.llm.files import open_file
from airtoll.llm.piece_lattice import Segmenter
from airtoll.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from airtoll.llm.tasks import with_computed_columns
from airtoll.llm.tokenizing import CachedWordEncoder

INDEXED_BYTES = 256 << 10


class PieceCodec:
    """Encodes and decodes Arrow columns inside a Spark task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model)
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in model.pieces)
        self._memo = CachedWordEncoder(
            self._segment, b"" if has_multiword_pieces else b" "
        )
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._has_bytes = PieceType.BYTE in model.kinds

        surfaces = [
            self._surface(piece, kind) for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._is_silent = np.array([not surface for surface in surfaces])
        # The second half holds each piece's start-of-text surface form, without the dummy prefix.
        strip_prefix = model.dummy_prefix or model.squeezes_spaces
        surfaces += [
            (
                surface.removeprefix(b" ")
                if strip_prefix and kind == PieceType.NORMAL
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        if model.squeezes_spaces:
            self._is_silent |= np.array([piece == " " for piece in model.pieces])

    def _surface(self, piece: str, kind: PieceType) -> bytes:
        if kind == PieceType.BYTE:
            return bytes.fromhex(piece[3:5])
        special_surfaces = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self._model.unknown_surface,
        }
        return special_surfaces.get(kind, piece.encode())

    def _segment(self, words: pa.Array) -> pa.ListArray:
        ranges = split_by_weight(pc.binary_length(words).to_numpy(), INDEXED_BYTES)
        chunks = [self._segmenter.segment(words[start:end]) for start, end in ranges]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._model.maps_characters or self._model.squeezes_spaces:
            normalise = _load_processor(self._model.content).normalize
            texts = pa.array(
                [normalise(text or "") for text in texts.to_pylist()], pa.string()
            )
        elif self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids, preserving nulls."""
        ids, offsets = unpack_list_array(self._memo.encode(self._normalise(texts)))
        if not self._has_bytes:
            # Collapse consecutive unknown characters into a single unknown piece.
            unknown_rows = np.where(
                ids == self._unknown_id, offsets_to_row_indices(offsets), -1
            )
            keep_mask = (unknown_rows < 0) | (np.diff(unknown_rows, prepend=-1) != 0)
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return to_list_array(ids, offsets, texts.is_null())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text, preserving nulls."""
        vocab_size = len(self._model.pieces)
        ids, offsets = unpack_list_array(id_lists)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id).astype(
            np.int32
        )
        position, end = offsets[:-1], offsets[1:]
        while (in_bounds := position < end).any():
            position = position[in_bounds]
            end = end[in_bounds]
            is_empty = self._is_silent[ids[position]]
            ids[position] += vocab_size
            position = position[is_empty] + 1
            end = end[is_empty]
        content, byte_offsets = unpack_binary_array(self._surfaces.take(ids))
        raw = to_binary_array(content, byte_offsets[offsets])
        try:
            texts = raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            texts = pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
        return pc.if_else(id_lists.is_valid(), texts, None)


@lru_cache(maxsize=1)
def _load_processor(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(content))


class SentencePieces:
    """Applies a SentencePiece unigram or BPE model to DataFrames.

    Each method returns one row per input row, including duplicates: the ``keep`` columns unchanged,
    nulls included, followed by the output columns, which replace any of the same name. Texts are
    never truncated. Nulls and empty values are preserved, and empty input produces empty output.
    Ties are broken as in SentencePiece: by the leftmost merge, or by the longer last piece.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open_file(path) as file:
            content = file.read()
        PieceModel.parse(content)
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Encode ``text`` as ``piece_ids``, without BOS or EOS ids."""

        def encode_batch(texts):
            return [_load_codec(self._content.value).encode(texts)]

        return with_computed_columns(
            docs, "text", encode_batch, "piece_ids array<int>", keep
        )

    def decode(self, df: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Decode ``piece_ids`` to ``text``.

        Control ids produce no output, null or out-of-range ids decode as the unknown piece, and
        each invalid UTF-8 byte is replaced with U+FFFD.
        """

        def decode_batch(id_lists):
            return [_load_codec(self._content.value).decode(id_lists)]

        return with_computed_columns(df, "piece_ids", decode_batch, "text string", keep)

    def round_trip(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``piece_ids``, the ``decoded`` text, and whether the round trip is ``lossless``.

        It is lossy if normalisation changes the text or the text contains the space marker U+2581.
        """

        def round_trip_batch(texts):
            codec = _load_codec(self._content.value)
            ids = codec.encode(texts)
            decoded = codec.decode(ids)
            return [ids, decoded, pc.equal(decoded, texts)]

        schema = "piece_ids array<int>, decoded string, lossless boolean"
        return with_computed_columns(docs, "text", round_trip_batch, schema, keep)

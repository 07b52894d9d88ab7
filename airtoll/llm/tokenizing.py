"""Batch tokenization that encodes each distinct word once and caches the result."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airtoll.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    unpack_list_array,
)
from airtoll.llm.files import open_file

REMEMBERED_WORDS = 600_000

_STRINGS_PER_CALL = 64

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Used to detect whether a word's tokenization depends on adjacent words.
_PROBE_TEXT = (
    "One of the  two's,\n\n in the end: 12 345 ...\r\n\tcafé  of the\nworld.\n"
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def split_after_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split before each separator that ends a word; return the parts and per-text offsets.

    Whitespace ends a word after any visible character; punctuation does so only after an ASCII
    letter. The split is lossless: each separator becomes the start of the next part.
    """
    data, offsets = unpack_binary_array(texts)
    is_visible = data > 0x20
    is_letter = (data | 0x20) - ord("a") < 26
    for byte in _WIDE_SPACE_BYTES:
        is_visible[1:] &= data[:-1] != byte
    is_boundary = np.zeros(len(data) + 1, bool)
    for byte in separators:
        is_boundary[1:-1] |= (data[1:] == byte) & (
            is_letter if byte > 0x20 else is_visible
        )[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class CachedWordEncoder:
    """Encodes texts word by word, with a size-limited cache of token ids for frequent words.

    ``encode_words`` maps strings to lists of token ids. If ``separators`` is empty, each text is
    treated as a single word.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], separators: bytes
    ):
        self._encode_words = encode_words
        self._separators = separators
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if not self._separators:
            return self._encode_words(texts.fill_null(""))
        words, offsets = split_after_words(texts, self._separators)
        n_cached = len(self._words)
        # Put cached words first so they keep their dictionary codes and new words are appended.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        codes = encoded.indices[n_cached:]
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_words(encoded.dictionary[n_cached:])]
        )
        counts = np.bincount(codes.to_numpy(), minlength=len(ids_by_word))
        counts[:n_cached] += self._uses
        self._remember(encoded.dictionary, ids_by_word, counts)
        token_ids = ids_by_word.take(codes)
        return to_list_array(token_ids.values, token_ids.offsets.to_numpy()[offsets])

    def _remember(self, words: pa.Array, ids: pa.ListArray, counts: np.ndarray) -> None:
        while len(words) > REMEMBERED_WORDS or words.nbytes > 64 * REMEMBERED_WORDS:
            top_indices = np.argsort(-counts)[: len(words) * 3 // 4]
            words = words.take(top_indices)
            ids = ids.take(top_indices)
            counts = counts[top_indices]
        self._words, self._ids, self._uses = words, ids, counts


@lru_cache(maxsize=1)
def _build_cached_encoder(definition: bytes) -> CachedWordEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: pa.Array) -> pa.ListArray:
        texts = strings.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for start in range(0, len(texts), _STRINGS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                texts[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    probe = pa.array([_PROBE_TEXT])
    candidates = (
        CachedWordEncoder(encode, separators) for separators in (b" \n.,", b" ", b"")
    )
    return next(
        encoder for encoder in candidates if encoder.encode(probe) == encode(probe)
    )


@dataclass(frozen=True)
class DocumentEncoder:
    """Wraps a Hugging Face tokenizer and appends an end-of-document token to every document.

    Special token strings that appear in the input are encoded as ordinary text.
    """

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "DocumentEncoder":
        """Read a tokenizer's JSON file and broadcast it to the executors."""
        with open_file(path) as file:
            return cls(spark.sparkContext.broadcast(file.read()), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. A null or empty text encodes to just ``end_id``."""
        ids, offsets = unpack_list_array(
            _build_cached_encoder(self.definition.value).encode(texts)
        )
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype("<u4")
        return terminated_ids, offsets + np.arange(len(offsets))

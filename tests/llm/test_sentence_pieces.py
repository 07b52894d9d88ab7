"""Tests for SentencePiece encoding and decoding against the SentencePiece library."""

import hashlib
import random
import struct
from collections import Counter
from itertools import product
from pathlib import Path

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from airtoll.errors import InputError
from airtoll.llm import queries
from airtoll.llm.piece_model import PieceType, PieceModel
from airtoll.llm.sentence_pieces import PieceCodec, SentencePieces
from airtoll.llm.suffix_array import Patterns, to_symbols
from airtoll.llm.tokenizing import tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_edge_case_rows
from tests.support import read_rows

fast_settings = hypothesis.settings(deadline=None, database=None, max_examples=40)


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def make_small_model(
    model_type: int,
    seed: int,
    remove_extra_whitespaces: bool = False,
    last_piece_type=PieceType.NORMAL,
) -> bytes:
    """Serialize a synthetic model over the characters a, b and space.

    Scores are frequently tied and do not follow a merge order.
    """

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    rng = random.Random(seed)
    candidates = [
        "".join(letters) for n in (2, 3, 4) for letters in product("ab▁", repeat=n)
    ]
    pieces = ["a", "b", "▁", *(piece for piece in candidates if rng.random() < 0.6)]
    piece_types = [
        PieceType.UNKNOWN,
        PieceType.CONTROL,
        *[PieceType.NORMAL] * (len(pieces) - 1),
        last_piece_type,
    ]
    entries = (
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 21, -rng.randint(1, 6), 24, piece_type)
        for piece, piece_type in zip(
            ["<unk>", "<s>", *pieces], piece_types, strict=True
        )
    )
    specs = encode_field(2, bytes([24, model_type])) + encode_field(
        3, bytes([32, remove_extra_whitespaces])
    )
    return b"".join(encode_field(1, entry) for entry in entries) + specs


@fast_settings
@hypothesis.given(
    st.text("ab𝒳", max_size=90), st.sets(st.text("ab𝒳", min_size=1, max_size=40))
)
@hypothesis.example("a" * 90, {"a" * 40, "a" * 39 + "b"})
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns = sorted(patterns)
    actual = Patterns(patterns).occurrences(to_symbols(text))
    candidates = product(range(len(text)), range(len(patterns)))
    assert sorted(zip(*actual)) == [
        (offset, pattern_id)
        for offset, pattern_id in candidates
        if text.startswith(patterns[pattern_id], offset)
    ]


@pytest.mark.parametrize(
    "model_type, seed, squeezes", list(product([1, 2], [0, 1], [False, True]))
)
def test_unigram_and_bpe_models_with_tied_scores_match_library(
    model_type, seed, squeezes
):
    model_proto = make_small_model(model_type, seed, squeezes)
    codec = PieceCodec(PieceModel.parse(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aaabbb  ?", k=n % 40)) for n in range(400)]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    id_lists = [rng.choices(range(12), k=1 + n % 5) for n in range(400)]
    assert codec.decode(pa.array(id_lists)).to_pylist() == reference.decode(id_lists)


def test_codec_matches_library_on_arbitrary_text_and_ids(model_path, library):
    codec = PieceCodec(PieceModel.parse(Path(model_path).read_bytes()))
    id_strategy = st.integers(0, 300) | st.integers(0, library.vocab_size() - 1)

    @fast_settings
    @hypothesis.given(st.lists(st.text(), min_size=1), st.lists(id_strategy))
    @hypothesis.example(EDGE_CASE_TEXTS[1:], [])
    def assert_matches_library(texts, id_list):
        assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
        decoded = codec.decode(pa.array([id_list], pa.list_(pa.int32())))
        assert decoded.to_pylist() == [library.decode(id_list)]

    assert_matches_library()


@pytest.mark.parametrize(
    "content",
    [make_small_model(3, 0), make_small_model(2, 0, False, PieceType.USER_DEFINED)],
)
def test_rejects_unsupported_models(content):
    with pytest.raises(InputError, match="supported"):
        PieceModel.parse(content)


def test_encodes_and_decodes_edge_case_rows(spark, model_path, library):
    model = SentencePieces(spark, model_path)
    rows = make_edge_case_rows()
    docs = documents(spark, rows, ("piece_ids",))
    encoded = model.encode(docs, keep=docs.columns)
    assert encoded.columns == ["doc_id", "text", "a.b", "_0", "piece_ids"]
    actual = model.decode(encoded, keep=["doc_id", "piece_ids"]).collect()
    id_lists = [None if text is None else library.encode(text) for _, text in rows]
    expected = [
        (row[0], ids, row[1] and library.decode(ids))
        for row, ids in zip(rows, id_lists)
    ]
    assert Counter(repr(tuple(row)) for row in actual) == Counter(map(repr, expected))
    assert model.round_trip(documents(spark, [])).collect() == []


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model_path, library):
    df = spark.sql("SELECT 1 AS doc_id, array(NULL, -1, 99999) AS piece_ids")
    assert SentencePieces(spark, model_path).decode(df).first().text == library.decode(
        [0, 0, 0]
    )


def test_query_encodes_every_document_losslessly(spark, tiny_data, library):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_data, "documents")}
    actual = queries.sentence_piece_ids(spark, tiny_data).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert row.piece_ids == library.encode(texts[row.doc_id]) and row.lossless
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )

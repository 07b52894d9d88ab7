"""Tests that per-word encoding produces the same token IDs as full-text encoding."""

from pathlib import Path
from types import SimpleNamespace

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from airtoll.llm import tokenizing
from airtoll.llm.tokenizing import DocumentEncoder, CachedWordEncoder, tokenizer_file
from tests.llm.texts import EDGE_CASE_TEXTS, reference_token_ids, generate_prose

FRAGMENTS = [*" \n\t\r.,'sA1é-≮́  \x85\x1c\x7fΣİ日", " the", "'ll", "  "]


def encode(tokenizer_json: bytes, texts: list) -> list[list[int]]:
    encoder = DocumentEncoder(SimpleNamespace(value=tokenizer_json), end_id=7)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_library(name):
    tokenizer_json = Path(tokenizer_file(name)).read_bytes()

    @hypothesis.settings(deadline=None, database=None, max_examples=200)
    @hypothesis.given(
        st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
    )
    @hypothesis.example(EDGE_CASE_TEXTS)
    def assert_matches_library(texts):
        assert encode(tokenizer_json, texts) == [
            reference_token_ids(name, text, 7) for text in texts
        ]

    assert_matches_library()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer(models.BPE({"^": 0, "o": 1, " ": 2}, []))
    tokenizer.normalizer = normalizers.Prepend("^")
    assert encode(tokenizer.to_str().encode(), ["o o", None]) == [[0, 1, 2, 1, 7], [7]]


def test_word_cache_stays_bounded_and_correct(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cached_encoder = CachedWordEncoder(encode_words, b" ")
    for seed in [0, 1, 2, 0]:
        text = generate_prose(seed, 100) + " common" * 50
        assert cached_encoder.encode(pa.array([text])).to_pylist() == [
            list(text.encode())
        ]
    assert cache_misses.count(" common") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )

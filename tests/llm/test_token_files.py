"""Tests for lossless round trips of range-coded token files. File corruption is simulated."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from airtoll.llm import queries
from airtoll.llm.range_coder import MAX_ID, decode_block, encode_block
from airtoll.llm.token_files import read_token_files, write_token_files
from airtoll.llm.tokenizing import DocumentEncoder, tokenizer_file
from tests.llm.texts import (
    checksum,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    ids_to_bytes,
    generate_prose,
)
from tests.support import read_rows

VOCABULARY = "word_bpe_49k.json"
rng = np.random.default_rng(0)


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(spark, tokenizer_file(VOCABULARY), end_id=2)


def bits_per_id(ids: np.ndarray) -> float:
    payload = encode_block(ids)
    assert np.array_equal(decode_block(payload), ids)
    return 8 * len(payload) / max(len(ids), 1)


@pytest.mark.parametrize("n_ids", [0, 1, 2, 511, 512, 513, 40_000])
@pytest.mark.parametrize("n_symbols", [1, 3, 70_000])
def test_blocks_of_any_size_round_trip(n_ids, n_symbols):
    bits_per_id(rng.integers(0, n_symbols, n_ids))


def test_rejects_out_of_range_token_ids():
    bits_per_id(np.array([0, MAX_ID]))
    for invalid_id in (-1, MAX_ID + 1):
        with pytest.raises(ValueError, match="token ids"):
            encode_block(np.array([invalid_id]))


def test_each_context_order_improves_compression():
    assert bits_per_id(rng.integers(0, 16, 100_000) * 3000) < 4.7
    assert bits_per_id(np.tile(rng.permutation(997), 100)) < 1
    # The next ID is unpredictable from an order-1 context but almost fully determined at order 2.
    strides = np.outer(np.arange(1, 61), np.arange(61)) % 61
    assert bits_per_id(np.tile(strides.ravel(), 30)) < 2.5


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, encoder, tmp_path, as_if_large
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "tokens")
    docs = documents(spark, rows[::-1], ("tie", "start"))
    manifest = write_token_files(docs, encoder, output_dir, block_ids=400).collect()
    assert len(manifest) > len({block.file for block in manifest}) > 1
    (tmp_path / "tokens/part-00000000-lost.tok").write_bytes(b"left by a lost task")

    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, ids_to_bytes(reference_token_ids(VOCABULARY, text, 2)))
        for doc_id, text in rows
    ]
    assert sorted(repr((row.doc_id, row.token_ids)) for row in actual) == sorted(
        map(repr, expected)
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, encoder, output_dir)


def test_read_fails_on_corrupt_block(spark, encoder, tmp_path):
    write_token_files(
        documents(spark, [(1, generate_prose(1, 50))]),
        encoder,
        f"file://{tmp_path}/tokens",
    )
    (file,) = tmp_path.glob("tokens/*.tok")
    content = file.read_bytes()
    file.write_bytes(content[:60] + bytes([content[60] ^ 1]) + content[61:])
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, f"{tmp_path}/tokens").collect()


def test_empty_input_writes_no_blocks(spark, encoder, tmp_path):
    assert (
        write_token_files(documents(spark, []), encoder, f"{tmp_path}/tokens").collect()
        == []
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []


def test_query_matches_reference_tokenizer(spark, tiny_data):
    expected, start = [], 0
    for row in sorted(read_rows(tiny_data, "documents"), key=lambda row: row["doc_id"]):
        ids = reference_token_ids(VOCABULARY, row["text"], 2)
        expected.append((row["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(queries.stored_token_ids(spark, tiny_data).collect()) == expected

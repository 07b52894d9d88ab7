"""Tests for sequence packing: each token is packed once, with low padding and balanced costs."""

import random
from collections import Counter, defaultdict

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from airtoll.llm import queries
from airtoll.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from tests.llm.texts import (
    checksum,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    ids_to_bytes,
)
from tests.support import assert_same_rows, read_rows

VOCABULARY = "byte_bpe_50k.json"


def check_contiguous_span_totals(spans) -> dict:
    """Assert that each key's spans are contiguous from 0 and return the total length per key."""
    totals = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


def assert_valid_packing(pieces, texts: dict) -> None:
    """Assert that the pieces hold exactly the texts' tokens in the fewest 2048-token sequences."""
    ids_by_doc = {
        doc_id: reference_token_ids(VOCABULARY, text, 1)
        for doc_id, text in texts.items()
    }
    doc_lengths = {doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()}
    assert (
        check_contiguous_span_totals((p.doc_id, p.start, p.length) for p in pieces)
        == doc_lengths
    )
    seq_lengths = check_contiguous_span_totals(
        (p.sequence_id, p.offset, p.length) for p in pieces
    ).values()
    assert (
        max(seq_lengths) <= 2048 and 2048 * len(seq_lengths) - sum(seq_lengths) < 2048
    )
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == doc_lengths[piece.doc_id]


def test_assigns_longest_first_to_lowest_cost_sequence_with_capacity():
    # Balancing by length would pack the 2 with the 7. Balancing by cost packs it with 4 + 4,
    # leaving capacity for only one of the 1s.
    pieces = pack_balanced([7, 4, 4, 2, 1, 1], 11, AttentionCost(linear=0, quadratic=1))
    assert pieces[:, 3:].tolist() == [[0, 0], [1, 0], [1, 4], [1, 8], [1, 10], [0, 7]]


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(st.lists(st.integers(1, 60), max_size=30), st.integers(1, 25))
def test_packs_each_token_once_in_fewest_sequences(lengths, capacity):
    doc_index, start, length, sequence_id, offset = pack_balanced(
        lengths, capacity, AttentionCost()
    ).T
    assert check_contiguous_span_totals(zip(doc_index, start, length)) == dict(
        enumerate(lengths)
    )
    seq_lengths = check_contiguous_span_totals(
        zip(sequence_id, offset, length)
    ).values()
    assert max(seq_lengths, default=0) <= capacity and len(seq_lengths) == -(
        -sum(lengths) // capacity
    )


def test_max_cost_is_lower_than_with_naive_concatenation():
    rng = random.Random(0)
    cost = AttentionCost(quadratic=1 / 512)
    lengths = [min(int(rng.lognormvariate(5, 0.8)) + 1, 1000) for _ in range(3000)]
    _, _, length, sequence_id, _ = pack_balanced(lengths, 2048, cost).T
    boundaries = np.union1d(np.cumsum(lengths), range(0, sum(lengths), 2048))
    baseline_costs = np.bincount(boundaries[:-1] // 2048, cost(np.diff(boundaries)))
    assert np.bincount(sequence_id, cost(length)).max() < 0.9 * baseline_costs.max()


def test_edge_case_rows_pack_identically_regardless_of_partitioning(spark):
    docs = documents(spark, make_edge_case_rows(3000), ("pool", "length"))
    encoder = queries.packing_encoder(spark)
    pieces = pack_documents(docs, encoder, capacity=100, pool_bytes=5000).toArrow()
    repartitioned = docs.repartition(3).sortWithinPartitions("text")
    assert_same_rows(
        pack_documents(repartitioned, encoder, capacity=100, pool_bytes=5000), pieces
    )

    reconstructed = []
    for piece in pieces.to_pylist():
        prefix = reconstructed.pop()[1] if piece["start"] else b""
        reconstructed.append((piece["doc_id"], prefix + piece["token_ids"]))
    expected = [
        (n, ids_to_bytes(reference_token_ids(VOCABULARY, text, 1)))
        for n, text in make_edge_case_rows(3000)
    ]
    assert sorted(reconstructed, key=repr) == sorted(expected, key=repr)
    spans = zip(
        *pieces.select(["sequence_id", "offset", "length"]).to_pydict().values()
    )
    assert max(check_contiguous_span_totals(spans).values()) == 100
    assert pack_documents(documents(spark, []), encoder).collect() == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (1, 2, 1, 1.0, ids_to_bytes([7])),
        (1, 0, 2, 2.0, ids_to_bytes([5, 6])),
        (2, 0, 2, 2.0, ids_to_bytes([8, 9])),
    ]
    schema = "sequence_id long, offset long, length long, cost double, token_ids binary"
    sequences = assemble_sequences(
        spark.createDataFrame(rows, schema), capacity=5, pad_id=300
    )
    assert sorted(sequences.collect()) == [
        (1, [2, 1], 3.0, ids_to_bytes([5, 6, 7, 300, 300])),
        (2, [2], 2.0, ids_to_bytes([8, 9])),
    ]


def test_query_packs_all_documents(spark, tiny_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_data, "documents")}
    assert_valid_packing(queries.packed_pieces(spark, tiny_data).collect(), texts)


@pytest.mark.parametrize("repeated", [(None, None), (7, "the same row again")])
def test_duplicate_rows_are_distributed_across_pools(spark, repeated):
    rows = [(n, f"text number {n}") for n in range(100, 200)] + [repeated] * 1500
    docs = documents(spark, rows)
    encoder = queries.packing_encoder(spark)
    # The capacity is large enough for each pool to fit in a single sequence.
    pieces = pack_documents(docs, encoder, capacity=10**6, pool_bytes=3000).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(n for n, _ in rows)
    assert max(Counter(piece.sequence_id for piece in pieces).values()) < 300

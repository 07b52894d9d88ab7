"""Tests for minimax sharding against the exact optimum over all split points."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airtoll.llm import queries, sharding
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import read_rows


def optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    """Compute the minimax shard size by dynamic programming over the last shard's start."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = [
            np.maximum(best[: i + 1], end - prefix_sums[: i + 1]).min()
            for i, end in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_minimax(assignments: list[tuple], n_shards: int) -> None:
    """Assert that (text, shard, slot) assignments are valid and minimize the largest shard."""
    group_sizes = Counter()
    shard_by_group = {}
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for text, shard, slot in assignments:
        content = (text or "").encode()
        group_key = hashlib.sha256(content).digest()
        assert (
            shard_by_group.setdefault(group_key, shard) == shard
            and 0 <= shard < n_shards
        )
        group_sizes[group_key] += len(content) + 1
        shard_sizes[shard] += len(content) + 1
        slots_by_shard[shard].append(slot)
    assert [
        shard_by_group[group_key] for group_key in sorted(shard_by_group)
    ] == sorted(shard_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [group_sizes[group_key] for group_key in sorted(group_sizes)], n_shards
    )


def assign(docs, n_shards: int, **options):
    columns = sharding.text_group_key(), sharding.text_size(), col("doc_id")
    return sharding.assign_shards(docs, n_shards, *columns, **options)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), max_size=25), st.integers(1, 7)
)
def test_capacity_is_minimal_and_split_points_respect_it(sizes, n_shards):
    prefix_sums = list(accumulate(sizes))
    boundaries = sharding.BoundaryIndex(
        [sharding.BoundaryRange(end, end, 1) for end in prefix_sums]
    )
    capacity = sharding.find_min_capacity(boundaries, n_shards)
    split_points = sharding.find_split_points(boundaries, n_shards, capacity)
    assert (
        capacity
        == optimal_max_shard_size(sizes, n_shards)
        == max(np.diff([0, *split_points]))
    )
    assert (
        set(split_points) <= {0, *prefix_sums}
        and split_points == sorted(split_points)
        and split_points[-1] == sum(sizes)
    )


def test_sharding_is_optimal_with_coarse_summary(spark, as_if_large):
    rows = [(n, generate_prose(n, n * 37 % 90)) for n in range(400)]
    assignments = assign(documents(spark, rows), 5, summary_cells=24)
    assert_minimax(assignments.select("text", "shard", "slot").collect(), 5)


def test_hot_key_leaves_no_shard_empty(spark, as_if_large):
    rows = [(n, generate_prose(n if n % 3 else "hot", 20)) for n in range(300)]
    assignments = (
        assign(documents(spark, rows), 8).select("text", "shard", "slot").collect()
    )
    assert_minimax(assignments, 8)
    assert {row.shard for row in assignments} == set(range(8))


@pytest.mark.parametrize("n_shards", [1, 30])
def test_assigns_all_edge_case_rows(spark, n_shards):
    assignments = assign(
        documents(spark, make_edge_case_rows(), ("shard", "size", "row", "group")),
        n_shards,
    ).collect()
    assert Counter(row[:2] for row in assignments) == Counter(make_edge_case_rows())
    assert {row[2:-2] for row in assignments} == {("extra",) * 5}
    assert_minimax([(row.text, row.shard, row.slot) for row in assignments], n_shards)
    assert assign(documents(spark, []), n_shards).collect() == []


def test_written_shards_match_assignments(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows(50))
    sharding.write_shards(docs, f"{tmp_path}/shards", 4)
    dfs = spark.read.parquet(f"{tmp_path}/shards"), assign(docs, 4)
    written, assigned = (
        Counter(df.select("doc_id", "text", "shard").collect()) for df in dfs
    )
    assert written == assigned


def test_query_returns_sixteen_balanced_shards(spark, sample_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_data, "documents")}
    actual = queries.document_shards(spark, sample_data).collect()
    assert sorted((*row[:4], row.grown_shard) for row in actual) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert_minimax([(texts[row.doc_id], row.shard, row.slot) for row in actual], 16)
    shard_sizes = np.bincount(
        [row.shard for row in actual], [row.size for row in actual], 16
    )
    assert shard_sizes.min() > 0.85 * shard_sizes.max()

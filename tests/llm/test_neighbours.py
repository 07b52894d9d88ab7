"""Tests for Hilbert curve nearest neighbour search against brute force."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from airtoll.llm import queries
from airtoll.llm.hilbert import hilbert_keys
from airtoll.llm.neighbours import SearchSettings, nearest_neighbours
from tests.support import read_rows


def table(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    vectors_df = spark.createDataFrame(
        pa.table(list(zip(*rows)) or [[], []], schema=schema)
    )
    return vectors_df.withColumns(
        dict.fromkeys(["role", "score", "rank"], lit("extra"))
    ).coalesce(2)


def recall(results, vectors: dict, query_ids) -> float:
    """Validate scores and ranks, then return recall@5 against the exact nearest neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = 0
    for query_id in query_ids:
        cosines = matrix @ vectors[query_id] / np.linalg.norm(matrix, axis=1)
        cosines /= np.linalg.norm(vectors[query_id])
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: -row.score,
        )
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert all(
            abs(row.score - cosines[ids == row.vec_id]) < 1e-14 for row in neighbours
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(ids[np.argsort(-cosines)[1:6]])
        )
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize("n_axes, side", [(1, 256), (2, 256), (3, 16), (5, 4)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(n_axes, side):
    cells = np.array(list(product(range(side), repeat=n_axes)))
    keys = [int.from_bytes(key.tobytes()) for key in hilbert_keys(cells)]
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_need_only_a_narrow_window(spark, as_if_large):
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(150, 24)), 20, axis=0)
    vectors = dict(
        enumerate((centroids + 0.15 * rng.normal(size=centroids.shape)).tolist())
    )
    vectors_df = table(spark, list(vectors.items()))
    result = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 31 = 0"),
        SearchSettings(segment_rows=700),
    )
    assert result.window < len(vectors) / 50 and result.probe_recall >= 0.98
    assert recall(result.rows.collect(), vectors, range(0, 3000, 31)) >= 0.9


def test_duplicate_vectors_break_ties_by_lowest_id(spark):
    rows = [(n, [1.0, 2.0, 3.0] if n % 2 else [n, -1.0, 0.5]) for n in range(120)]
    vectors_df = table(spark, rows)
    settings = SearchSettings(segment_rows=25, n_curves=2)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 2 = 1"), settings
    ).rows.collect()
    assert sorted(row[:3] for row in actual) == [
        (query_id, rank, neighbour_id)
        for query_id in range(1, 120, 2)
        for rank, neighbour_id in enumerate(
            [n for n in range(1, 13, 2) if n != query_id][:5], start=1
        )
    ]


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            (3, [5.0, 0.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, start=10),
        ],
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    ).rows.collect()
    assert sorted(actual) == [(1, 1, 2, pytest.approx(0.5**0.5)), (1, 2, 3, -1.0)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(table(spark, rows), table(spark, rows)).rows.collect() == []
    )


def test_query_recall_is_at_least_90_percent(spark, sample_data):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_data, "embeddings")
    }
    actual = queries.nearest_embeddings(spark, sample_data).collect()
    assert recall(actual, vectors, [n for n in vectors if n % 50 == 0]) >= 0.9

"""Tests for the n-gram Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest

from airtoll.llm import incidence, jaccard, queries
from airtoll.llm.components import connected_components
from airtoll.llm.jaccard import JaccardJoin, JoinSettings
from tests.llm.texts import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import read_rows


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = split_words(ascii_lower(text or ""))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def find_similar_pairs(
    shingle_sets: list[frozenset], threshold_pct: int = 80
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def brute_force_clusters(rows: list[tuple]) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    edges, labels = find_similar_pairs(shingle_sets), list(range(len(rows)))
    for i, j in edges:
        labels = [labels[i] if label == labels[j] else label for label in labels]
    degrees = Counter(node for edge in edges for node in edge)

    def get_component_id(node: int):
        ids = (
            row[0]
            for row, label in zip(rows, labels)
            if label == labels[node] and row[0] is not None
        )
        return min(ids, default=None)

    return Counter(
        (row[0], len(shingle_sets[node]), get_component_id(node), degrees[node])
        for node, row in enumerate(rows)
    )


def make_near_duplicate_docs() -> list[tuple]:
    """Build near and exact duplicates, a similarity chain, shared text and borderline pairs."""
    rng = random.Random(1)
    base = generate_prose("base", 80).split()
    chain = generate_prose("chain", 200).split()
    texts = [" ".join(chain[start : start + 100]) for start in range(0, 100, 8)]
    for _ in range(70):
        edited = list(base)
        for i in rng.sample(range(80), rng.randint(0, 3)):
            edited[i] = rng.choice(["x", "y"])
        texts.append(" ".join(edited))
    texts += [
        f"{generate_prose('passage', 50)} {generate_prose(n, n)}" for n in range(1, 30)
    ]
    texts += [
        "a b c d e f g h",
        "A  b c\nd e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += ["Short one", "short ONE", "one short", "É", "é"]
    # Template variants that match each other, do not match, or connect only through the template.
    for template, n_suffix_words in (("close", 2), ("far", 12), ("bridged", 8)):
        suffixes = (
            " ".join(f"{template}{n}-{k}" for k in range(n_suffix_words))
            for n in (0, 1, 2, 2)
        )
        texts += [f"{generate_prose(template, 54)} {suffix}" for suffix in suffixes]
    texts.append(generate_prose("bridged", 54))
    ids = rng.sample(range(-50, 100_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize(
    "shape", [JoinSettings(), JoinSettings(block_rows=16, hot_rows=20)]
)
def test_groups_match_brute_force_regardless_of_partitioning(spark, shape, request):
    if shape != JoinSettings():
        request.getfixturevalue("as_if_large")
    actual = (
        JaccardJoin(documents(spark, make_near_duplicate_docs()), shape)
        .groups()
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_clusters(
        make_near_duplicate_docs()
    )


@pytest.mark.parametrize("repeats", [1, 2])
def test_groups_match_brute_force_with_banded_shuffle(spark, monkeypatch, repeats):
    for name, value in {
        "BLOCK_ENTRIES": 200,
        "MOST_DIRECT_BLOCKS": 8,
        "N_BANDS": 5,
    }.items():
        monkeypatch.setattr(incidence, name, value)
    relay_spy = Mock(wraps=incidence._relay)
    monkeypatch.setattr(incidence, "_relay", relay_spy)
    rows = make_near_duplicate_docs() * repeats
    actual = (
        JaccardJoin(documents(spark, rows), JoinSettings(hot_rows=20))
        .groups()
        .collect()
    )
    assert relay_spy.called and Counter(map(tuple, actual)) == brute_force_clusters(
        rows
    )


def test_pairs_and_representatives_match_brute_force(spark):
    join = JaccardJoin(
        documents(spark, make_near_duplicate_docs()),
        JoinSettings(3, 0.55, block_rows=16),
    )
    min_ids = {
        shingles(text, 3): doc_id
        for doc_id, text in sorted(make_near_duplicate_docs(), reverse=True)
    }
    assert dict(join.representatives().collect()) == {
        doc_id: min_ids[shingles(text, 3)]
        for doc_id, text in make_near_duplicate_docs()
    }
    shingle_sets = sorted(min_ids, key=min_ids.get)
    assert sorted(join.pairs().collect()) == [
        (
            min_ids[shingle_sets[i]],
            min_ids[shingle_sets[j]],
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in find_similar_pairs(shingle_sets, 55)
    ]


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    rows = make_edge_case_rows() + [
        (30, generate_prose("long", 29_000)),
        (31, generate_prose(24, 78)),
        (32, ""),
        (None, "ONE"),
    ]
    actual = (
        JaccardJoin(documents(spark, rows, ("row", "component_id", "size")))
        .groups()
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_clusters(rows)


def test_template_variants_collapse_to_one_matrix_row(spark, monkeypatch):
    tiles, build_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard, "_tiles", lambda df: tiles.append(build_tiles(df)) or tiles[-1]
    )
    docs = documents(
        spark, [(n, f"{generate_prose('form', 40)} {n}") for n in range(3000)]
    )
    groups = JaccardJoin(docs).groups().select("component_id", "n_links")
    assert groups.collect() == [(0, 2999)] * 3000 and tiles[0].count() == 1


@pytest.mark.parametrize("ids_are_unique", [True, False])
def test_extract_entries_deduplicates_within_batch(ids_are_unique):
    texts = ["a b c d e f", "A b  c d e f"] * 500 + ["other", None]
    batch = pa.record_batch({"doc_id": range(len(texts), 0, -1), "text": texts})
    ngrams, row_ids = incidence._extract_entries(batch, 5, ids_are_unique)
    assert len(ngrams) == len(set(ngrams)) == 3 and list(row_ids) == sorted(row_ids)
    assert not ids_are_unique or list(row_ids) == [2, 3, 3]


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(documents(spark, [])).groups().collect() == []


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(2).sample(range(40), 40)
    edges = [*zip(nodes, nodes[1:]), (50, 51), (51, 50), (60, 60), (70, None)]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(2)
    )
    assert dict(roots.collect()) == dict.fromkeys(range(1, 40), 0) | {51: 50}


def test_splitting_high_degree_nodes_preserves_components(spark, as_if_large):
    edges = [(30, node) for node in range(60)] + [
        (199, node) for node in range(100, 140)
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(2)
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 199], 100
    )
    assert dict(roots.collect()) == expected


def test_query_matches_brute_force(spark, tiny_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_data, "documents")]
    actual = queries.near_duplicate_groups(spark, tiny_data).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(rows)
    assert any(row.doc_id != row.component_id for row in actual)

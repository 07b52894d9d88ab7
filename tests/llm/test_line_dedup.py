"""Tests for line deduplication against Python and SQL reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from airtoll.llm import queries
from airtoll.llm.line_dedup import (
    RESIDENT_BYTES,
    build_line_index,
    remove_repeated_lines,
)
from airtoll.llm.perfect_hash import PerfectHash
from tests.llm.sql import run_corpus_sql
from tests.llm.texts import ascii_lower, documents, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows

BANNER = "Subscribe to our newsletter"


def brute_force_line_dedup(rows: list[tuple], min_docs: int) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [
        (-np.inf if n is None else n, (text or "").split("\n")) for n, text in rows
    ]
    ranks_by_line = defaultdict(set)
    for rank, lines in doc_lines:
        for line in lines:
            ranks_by_line[normalize(line)].add(rank)
    max_rank_by_line = {
        k: max(ranks)
        for k, ranks in ranks_by_line.items()
        if len(k) >= 20 and len(ranks) >= min_docs
    }
    results = Counter()
    for (doc_id, _), (rank, lines) in zip(rows, doc_lines):
        retained_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalize(line), rank) == rank
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize("n_keys", [0, 1, 2, 64, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.index(keys)) == list(range(n_keys))
    assert 8 * perfect_hash.bitmap.nbytes <= 4 * n_keys + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_both_lookup_strategies_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (None, f"{BANNER}\nrest"),
        (40, f" {BANNER.upper()}\r\n\n{BANNER}"),
    ]
    rows += [
        (41, BANNER),
        (42, f"{BANNER}\nx\n{BANNER}\n"),
        (42, BANNER),
        *[(43, "y" * 30)] * 3,
    ]
    rows += [
        (n, f"{'é' * 19}\n{'é' * 20}\n{'É' * 20 * (n == 50)}") for n in (50, 51, 52)
    ]
    rows += [
        (
            100 + n,
            "\n".join(generate_prose(n // step, step + 9) for step in (1, 2, 3, 7)),
        )
        for n in range(60)
    ]
    docs = documents(spark, rows, ("n_lines", "document", "others", "dropped"))
    index = build_line_index(docs, lines_per_shard=3)
    assert len(index.shard_bytes) > 10
    for min_docs, resident_bytes in [(3, RESIDENT_BYTES), (3, 0), (2, RESIDENT_BYTES)]:
        actual = remove_repeated_lines(
            docs, index, min_docs, resident_bytes=resident_bytes
        ).collect()
        assert Counter(row[:2] + row[-2:] for row in actual) == brute_force_line_dedup(
            rows, min_docs
        )
        assert {row[2:-2] for row in actual} == {("extra",) * 5}


@pytest.mark.parametrize("rows", [[], [(1, BANNER)]])
def test_empty_index_removes_no_lines(spark, rows):
    docs = documents(spark, rows)
    assert_same_rows(
        remove_repeated_lines(docs, build_line_index(docs), with_counts=False), docs
    )


def test_query_matches_sql_without_shuffling_text(spark, sample_data, capsys):
    actual = queries.deduplicated_lines(spark, sample_data)
    assert_same_rows(
        actual, run_corpus_sql(sample_data, queries.DEDUPLICATED_LINES_SQL)
    )
    actual.explain()
    assert "Exchange" not in capsys.readouterr().out

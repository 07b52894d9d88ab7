"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from airtoll.storage.folders import write_table
from tests.llm.test_packing import assert_valid_packing
from tests.llm.texts import documents, make_edge_case_rows, generate_prose, split_words

BANNER = generate_prose("banner", 9)
CLEAN = {n: generate_prose(n, 70 + n % 50) for n in range(100, 200)}
TOXIC = {n: f"{generate_prose(n, 80)} snarf" for n in range(200, 220)}
LOW_QUALITY = {
    n: generate_prose(n, 80).replace(" ", " | ") for n in range(300, 306)
} | {306: "too short"}
WITH_BANNER = {n: f"{BANNER}\n{generate_prose(n, 90)}" for n in (400, 401, 402)}
DUPLICATES = {500: CLEAN[149] + " again", 501: CLEAN[148]}
CORPUS_ROWS = list((CLEAN | TOXIC | LOW_QUALITY | WITH_BANNER | DUPLICATES).items())
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "label",
    "n_lines",
    "document",
    "component_id",
    "leads",
    "length",
)


@pytest.fixture
def folder(tmp_path) -> str:
    labels = [
        (n, int(n not in LOW_QUALITY), int(n in TOXIC))
        for n in CLEAN | TOXIC | LOW_QUALITY
        if n % 10
    ]
    pd.DataFrame(labels, columns=["doc_id", "quality", "toxic"]).to_parquet(
        tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_rows_with_edge_case_input(spark, folder):
    docs = documents(spark, CORPUS_ROWS + make_edge_case_rows(), CONFLICTING_COLUMNS)
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    short_doc_ids = [
        n for n, text in make_edge_case_rows() if len(split_words(text)) < 50
    ]
    removed_by_stage = [
        list(TOXIC),
        [*LOW_QUALITY, *short_doc_ids],
        [],
        list(DUPLICATES),
    ]
    expected_ids = Counter(n for n, _ in CORPUS_ROWS + make_edge_case_rows())
    schema = docs.dtypes
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs = write_table(stage(spark, docs, folder), f"{folder}/{name}")
        expected_ids -= Counter(removed_ids)
        rows = docs.collect()
        assert (
            Counter(row.doc_id for row in rows) == expected_ids
            and docs.dtypes == schema
        )
        assert all(
            row.n_chars == (row.text and len(row.text)) for row in rows if row.text
        )
        assert {value for row in rows for value in row[2:-1]} == {"extra"}
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, folder).where("start = 0").collect()
    )
    assert Counter(piece.doc_id for piece in pieces) == expected_ids


def test_end_to_end_run_packs_cleaned_documents(spark, folder):
    documents(spark, CORPUS_ROWS).write.parquet(f"{folder}/documents.parquet")
    expected = CLEAN | {
        400: generate_prose(400, 90),
        401: generate_prose(401, 90),
        402: WITH_BANNER[402],
    }
    assert_valid_packing(corpus_pipeline.run(spark, folder).collect(), expected)


def test_empty_input_returns_no_pieces(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []

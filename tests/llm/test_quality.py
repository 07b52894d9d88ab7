"""Tests for the quality rules and isolation forest. The low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from airtoll.llm import queries
from airtoll.llm.isolation import IsolationForest
from airtoll.llm.quality import QualitySettings, fit_quality, compute_rule_statistics
from tests.llm.texts import documents, make_edge_case_rows, generate_prose, split_words
from tests.support import assert_same_rows, read_rows

HIGH_QUALITY = [(n, generate_prose(n, 60 + n % 200)) for n in range(100, 220)]
LOW_QUALITY = [
    (n, generate_prose(n, 80).replace(" ", " | " if n % 2 else "$$$ "))
    for n in range(300, 310)
]


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é#", "\n", " ", "\r\n", "a\n", "<>"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n % 50))) for n in range(300)
    ]
    docs = documents(spark, rows, ("n_words",))
    actual = compute_rule_statistics(docs, keep=["doc_id", "n_words"]).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (n, *reference_statistics(t)) for n, t in rows
    )


def test_anomaly_scores_increase_with_distance_from_training_data():
    sample = np.random.default_rng(0).normal(size=(500, 3)) * [1, 1, 0]
    forest = IsolationForest.fit(
        sample, n_trees=40, tree_rows=128, tolerance=0.05, seed=0
    )
    scores = forest.scores(np.array([[0, 0, 0], [2, 0, 0], [5, 0, 0], [50, 0, 0]]))
    assert list(scores) == sorted(scores) and scores[0] < 0.5 and scores[-1] > 0.85
    inlier_score, outlier_score = forest.scores(np.array([[0, 0, 0.001], [0, 0, 1]]))
    assert inlier_score < 0.5 and outlier_score > 0.85


def test_identical_rows_are_not_anomalous():
    forest = IsolationForest.fit(
        np.ones((9, 2)), n_trees=3, tree_rows=8, tolerance=0.05, seed=0
    )
    assert forest.scores(np.ones((1, 2))) == pytest.approx(0.5)
    assert len(forest.scores(np.ones((0, 2)))) == 0


@pytest.mark.parametrize("labelled", [True, False])
def test_drops_low_quality_docs_without_penalizing_long_docs(spark, labelled):
    labels = [(n, 1) for n, _ in HIGH_QUALITY[:90]] + [
        (n, 0) for n, _ in LOW_QUALITY[:4]
    ]
    labels += [(100, 1), (101, 0), (200, None), (201, 5), (None, 0), (999, 0)]
    docs = documents(
        spark,
        HIGH_QUALITY + LOW_QUALITY[: 10 if labelled else 2] + make_edge_case_rows(),
        ("kept", "label"),
    )
    model = fit_quality(
        compute_rule_statistics(docs), make_labels_df(spark, labels if labelled else [])
    )
    assert (model.threshold != QualitySettings().default_threshold) == labelled
    valid_edge_cases = [
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 50
    ]
    assert_same_rows(
        model.drop_rejected(docs),
        documents(spark, HIGH_QUALITY + valid_edge_cases, ("kept", "label")),
    )


@pytest.mark.parametrize("n_rows", [0, 4])
def test_falls_back_to_fixed_rules_with_too_few_documents(spark, n_rows):
    unique_words = [f"w{n}" for n in range(60)]
    word_lists = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:30] + ["a"] * 30,
        unique_words[:29] + ["a"] * 31,
    ]
    statistics = compute_rule_statistics(
        documents(spark, list(enumerate(map(" ".join, word_lists)))[:n_rows])
    )
    predictions = (
        fit_quality(statistics, make_labels_df(spark, [])).judge(statistics).collect()
    )
    assert [row.kept for row in sorted(predictions)] == [False, True, True, False][
        :n_rows
    ]


def test_threshold_generalizes_to_held_out_documents(spark, sample_data):
    docs, labels = (
        queries.read_corpus_table(spark, sample_data, name)
        for name in ("documents", "labels")
    )
    statistics = compute_rule_statistics(docs)
    predictions = (
        fit_quality(statistics, labels.where("doc_id % 2 = 0"))
        .judge(statistics)
        .toPandas()
    )
    held_out = predictions.merge(labels.toPandas()).query(
        "doc_id % 2 == 1 and not base_failed"
    )
    assert held_out.kept[held_out.quality == 1].mean() > 0.98
    assert held_out.kept[held_out.quality == 0].mean() < 0.1


def test_query_returns_rule_statistics_and_predictions(spark, tiny_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_data, "documents")}
    actual = queries.quality_verdicts(spark, tiny_data).toPandas()
    assert {
        doc_id: tuple(stats)
        for doc_id, *stats in actual.iloc[:, :6].itertuples(index=False)
    } == {doc_id: reference_statistics(text) for doc_id, text in texts.items()}
    assert actual.base_failed.equals(
        (actual.n_words < 50) | (2 * actual.n_repeat_words > actual.n_words)
    )
    assert not (actual.kept & actual.base_failed).any()
    labelled = actual[~actual.base_failed].merge(
        pd.DataFrame(read_rows(tiny_data, "labels"))
    )
    assert (labelled.kept == labelled.quality).mean() > 0.95

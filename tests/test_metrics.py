"""Tests for metrics against a worked example, MLlib evaluators and reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from airtoll.operators import roc
from airtoll.operators.bootstrap import bootstrap_aucs, auc_confidence_interval
from tests.support import assert_same_rows, pairwise_auc, settings

SCHEMA = "label double, prediction double, score double"


@pytest.fixture
def example(spark):
    """Build eight scored rows, with one positive and one negative tied at 0.6."""
    scores = {1.0: [0.9, 0.6, 0.4], 0.0: [0.7, 0.6, 0.3, 0.2, 0.1]}
    rows = [
        (label, float(s > 0.5), s) for label, values in scores.items() for s in values
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def models() -> pd.DataFrame:
    """Build per-model score distributions that break equal-width binning or a naive window."""
    rng = np.random.default_rng(3)
    label = (rng.random(4000) < 0.3).astype(float)
    signal = label + rng.normal(size=len(label))
    scores = {
        "smooth": signal,
        "a third tied": np.where(rng.random(len(label)) < 1 / 3, 0.25, signal),
        "few values": signal.round(),
        "crowded": 0.5 + signal * 1e-13,
        None: np.exp(50 * signal),
    }
    frames = [
        pd.DataFrame({"model": m, "label": label, "score": s})
        for m, s in scores.items()
    ]
    return pd.concat(frames, ignore_index=True)


def filter_by_model(models: pd.DataFrame, name: str | None) -> pd.DataFrame:
    return models[models.model.isna() if name is None else models.model == name]


def delong_standard_error(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    wins = (
        np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]) + 1
    ) / 2
    return np.sqrt(
        sum(wins.mean(axis).var(ddof=1) / wins.shape[1 - axis] for axis in (0, 1))
    )


def test_swapping_labels_gives_complementary_auc(example):
    swapped_df = example.withColumn("label", 1 - col("label"))
    assert roc.roc_area(swapped_df).first().auc == pytest.approx(7 / 30)


def test_exact_and_approximate_auc_match_reference_across_distributions(
    spark, models, as_if_large
):
    scored_df = spark.createDataFrame(models)
    for auc_fn, tolerance in ((roc.roc_area, 1e-12), (roc.approximate_roc_area, 0.003)):
        results = auc_fn(scored_df, ["model"]).collect()
        assert len(results) == 5
        for result in results:
            pdf = filter_by_model(models, result.model)
            assert result.auc == pytest.approx(
                pairwise_auc(pdf.label, pdf.score), abs=tolerance
            )
            assert (result.n_positive, result.n_negative) == (
                sum(pdf.label),
                sum(1 - pdf.label),
            )


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    large_count = 10**12
    counts_df = spark.createDataFrame(
        [(0.1, large_count, 3 * large_count), (0.9, 3 * large_count, large_count)],
        "score double, n_positive bigint, n_negative bigint",
    )
    assert roc.auc_from_counts(counts_df, []).first().auc == pytest.approx(0.75)


def test_bootstrap_interval_matches_delong(spark, models, as_if_large):
    results = auc_confidence_interval(
        spark.createDataFrame(models), ["model"]
    ).collect()
    assert len(results) == 5
    for result in results:
        pdf = filter_by_model(models, result.model)
        auc = pairwise_auc(pdf.label, pdf.score)
        std_err = delong_standard_error(pdf.label, pdf.score)
        assert result.auc == pytest.approx(auc, abs=1e-12)
        assert result.auc_low == pytest.approx(auc - 1.96 * std_err, abs=0.7 * std_err)
        assert result.auc_high == pytest.approx(auc + 1.96 * std_err, abs=0.7 * std_err)


def test_every_resample_matches_input_size(spark, as_if_large):
    scored_df = spark.range(9000).selectExpr(
        "double(id % 3 = 0) AS label", "double(id % 7000) AS score"
    )
    resamples = bootstrap_aucs(scored_df, [], 200).toPandas()
    assert (
        len(resamples) == 201
        and (resamples.n_positive + resamples.n_negative == 9000).all()
    )
    assert resamples.n_positive.std() == pytest.approx((9000 * 2 / 9) ** 0.5, rel=0.2)
    exact_auc = roc.roc_area(scored_df).first().auc
    assert resamples.auc[resamples.resample_no == 0].item() == pytest.approx(
        exact_auc, abs=1e-12
    )


def test_bootstrap_is_independent_of_partitioning(spark, models):
    scored_df = spark.createDataFrame(models)
    expected = auc_confidence_interval(scored_df, ["model"]).toArrow()
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
    }
    with settings(spark, conf_overrides):
        assert_same_rows(
            auc_confidence_interval(scored_df.repartition(3), ["model"]), expected
        )

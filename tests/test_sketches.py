"""Tests for approximate quantiles and distinct counts against exact results."""

import numpy as np
import pytest

from airtoll.queries import evaluation, profiles, readings


def assert_is_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    rank_tolerance = 0.001 * len(values) + 1
    assert estimate in values
    assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


@pytest.mark.parametrize(
    "query",
    [
        profiles.approx_feature_bins,
        readings.approx_aqi_percentiles,
        readings.approx_monitoring_coverage,
        evaluation.approx_auc,
        evaluation.bootstrap_auc_interval,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []

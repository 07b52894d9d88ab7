"""Tests for the overhead of hyperparameter search."""

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64
from airtoll.models.forest import ForestSettings, fit_forest

KEY, FEATURES = ["id"], ["x", "y"]


@pytest.fixture(scope="module")
def rows(spark):
    x, y = (pmod(xxhash64("id", lit(name)), 50).cast("double") for name in FEATURES)
    label = (x + y > 50).cast("double")
    return spark.range(200, numPartitions=2).withColumns(
        {"x": x, "y": y, "label": label}
    )


@pytest.mark.parametrize("impurity", ["entropy", "gini"])
def test_depth_five_forest_caches_node_ids_without_changing_trees(
    rows, monkeypatch, impurity
):
    monkeypatch.setattr("airtoll.models.training.PARTITION_COST_IN_ROWS", 20)
    settings = ForestSettings(impurity, 5, 6)
    with_cache = fit_forest(rows, KEY, settings, FEATURES).model
    monkeypatch.setattr("airtoll.models.forest._DEEP", 6)
    without_cache = fit_forest(rows, KEY, settings, FEATURES).model
    assert with_cache.getCacheNodeIds() and not without_cache.getCacheNodeIds()
    assert max(tree.depth for tree in with_cache.trees) == 5
    assert (
        with_cache.toDebugString.splitlines()[1:]
        == without_cache.toDebugString.splitlines()[1:]
    )
    assert with_cache.featureImportances == without_cache.featureImportances

"""Tests for fitting, saving and tuning random forests."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, isnull
from airtoll.models import clusters
from airtoll.models.clusters import cluster_shares
from airtoll.models.forest import SMALL_FOREST, Forest, fit_forest
from airtoll.models.training import MAX_ROWS_PER_PARTITION, partition_count
from airtoll.operators.sampling import is_test, with_fold, with_split
from airtoll.schema import FEATURES
from tests.support import assert_same_rows

KEY = ["id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Build training data labelled by median AQI plus noise, with ``codays`` held constant."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.integers(0, 100, (480, 15)).astype(float), columns=FEATURES)
    is_high = pdf.medianaqi + rng.normal(0, 20, len(pdf)) > 60
    pdf = pdf.assign(codays=3.0, label=is_high * 1.0, id=pdf.index)
    pdf["yr"] = 1990 + pdf.id % 20
    return spark.createDataFrame(pdf).coalesce(2).cache()


def scores(forest: Forest, df):
    return forest.score(df).select("id", "score", "predicted_class")


def test_forest_respects_hyperparameters_and_ranks_predictive_feature_first(
    spark, rows
):
    forest = fit_forest(rows, KEY, SMALL_FOREST)
    assert (
        len(forest.model.trees) == 20
        and max(tree.depth for tree in forest.model.trees) == 3
    )
    ranking = forest.ranking(spark).toPandas().set_index("feature")
    assert ranking.rank_no["medianaqi"] == 1 and ranking.importance["codays"] == 0


def test_forest_is_independent_of_partitioning(rows):
    shuffled_df = rows.repartition(7).sortWithinPartitions("maxaqi")
    forests = [fit_forest(df, KEY, SMALL_FOREST) for df in (rows, shuffled_df)]
    assert_same_rows(scores(forests[0], rows), scores(forests[1], rows))


def test_tied_importances_preserve_feature_order(spark):
    forest = Forest(None, SMALL_FOREST, tuple("abcde"), (0.0, 1.0))
    vars(forest)["importances"] = [0.2, 0.25, 0.05, 0.3, 0.2]
    assert [row.feature for row in forest.ranking(spark).collect()] == list("dbaec")


def test_single_class_training_returns_both_probabilities(rows):
    forest = fit_forest(rows.where("label = 0"), KEY, SMALL_FOREST)
    assert forest.score(rows).first().probabilities == [1.0, 0.0]
    assert forest.importances == [0.0] * 15


def test_scoring_udf_runs_once_and_only_on_selected_rows(rows, capsys):
    forest = fit_forest(rows, KEY, SMALL_FOREST)
    scored_df = forest.score(with_split(rows, KEY, 0.5), only=is_test())
    assert scored_df.where(isnull("score") == is_test()).isEmpty()
    scored_df.where("score > 0.1 AND prediction = 1").explain()
    plan = capsys.readouterr().out
    assert plan.count("UDF(UDF(") == plan.count("THEN UDF(UDF(UDF(") == 1


@pytest.mark.parametrize("n_rows", [0, 10**3, 10**6, 10**9, 10**12])
def test_partition_count_respects_max_rows_per_partition(n_rows):
    assert n_rows / partition_count(n_rows) <= MAX_ROWS_PER_PARTITION


@pytest.mark.parametrize("n_points", [1, 3, 4, 5])
def test_all_clusters_are_used_despite_many_duplicate_points(spark, n_points):
    points = [([0.0, 1.0],)] * 300 + [
        ([1 - k * 1e-5, k * 1e-5],) for k in range(1, n_points)
    ]
    clustered_df = cluster_shares(
        spark.createDataFrame(points, "shares array<double>")
    ).distinct()
    cluster_ids = [row.cluster_no for row in clustered_df.collect()]
    assert len(cluster_ids) == n_points and set(cluster_ids) == set(
        range(min(n_points, 4))
    )


def test_kmeans_raises_on_non_convergence(rows, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(clusters, "MAX_STARTS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        cluster_shares(rows.select(array("maxaqi", "medianaqi").alias("shares")))

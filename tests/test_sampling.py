"""Tests that splits, folds and samples are correctly distributed and independent of partitioning."""

import math
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc

from airtoll.operators import sampling
from airtoll.queries import preparation
from tests.support import assert_same_rows, read_rows

N_ROWS = 20_000


@pytest.fixture
def rows(spark):
    """Build an imbalanced DataFrame where 10% of the rows have label 1."""
    return spark.range(N_ROWS).withColumn("label", (col("id") % 10 == 0).cast("double"))


def assert_binomial(count: int, n: int, p: float) -> None:
    assert abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p))


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.with_split(df, ["id"], 0.7),
        lambda df: sampling.with_fold(df, ["id"]),
        lambda df: sampling.with_stratified_fold(df, ["id"]),
        lambda df: sampling.sample_with_replacement(df, ["id"], 0.5),
        lambda df: sampling.rebalance(df, ["id"]),
        lambda df: sampling.with_permuted_columns(df, ["id"], ["id"]).selectExpr(
            "id", "permuted.id p"
        ),
    ],
)
def test_sampling_is_independent_of_partitioning(rows, as_if_large, draw):
    assert_same_rows(
        draw(rows.repartition(5).sortWithinPartitions(desc("id"))), draw(rows)
    )


def test_split_is_disjoint_complete_and_seeded(rows):
    train_df, test_df = sampling.train_test_split(rows, ["id"], 0.7)
    assert_binomial(train_df.count(), N_ROWS, 0.7)
    assert_same_rows(train_df.union(test_df).drop("side"), rows)
    other_train_df, _ = sampling.train_test_split(rows, ["id"], 0.7, seed=1)
    assert_binomial(train_df.intersect(other_train_df).count(), N_ROWS, 0.7 * 0.7)


def test_folds_and_samples_are_independent_of_the_split(rows):
    _, test_df = sampling.train_test_split(rows, ["id"], 0.7)
    sampled = sampling.with_copies(
        sampling.with_fold(test_df, ["id"]), ["id"], 0.5
    ).toPandas()
    for fold in range(10):
        assert_binomial(sum(sampled.fold == fold), len(sampled), 0.1)
    assert_binomial(sum(sampled.copies == 0), len(sampled), math.exp(-0.5))


def test_stratified_folds_distribute_each_label_evenly(rows, as_if_large):
    assignments = sampling.with_stratified_fold(
        rows.where("id < 100"), ["id"]
    ).collect()
    assert Counter((row.label, row.fold) for row in assignments) == {
        (label, fold): size for label, size in ((0, 9), (1, 1)) for fold in range(10)
    }


@pytest.mark.parametrize("fraction", [0.0, 0.01, 0.5, 3.0, 40.0])
def test_copy_counts_follow_poisson_distribution(rows, fraction):
    counts = Counter(sampling.with_copies(rows, ["id"], fraction).toPandas().copies)
    for k in range(int(fraction), int(fraction) + 3):
        assert_binomial(
            counts[k], N_ROWS, math.exp(-fraction) * fraction**k / math.factorial(k)
        )


@pytest.mark.parametrize(
    "strategy, negatives", [("none", 18000), ("share", 1800), ("equal", 2000)]
)
def test_rebalancing_keeps_positives_and_samples_negatives(rows, strategy, negatives):
    balanced_df = sampling.rebalance(rows, ["id"], strategy)
    assert_same_rows(
        balanced_df.where("label = 1").drop("copy_no"), rows.where("label = 1")
    )
    assert abs(balanced_df.where("label = 0").count() - negatives) < 130


def test_rebalancing_rejects_non_binary_labels(rows):
    with pytest.raises(SparkRuntimeException, match="label 0 or 1"):
        sampling.rebalance(rows.withColumn("label", col("id") % 3), ["id"]).collect()


def test_invalid_arguments_raise_value_error(rows):
    with pytest.raises(ValueError, match="share"):
        sampling.with_split(rows, ["id"], 70)
    with pytest.raises(ValueError, match="Poisson"):
        sampling.with_copies(rows, ["id"], -1)
    with pytest.raises(ValueError, match="strategy"):
        sampling.rebalance(rows, ["id"], "half")


def test_permutation_is_one_to_one_and_uncorrelated(rows, as_if_large):
    permuted = sampling.with_permuted_columns(rows, ["id"], ["id"]).selectExpr(
        "id", "permuted.id AS donor"
    )
    permuted = permuted.toPandas()
    assert sorted(permuted.id) == sorted(permuted.donor) == list(range(N_ROWS))
    assert abs(permuted.id.corr(permuted.donor)) < 0.03


def test_both_splits_cover_every_observation(spark, sample_data):
    split = preparation.train_test_split(spark, sample_data).toPandas()
    assert len(split) == len(read_rows(sample_data, "air_observations"))
    for group in [split, *(year_group for _, year_group in split.groupby("yr"))]:
        assert_binomial(sum(group.side_70 == "train"), len(group), 0.7)
        assert_binomial(sum(group.side_80 == "train"), len(group), 0.8)


def test_no_county_is_in_both_train_and_test(spark, sample_data):
    split = preparation.split_by_county(spark, sample_data).toPandas()
    counties = split[["county_id", "side"]].drop_duplicates()
    assert counties.county_id.is_unique and counties.county_id.notna().all()
    assert_binomial(sum(counties.side == "train"), len(counties), 0.7)


def test_content_key_numbers_duplicates_consecutively_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 3)
    df = spark.createDataFrame([("a",)] * 7 + [(None,)] * 3 + [("b",)], "value string")
    grouped = sampling.with_content_key(df).toPandas().fillna("none").groupby("value")
    assert grouped.occurrence.agg(sorted).to_dict() == {
        "a": [*range(1, 8)],
        "b": [1],
        "none": [1, 2, 3],
    }
    assert (
        grouped.content_hash.first().is_unique
        and (grouped.content_hash.nunique() == 1).all()
    )

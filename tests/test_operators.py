"""Tests for the core operators: joins, ordered aggregates, labels and features."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, count, desc, spark_partition_id, when
from airtoll.operators import joins
from airtoll.operators.features import assemble_features, index_categorical
from airtoll.operators.labels import BinaryClasses, build_label_mapping
from airtoll.operators.ordered import exact_quantiles, running_totals
from airtoll.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Build a skewed DataFrame where a third of the join keys are 0 and a third are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(3000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 1500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_large
):
    joined_df = joins.lookup_join(
        skewed, spark.range(1500).toDF("key"), ["key"], ["id"]
    )
    sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in sizes) < 3000 / 5


def test_lookup_join_salts_any_number_of_hot_keys(spark, as_if_large):
    df = spark.range(60_000).withColumn("key", (col("id") % 1200).cast("int"))
    joined_df = joins.lookup_join(
        df, spark.range(1200).toDF("key"), ["key"], ["id"], "inner"
    )
    key_partitions = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        len(key_partitions) == 60_000
        and key_partitions.groupby("key").task.nunique().min() > 1
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(100))
    for wide_expr in (
        "repeat('x', 1000)",
        "array_repeat(id, 200)",
        "struct(repeat('x', 1000))",
    ):
        assert not joins.fits_broadcast(
            spark.range(100).selectExpr(f"{wide_expr} AS wide")
        )


def test_running_totals_span_range_partitions_and_handle_null_groups(
    spark, as_if_large
):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), i, rng.randint(0, 9))
        for i in range(500)
    ]
    df = spark.createDataFrame(rows, "name string, at int, w int")
    totals = (
        running_totals(df, ["name"], [desc("at")], ["w"]).orderBy(desc("at")).collect()
    )
    for name in ("a", "b", None):
        weights = [w for group, _, w in reversed(rows) if group == name]
        group_rows = [row for row in totals if row.name == name]
        assert [row.w_running for row in group_rows] == list(accumulate(weights))
        assert {row.w_total for row in group_rows} == {sum(weights)}


def test_running_totals_spread_single_group_across_partitions(spark, as_if_large):
    totals_df = running_totals(spark.range(8000), [], ["id"], ["id"])
    sizes = (
        totals_df.groupBy(spark_partition_id())
        .agg(count("id_running").alias("n"))
        .collect()
    )
    assert max(row.n for row in sizes) < 8000 / 5


def test_exact_quantiles_are_unaffected_by_float_rounding(spark, as_if_large):
    probabilities = {"lowest": 0, "p07": 0.07, "p50": 0.5, "p505": 0.505, "highest": 1}
    quantiles = exact_quantiles(spark.range(1, 101), [], "id", probabilities).first()
    assert quantiles == (100, 1, 7, 50, 51, 100)


def test_label_mapping_matches_string_indexer(spark):
    classes_df = spark.createDataFrame(
        [(2.0,), (10.0,), (3.0,), (3.0,)], "mortalityclass double"
    )
    mapping = build_label_mapping(classes_df).orderBy("label").collect()
    assert mapping == [(0, 3, 2), (1, 10, 1), (2, 2, 1)]
    indexer = StringIndexer(inputCol="mortalityclass", outputCol="label").fit(
        classes_df
    )
    assert [str(row.mortalityclass) for row in mapping] == indexer.labels


@pytest.mark.parametrize(
    "sizes, by_label", [((9, 1), (0, 1)), ((1, 9), (1, 0)), ((5, 5), (0, 1))]
)
def test_minority_class_is_positive(sizes, by_label):
    assert BinaryClasses(*sizes).by_label == by_label


def test_index_categorical_maps_zero_to_first_index(spark):
    rows = [(-1.0, 5.0, 1.0, 4.0), (0.0, 7.0, 2.0, 4.0), (-0.0, 7.0, 3.0, 4.0)]
    indexed_df, categories = index_categorical(
        spark.createDataFrame(rows, list("abcd")), list("abcd")
    )
    assert categories == {"a": {0: 0, -1: 1}, "b": {5: 0, 7: 1}, "d": {4: 0}}
    assert [row.features for row in indexed_df.collect()] == [
        [1, 0, 1, 0],
        [0, 1, 2, 0],
        [0, 1, 3, 0],
    ]


def test_strict_assembly_error_names_non_finite_feature(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, math.nan)], ["a", "b"])
    assert [row.features for row in assemble_features(df, ["a", "b"]).collect()] == [
        [1, 2]
    ]
    with pytest.raises(SparkRuntimeException, match="feature b is not finite"):
        assemble_features(df, ["a", "b"], strict=True).count()

"""Tests for bounded hash-based sampling."""

import pytest
from pyspark.sql.functions import col, lit, nullif, xxhash64

from airtoll.llm.labelled import hash_sample, filter_lowest_hashes


@pytest.mark.parametrize("n_rows, size", [(0, 5), (3, 5), (5000, 1), (5000, 200)])
def test_sample_returns_rows_with_lowest_hashes(spark, n_rows, size):
    df = spark.range(n_rows).select(nullif(col("id") % 4000, lit(1)).alias("value"))
    expected = df.orderBy(xxhash64("value")).collect()[:size]
    assert hash_sample(df, size).collect() == expected


def test_candidate_count_stays_bounded_with_many_partitions(spark):
    df = spark.range(0, 100_000, numPartitions=50)
    assert 200 <= filter_lowest_hashes(df, 200, xxhash64("id")).count() < 500

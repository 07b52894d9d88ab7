"""Deterministic partitioning and ordering of training data for iterative algorithms."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from airtoll.storage.folders import materialize

# Approximate training overhead per partition, in rows: each one sends statistics for every node.
PARTITION_COST_IN_ROWS = 2500

MAX_ROWS_PER_PARTITION = 1_000_000


def partition_count(n_rows: int) -> int:
    """Return a partition count that balances row processing against per-partition overhead."""
    optimal_count = math.sqrt(n_rows / PARTITION_COST_IN_ROWS)
    return max(1, round(optimal_count), math.ceil(n_rows / MAX_ROWS_PER_PARTITION))


def arrange_deterministically(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str | Column]
) -> DataFrame:
    """Materialize ``columns`` with a partitioning and sort order that depend only on the data.

    MLlib seeds its RNG per partition and samples in row order. A fixed layout produces the same
    model for any file layout or cluster size and makes task retries deterministic. ``keys`` must
    uniquely identify each row, which also avoids partition skew.
    """
    sorted_df = df.repartition(partition_count(df.count()), *keys).sortWithinPartitions(
        *keys
    )
    return materialize(sorted_df.select(*columns))

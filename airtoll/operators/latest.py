"""Deduplicate records, keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the highest ``order_by`` values per key, compared left to right.

    The ``order_by`` columns must be non-null, and rows that tie within a key must be exact
    duplicates. Using an aggregate instead of a window allows partial aggregation, so a key with
    many versions shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Plain columns allow hash aggregation; a struct would force sort-based aggregation.
        latest_values = [max_by(name, order_by[0]).alias(name) for name in value_cols]
        return grouped.agg(
            F.max(order_by[0]).alias(order_by[0]), *latest_values
        ).select(df.columns)
    latest_df = grouped.agg(F.max(struct(*order_by, *value_cols)).alias("_winner"))
    return latest_df.select(*keys, "_winner.*").select(df.columns)

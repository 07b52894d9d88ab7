"""Running totals, row numbers and exact quantiles for groups that are too large for one task.

A window sorts each group in a single task. These operators range-partition by the sort order
instead, so a large group spans many tasks. Windows run within a partition or over one summary row
per partition, never over a group that is larger than a partition.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from airtoll.operators.joins import broadcast_if_small
from airtoll.storage.folders import materialize

RANGE_NO = "_range_no"


def assign_ranges(
    df: DataFrame, groups: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows and add ``RANGE_NO``, non-decreasing in each group's sort order.

    Tied rows share a partition, so callers should aggregate ties to one row first. Boundaries are
    fixed when the shuffle is planned, so partition IDs are stable across task retries. Two plans
    may sample different boundaries: materialize the result before reading it twice.
    """
    return df.repartitionByRange(*groups, *order).withColumn(
        RANGE_NO, spark_partition_id()
    )


def preceding_sum(
    weight: str, groups: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Return a window sum of ``weight`` over the preceding rows. Group size must be bounded."""
    window = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - col(weight)


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``<weight>_running`` and the group sum ``<weight>_total``.

    The sort key must be unique within each group.
    """
    partitioned_df = materialize(assign_ranges(df, groups, order))
    n_partitions = partitioned_df.rdd.getNumPartitions()
    partition_cols = [*groups, RANGE_NO]
    totals = {f"{w}_total": F.sum(w).over(Window.partitionBy(*groups)) for w in weights}
    if n_partitions <= 1:
        # Adaptive query execution coalesced the whole table into one partition.
        running_sums = {
            f"{w}_running": preceding_sum(w, groups, order) + col(w) for w in weights
        }
        return (
            partitioned_df.coalesce(1).withColumns(running_sums | totals).drop(RANGE_NO)
        )

    # A struct makes the join key null-safe when a group column is null.
    join_key = struct(*partition_cols).alias("_piece")
    offsets = materialize(
        partitioned_df.groupBy(partition_cols)
        .agg(*[F.sum(weight).alias(weight) for weight in weights])
        .withColumns(
            {f"_{w}_offset": preceding_sum(w, groups, [RANGE_NO]) for w in weights}
            | totals
        )
        .select("*", join_key)
        .drop(*partition_cols, *weights)
    )
    running_sums = {
        f"{w}_running": col(f"_{w}_offset")
        + preceding_sum(w, partition_cols, order)
        + col(w)
        for w in weights
    }
    return (
        partitioned_df.select("*", join_key)
        .join(broadcast_if_small(offsets), "_piece")
        .repartitionById(n_partitions, RANGE_NO)
        .withColumns(running_sums)
        .select(*df.columns, *running_sums, *totals)
    )


def with_position(
    df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group. The sort key must be unique within each group."""
    running_counts = running_totals(
        df.withColumn("_one", lit(1)), groups, order, ["_one"]
    )
    return running_counts.select(
        *df.columns, (col("_one_running") - 1).alias(output_col)
    )


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and each named quantile per group, using the nearest-rank method."""
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError(f"quantiles lie between 0 and 1, unlike in {quantiles}")
    counts = (
        df.filter(isnotnull(column)).groupBy(*groups, column).agg(count("*").alias("n"))
    )

    def compute_quantile(quantile: float) -> Column:
        # Use decimals to avoid floating-point error: 0.07 * 100 exceeds 7 in double precision.
        min_rank = lit(Decimal(str(quantile))) * col("n_total")
        return F.min(when(col("n_running") >= min_rank, col(column)))

    return (
        running_totals(counts, groups, [column], ["n"])
        .groupBy(*groups)
        .agg(
            F.sum("n").alias("n_values"),
            *[
                compute_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )

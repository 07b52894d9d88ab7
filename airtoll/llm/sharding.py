"""Split a corpus into contiguous shards, minimizing the size of the largest shard.

Row groups are sorted, and a shard can end only on a group boundary. The full set of boundaries
stays in Spark. The search runs on a coarse histogram of them and refines only the ranges that
contain candidate split points, until every split point it depends on is exact.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from airtoll.llm.tasks import named
from airtoll.operators.ordered import running_totals
from airtoll.storage.folders import materialize, writer_for

SUMMARY_CELLS = 16_384


class BoundaryRange(NamedTuple):
    """A range of ``n`` group boundaries, of which only the first and last are known."""

    first: int
    last: int
    n: int


class BoundaryIndex:
    """Looks up boundaries near an offset, treating every offset in an unresolved range as one.

    This approximation can underestimate the required capacity but never overestimates it.
    ``guessed`` tracks the ranges in which a lookup was approximated.
    """

    def __init__(self, ranges: list[BoundaryRange]):
        self._stretches = sorted([BoundaryRange(0, 0, 1), *ranges])
        self._firsts = [boundary_range.first for boundary_range in self._stretches]
        self._lasts = [boundary_range.last for boundary_range in self._stretches]
        self.total = self._lasts[-1]
        self.guessed: set[BoundaryRange] = set()

    def _guesses(self, boundary_range: BoundaryRange, offset: int) -> bool:
        is_unresolved = (
            boundary_range.n > 2 and boundary_range.first < offset < boundary_range.last
        )
        if is_unresolved:
            self.guessed.add(boundary_range)
        return is_unresolved

    def floor(self, offset: int) -> int:
        """Return the last boundary at or before ``offset``, which must be non-negative."""
        boundary_range = self._stretches[bisect_right(self._firsts, offset) - 1]
        if self._guesses(boundary_range, offset):
            return offset
        return (
            boundary_range.last
            if boundary_range.last <= offset
            else boundary_range.first
        )

    def ceiling(self, offset: int) -> int:
        """Return the first boundary at or after ``offset``, which must not exceed the total."""
        boundary_range = self._stretches[bisect_left(self._lasts, offset)]
        if self._guesses(boundary_range, offset):
            return offset
        return (
            boundary_range.first
            if boundary_range.first >= offset
            else boundary_range.last
        )


def find_min_capacity(boundaries: BoundaryIndex, n_shards: int) -> int:
    """Binary search for the minimum shard capacity at which greedy packing fits all groups."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.floor(offset + capacity)
        return offset == boundaries.total

    return bisect_left(range(boundaries.total), True, key=is_feasible)


def find_split_points(
    boundaries: BoundaryIndex, n_shards: int, capacity: int
) -> list[int]:
    """Return the end offset of each shard, keeping all shards within a feasible ``capacity``.

    Each split point is the valid boundary closest to an even split of the remaining data.
    Filling every shard to capacity would leave the last ones undersized or empty.
    """
    min_ends = [boundaries.total]
    for _ in range(n_shards - 1):
        min_ends.append(boundaries.ceiling(min_ends[-1] - capacity))
    splits, offset = [], 0
    for remaining in range(n_shards, 0, -1):
        target = offset + (boundaries.total - offset) // remaining
        lower = boundaries.floor(target)
        upper = boundaries.ceiling(target)
        nearest = (
            lower if lower > offset and target - lower <= upper - target else upper
        )
        offset = min(
            max(nearest, min_ends[remaining - 1]), boundaries.floor(offset + capacity)
        )
        splits.append(offset)
    return splits


def _count_below(value: Column, bounds: list, start: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` less than ``value``."""
    if not bounds:
        return lit(start)
    middle = len(bounds) // 2
    lower = _count_below(value, bounds[:middle], start)
    upper = _count_below(value, bounds[middle + 1 :], start + middle + 1)
    return when(value <= lit(bounds[middle]), lower).otherwise(upper)


def _refine_ranges(
    group_ends_df: DataFrame, ranges: list[BoundaryRange], n_bins: int
) -> list[BoundaryRange]:
    """Subdivide sorted boundary ranges into roughly ``n_bins`` smaller ranges in total."""
    bins_per_range = max(4, n_bins // len(ranges))
    starts, ends, _ = map(list, zip(*ranges))
    widths = [(end - start) // bins_per_range + 1 for start, end in zip(starts, ends)]
    start, width = (get(lit(values), "stretch") for values in (starts, widths))
    bins_df = (
        group_ends_df.withColumn("stretch", _count_below(col("end"), ends))
        .filter(col("end") >= start)
        .groupBy("stretch", call_function("div", col("end") - start, width))
        .agg(F.min("end"), F.max("end"), count("*"))
    )
    return [BoundaryRange(*row[2:]) for row in bins_df.collect()]


def _find_minimax_splits(
    group_ends_df: DataFrame, n_shards: int, n_bins: int
) -> list[int]:
    full_range = BoundaryRange(
        *group_ends_df.agg(F.min("end"), F.max("end"), count("*")).first()
    )
    ranges = [full_range] if full_range.n else []
    while True:
        capacity = find_min_capacity(BoundaryIndex(ranges), n_shards)
        boundaries = BoundaryIndex(ranges)
        splits = find_split_points(boundaries, n_shards, capacity)
        if not boundaries.guessed:
            return splits
        unchanged = [r for r in ranges if r not in boundaries.guessed]
        ranges = unchanged + _refine_ranges(
            group_ends_df, sorted(boundaries.guessed), n_bins
        )


def text_group_key() -> Column:
    """Return a hash key that groups duplicate texts in pseudorandom order. Null hashes as empty."""
    return unhex(sha2(coalesce("text", lit("")), 256))


def text_size() -> Column:
    """Return the text's UTF-8 byte length plus one for a separator. A null text has size 1."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group_key: Column,
    size: Column,
    order: Column,
    summary_cells: int = SUMMARY_CELLS,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the 0-based row number per shard by ``group_key`` and ``order``.

    Rows with the same ``group_key`` share a shard, and shards follow the key order. Subject to
    that, the largest total ``size`` per shard is minimized. A skewed group is still spread across
    many tasks. The rows are shuffled, so pass only the columns you need. ``summary_cells`` limits
    the histogram bins collected per search pass and does not affect the result.

    Null keys form one group, which sorts first. A size that is null or below 1 counts as 1.
    Tied or duplicate rows get consecutive slots. With fewer groups than shards, some shards are
    empty. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    passthrough_cols = [
        named(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    sized_df = df.select(
        struct(*passthrough_cols).alias("row"),
        group_key.alias("group"),
        order.alias("order"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        lit(1).alias("rows"),
    )
    cumulative_df = running_totals(sized_df, [], ["group", "order"], ["size", "rows"])
    group_ends_df = materialize(
        cumulative_df.groupBy("group")
        .agg(F.max("size_running").alias("end"), F.max("rows_running").alias("n_rows"))
        .drop("group")
    )
    splits = _find_minimax_splits(group_ends_df, n_shards, summary_cells)[:-1]
    row_count_at_split = {0: 0} | dict(
        group_ends_df.filter(col("end").isin(splits)).collect()
    )
    row_offsets = lit([row_count_at_split[split] for split in [0, *splits]])
    return cumulative_df.withColumn(
        "shard", _count_below(col("size_running"), splits)
    ).select(
        "row.*",
        "shard",
        (col("rows_running") - 1 - get(row_offsets, "shard")).alias("slot"),
    )


def write_shards(
    docs_df: DataFrame, output_dir: str, n_shards: int, overwrite: bool = False
) -> None:
    """Write documents to ``shard=N`` Parquet partitions balanced by text size.

    Duplicate texts go to the same shard. Only hashes and sizes are shuffled; each text's shard is
    then looked up from its hash. See ``assign_shards`` for edge cases.
    """
    sizes_df = docs_df.select(
        text_group_key().alias("group"), text_size().alias("size"), "doc_id"
    )
    assigned_df = assign_shards(
        sizes_df, n_shards, col("group"), col("size"), col("doc_id")
    )
    max_key_by_shard = dict(
        sorted(assigned_df.groupBy("shard").agg(F.max("group")).collect())
    )
    shard_index = _count_below(text_group_key(), list(max_key_by_shard.values())[:-1])
    sharded_df = docs_df.withColumn(
        "shard", get(lit(list(max_key_by_shard) or [0]), shard_index)
    )
    writer_for(sharded_df, output_dir, overwrite).partitionBy("shard").save(
        format="parquet"
    )

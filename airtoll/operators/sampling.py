"""Deterministic train/test splits, cross-validation folds and sampling.

Random values are derived by hashing the ``keys`` columns with the seed. Results are therefore
independent of row order, file layout and cluster size, and rows with equal keys get the same
random values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)

from airtoll.functions.draws import key_hash, poisson, uniform
from airtoll.operators.labels import BinaryClasses, count_classes
from airtoll.operators.ordered import with_position
from airtoll.schema import SEED
from airtoll.storage.folders import materialize

N_FOLDS = 10
BALANCING_STRATEGIES = ("none", "share", "equal")

CONTENT_KEY = ("content_hash", "occurrence")
COPIES_PER_RUN = 100_000


def with_content_key(df: DataFrame) -> DataFrame:
    """Add ``CONTENT_KEY``: a hash of all columns and a one-based index among duplicates.

    Duplicates are aggregated to a count and then exploded again. Only heavily duplicated rows are
    shuffled a second time, in chunks that spread them across tasks.
    """
    counts = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    is_skewed = col("_copies") > COPIES_PER_RUN
    start = explode(sequence(lit(1), "_copies", lit(COPIES_PER_RUN))).alias("_first")
    end = least("_copies", col("_first") + COPIES_PER_RUN - 1)
    # An explicit partition count stops Spark coalescing chunks, which are small until exploded.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        counts.filter(is_skewed)
        .select("*", start)
        .repartition(n_partitions, *df.columns, "_first")
    )
    return (
        counts.filter(~is_skewed)
        .withColumn("_first", lit(1))
        .unionByName(chunks)
        .withColumn("content_hash", xxhash64(*df.columns))
        .withColumn("occurrence", explode(sequence("_first", end)))
        .drop("_copies", "_first")
    )


def with_split(
    df: DataFrame,
    keys: Sequence[str],
    train_ratio: float,
    seed: int = SEED,
    name: str = "side",
) -> DataFrame:
    """Add a column that is ``train`` with probability ``train_ratio`` and ``test`` otherwise."""
    if not 0 <= train_ratio <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {train_ratio}")
    is_train = uniform(keys, "split", seed) < train_ratio
    return df.withColumn(name, when(is_train, "train").otherwise("test"))


def is_test() -> Column:
    """Return whether a row's ``side`` is ``test``."""
    return col("side") == "test"


def train_test_split(
    df: DataFrame, keys: Sequence[str], train_ratio: float, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test DataFrames, each with a ``side`` column."""
    split_df = with_split(df, keys, train_ratio, seed)
    return split_df.filter(~is_test()), split_df.filter(is_test())


def with_fold(
    df: DataFrame, keys: Sequence[str], n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign a ``fold`` to each key independently, without a shuffle."""
    return df.withColumn(
        "fold", pmod(key_hash(keys, "fold", seed), n_folds).cast("int")
    )


def with_stratified_fold(
    df: DataFrame, keys: Sequence[str], n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign ``fold`` round-robin over the randomly ordered rows of each ``label``.

    This requires a sort, but ensures a rare label appears in every fold if it has enough rows.
    """
    hashed_df = df.withColumn("_draw", key_hash(keys, "fold", seed))
    ranked_df = with_position(hashed_df, ["label"], ["_draw", *keys], "_position")
    return ranked_df.select(
        *df.columns, (col("_position") % n_folds).cast("int").alias("fold")
    )


def with_copies(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Add ``copies``, the row's Poisson(fraction) count in a sample with replacement."""
    random_df = df.withColumn("_draw", uniform(keys, "sample", seed))
    return random_df.withColumn("copies", poisson("_draw", fraction)).drop("_draw")


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a one-based ``copy_no``."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return df.withColumn("copy_no", explode(copy_numbers)).drop("copies")


def sample_with_replacement(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample about ``fraction`` times the input rows with replacement, one output row per copy."""
    return explode_copies(with_copies(df, keys, fraction, seed))


def with_balanced_copies(
    df: DataFrame,
    keys: Sequence[str],
    strategy: str = "share",
    seed: int = SEED,
    labels: BinaryClasses | None = None,
) -> DataFrame:
    """Add ``copies``: 1 for label 1, and a count sampled with replacement for label 0.

    ``share`` samples at label 1's fraction of all rows, which yields slightly fewer negatives than
    positives. ``equal`` samples as many negatives as there are positives, and ``none`` keeps each
    row once. Pass precomputed counts as ``labels`` to avoid an extra scan.
    """
    if strategy not in BALANCING_STRATEGIES:
        raise ValueError(
            f"the strategy must be one of {BALANCING_STRATEGIES}, not {strategy!r}"
        )
    if strategy == "none":
        return df.withColumn("copies", lit(1))
    labels = labels or count_classes(df, "label")
    divisor = labels.n_rows if strategy == "share" else labels.n_zero
    sampled_df = with_copies(df, keys, labels.n_one / max(divisor, 1), seed)
    error = raise_error("only rows with label 0 or 1 can be rebalanced")
    copies = when(col("label") == 1, 1).when(col("label") == 0, col("copies"))
    return sampled_df.withColumn("copies", copies.otherwise(error))


def rebalance(
    df: DataFrame,
    keys: Sequence[str],
    strategy: str = "share",
    seed: int = SEED,
    labels: BinaryClasses | None = None,
) -> DataFrame:
    """Return all label 1 rows and a sample of the label 0 rows, selected in a single scan."""
    return explode_copies(with_balanced_copies(df, keys, strategy, seed, labels))


def with_permuted_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a ``permuted`` struct with the values of ``columns`` randomly permuted across rows.

    Rows are numbered in two independent random orders and joined on row number, so the
    permutation is global rather than per partition.
    """

    def add_random_position(side_df: DataFrame, salt: str) -> DataFrame:
        hashed_df = side_df.withColumn("_draw", key_hash(keys, salt, seed))
        return with_position(hashed_df, [], ["_draw", *keys], "_position").drop("_draw")

    df = materialize(df)
    permuted_df = add_random_position(
        df.select(*keys, struct(*columns).alias("permuted")), "donor"
    )
    return (
        add_random_position(df, "receiver")
        .join(permuted_df.drop(*keys), "_position")
        .drop("_position")
    )

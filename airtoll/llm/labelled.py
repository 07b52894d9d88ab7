"""Label validation and bounded sampling for fitting models and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, log2, xxhash64


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for each id whose 0/1 labels in ``label_col`` all agree."""
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    return (
        typed_labels.filter(isnotnull("doc_id") & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def filter_lowest_hashes(df: DataFrame, size: int, hash_col: Column) -> DataFrame:
    """Keep the rows with the lowest values of ``hash_col``, a 64-bit hash.

    Returns between ``size`` and about ``2 * size`` rows, or all rows if there are fewer.
    """
    bucket = ceil(log2(hash_col.cast("double") + 2.0**63 + 1))
    n_rows = 0
    for bucket_id, count in sorted(df.groupBy(bucket).count().collect()):
        n_rows += count
        if n_rows >= size:
            return df.filter(bucket <= bucket_id)
    return df


def hash_sample(df: DataFrame, size: int, hash_col: Column | None = None) -> DataFrame:
    """Sample the ``size`` rows with the lowest hash, independent of file layout.

    All columns are hashed by default. A plain limit would send ``size`` rows from every partition
    to a single task, so the rows are counted and prefiltered first. This scans the input twice.
    """
    hash_col = xxhash64(*df.columns) if hash_col is None else hash_col
    return filter_lowest_hashes(df, size, hash_col).orderBy(hash_col).limit(size)

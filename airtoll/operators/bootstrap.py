"""Bootstrap confidence intervals for ROC AUC.

Each resample draws exactly n of a model's n rows with replacement. Sorted scores are bucketed at
fixed ranks; one multinomial sample allocates the n draws across buckets, and each bucket allocates
its draws across its scores. Resamples are never materialized: each bucket returns one partial
aggregate per resample.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    floor,
    isnotnull,
    lit,
    percentile,
    posexplode,
    sqrt,
    when,
)
from pyspark.sql.types import StructType

from airtoll.functions.draws import key_hash
from airtoll.operators.ordered import running_totals
from airtoll.operators.roc import (
    merge_score_intervals,
    model_hash,
    score_counts,
    auc_from_wins,
)
from airtoll.operators.score_runs import allocate_draws, bootstrap_bucket
from airtoll.schema import SEED
from airtoll.storage.folders import materialize

_PIECE_SCHEMA = "bucket bigint, n_positive array<bigint>, n_negative array<bigint>, wins array<double>"


def bootstrap_aucs(
    scored_df: DataFrame, groups: Sequence[str], n_resamples: int, seed: int = SEED
) -> DataFrame:
    """Compute label counts and ``auc`` per model and ``resample_no``; 0 is the original sample."""
    counts = score_counts(scored_df, groups).withColumn("rank", lit(1))
    # Balance the number of scores per bucket against the draw counts for all of a model's buckets.
    bucket_size = ceil(sqrt(n_resamples * col("rank_total")))
    scores = materialize(
        running_totals(counts, groups, ["score"], ["rank"]).select(
            *(*groups, "score", "n_positive", "n_negative"),
            model_hash(groups).alias("model_hash"),
            floor(col("rank_running") / bucket_size).alias("bucket"),
        )
    )
    bucket_keys = ["model_hash", "bucket"]
    allocations = (
        scores.groupBy(bucket_keys)
        .agg(F.sum(col("n_positive") + col("n_negative")).alias("n_rows"))
        .withColumn("seed", key_hash(["model_hash"], "buckets", seed))
        .groupBy("model_hash")
        .applyInArrow(
            lambda buckets: allocate_draws(buckets, n_resamples),
            "model_hash bigint, bucket bigint, draws array<bigint>",
        )
    )
    fields = [scores.schema[name] for name in groups] + StructType.fromDDL(
        _PIECE_SCHEMA
    ).fields
    resamples = posexplode(arrays_zip("n_positive", "n_negative", "wins"))
    bucket_stats = (
        scores.withColumn("seed", key_hash(bucket_keys, "scores", seed))
        .groupBy(bucket_keys)
        .cogroup(allocations.groupBy(bucket_keys))
        .applyInArrow(
            lambda bucket, draws: bootstrap_bucket(bucket, draws, groups),
            StructType(fields),
        )
        .select(*groups, "bucket", resamples.alias("resample_no", "piece"))
        .select(*groups, "bucket", "resample_no", "piece.*")
    )
    resample_stats = merge_score_intervals(
        bucket_stats, [*groups, "resample_no"], ["bucket"]
    )
    return resample_stats.withColumn("auc", auc_from_wins()).drop("wins")


def auc_confidence_interval(
    scored_df: DataFrame,
    groups: Sequence[str] = (),
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact ``auc`` and its percentile interval for each model with both labels.

    Single-class resamples are ignored. Sampling depends only on model, score and seed.
    """
    is_original = col("resample_no") == 0
    resampled_auc = when(~is_original, col("auc"))
    tail_probability = (1 - confidence) / 2
    return (
        bootstrap_aucs(scored_df, groups, n_resamples, seed)
        .groupBy(*groups)
        .agg(
            F.max(when(is_original, col("auc"))).alias("auc"),
            percentile(resampled_auc, tail_probability).alias("auc_low"),
            percentile(resampled_auc, 1 - tail_probability).alias("auc_high"),
        )
        .filter(isnotnull("auc"))
    )

"""ROC curves and AUC for multiple models at once.

Input rows need a ``label`` of 0 or 1 and a finite ``score``; other rows are skipped. The
``groups`` columns identify each model. Tied scores are first aggregated into one row of counts,
and each model's distinct scores are then range-partitioned, so neither heavy ties nor one very
large model overloads a single task.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airtoll.functions.numbers import is_binary, is_finite
from airtoll.operators import score_runs
from airtoll.operators.ordered import running_totals, preceding_sum

cloudpickle.register_pickle_by_value(score_runs)

_EXACT_INTEGER = "decimal(19, 0)"


def _filter_valid_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(is_binary("label") & is_finite("score"))


def score_counts(
    scored: DataFrame, groups: Sequence[str], extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count ``n_positive``, ``n_negative`` and any ``extra`` conditions per model and score."""
    conditions = {"n_positive": col("label") == 1, "n_negative": col("label") == 0}
    counts = [
        count_if(cond).alias(name)
        for name, cond in (conditions | (extra or {})).items()
    ]
    return _filter_valid_scores(scored).groupBy(*groups, "score").agg(*counts)


def model_hash(groups: Sequence[str]) -> Column:
    """Return a null-aware 64-bit hash of the group columns that identifies each model."""
    return xxhash64(lit("model"), *groups, *map(isnull, groups))


def merge_score_intervals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge a bounded number of consecutive score intervals into one per group.

    Each interval has ``n_positive``, ``n_negative`` and ``wins``, the number of concordant pairs
    (the positive row scores higher). Each positive also outranks all negatives in lower intervals.
    """
    lower_negatives = preceding_sum("n_negative", groups, order).cast("double")
    concordant_pairs = col("wins") + col("n_positive") * lower_negatives
    sums = [
        F.sum(name).alias(name)
        for name in ("n_positive", "n_negative", "wins", *extra_cols)
    ]
    return df.withColumn("wins", concordant_pairs).groupBy(*groups).agg(*sums)


def auc_from_wins() -> Column:
    """Return the AUC of a fully merged interval, or null if either label is absent."""
    return try_divide("wins", col("n_positive").cast("double") * col("n_negative"))


def _to_score_intervals(counts: DataFrame) -> DataFrame:
    return counts.withColumn("wins", col("n_positive") * 0.5 * col("n_negative"))


def auc_from_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Sum ``score_counts`` per model and add the exact ``auc``."""
    base_cols = (*groups, "score", "n_positive", "n_negative")
    extra_cols = [name for name in counts.columns if name not in base_cols]
    sorted_df = (
        counts.repartitionByRange(*groups, "score")
        .sortWithinPartitions(*groups, "score")
        .withColumn("model_hash", model_hash(groups))
    )
    sum_cols = ["n_positive", "n_negative", *extra_cols]
    schema = _to_score_intervals(counts.select(*groups, "score", *sum_cols)).schema
    intervals = sorted_df.mapInArrow(
        partial(score_runs.pieces, groups=groups, summed=sum_cols), schema
    )
    merged_df = merge_score_intervals(intervals, groups, ["score"], extra_cols)
    return merged_df.withColumn("auc", auc_from_wins()).drop("wins")


def roc_area(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute label counts and the exact, unbinned ``auc`` per model. Tied pairs count as 0.5."""
    return auc_from_counts(score_counts(scored, groups), groups)


def approximate_roc_area(
    scored: DataFrame, groups: Sequence[str] = (), n_points: int = 1000
) -> DataFrame:
    """Approximate ``roc_area``, shuffling only one quantile sketch per task, model and label.

    Each label's scores are summarized by ``n_points`` / 2 evenly spaced quantiles. This shifts
    their CDF by at most 1.5 / ``n_points``, including sketch error, so the AUC error is at most
    3 / ``n_points`` for any score distribution.
    """
    per_label = n_points // 2
    quantiles = expr(
        f"array({', '.join(f'{(k + 0.5) / per_label}D' for k in range(per_label))})"
    )
    sketches = (
        _filter_valid_scores(scored)
        .groupBy(*groups, "label")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("score", quantiles, 2 * n_points).alias("scores"),
        )
    )
    points = sketches.select("*", posexplode("scores").alias("point_no", "score"))

    def count_input_rows(label: int) -> Column:
        is_first_point = (col("label") == label) & (col("point_no") == 0)
        return F.sum(when(is_first_point, col("n_rows")).otherwise(0))

    counts = points.groupBy(*groups, "score").agg(
        count_if(col("label") == 1).alias("n_positive"),
        count_if(col("label") == 0).alias("n_negative"),
        count_input_rows(1).alias("all_positive"),
        count_input_rows(0).alias("all_negative"),
    )
    merged_df = merge_score_intervals(
        _to_score_intervals(counts), groups, ["score"], ["all_positive", "all_negative"]
    )
    return merged_df.select(
        *groups,
        col("all_positive").alias("n_positive"),
        col("all_negative").alias("n_negative"),
        auc_from_wins().alias("auc"),
    )


def _confusion_by_threshold(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    counts = score_counts(scored, groups)
    totals = running_totals(
        counts, groups, [desc("score")], ["n_positive", "n_negative"]
    )
    return totals.select(
        *groups,
        col("score").alias("threshold"),
        (col("n_negative_total") - col("n_negative_running")).alias("tn"),
        col("n_negative_running").alias("fp"),
        (col("n_positive_total") - col("n_positive_running")).alias("fn"),
        col("n_positive_running").alias("tp"),
    )


def roc_curve(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return one point on the ROC and precision-recall curves per model and distinct score."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return _confusion_by_threshold(scored, groups).select(
        *groups,
        "threshold",
        tp,
        fp,
        try_divide(tp, tp + fn).alias("tpr"),
        try_divide(fp, fp + tn).alias("fpr"),
        try_divide(tp, tp + fp).alias("ppv"),
    )


def best_threshold(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Find the highest threshold that maximizes balanced accuracy, per model with both labels."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))

    def multiply_exact(a: Column, b: Column) -> Column:
        return a.cast(_EXACT_INTEGER) * b.cast(_EXACT_INTEGER)

    # Balanced accuracy is 1/2 + determinant / (2 * positives * negatives), so the confusion matrix
    # determinant ranks thresholds using exact integer arithmetic.
    determinant = multiply_exact(tp, tn) - multiply_exact(fp, fn)
    best_df = (
        _confusion_by_threshold(scored, groups)
        .groupBy(*groups)
        .agg(
            F.max(
                struct(determinant.alias("merit"), "threshold", tn, fp, fn, tp)
            ).alias("best")
        )
    )
    balanced_accuracy = (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2
    return (
        best_df.select(*groups, "best.*")
        .withColumn("auc_hard", balanced_accuracy)
        .filter(isnotnull("auc_hard"))
        .drop("merit")
    )

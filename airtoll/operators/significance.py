"""DeLong's test for the difference in ROC AUC between two models on paired samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    isnotnull,
    least,
    max_by,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from airtoll.functions.numbers import is_binary, is_finite, zero_if_tiny
from airtoll.operators.joins import lookup_join
from airtoll.operators.metrics import STAGES
from airtoll.operators.ordered import running_totals
from airtoll.operators.panel import COUNTY_YEAR
from airtoll.operators.roc import score_counts
from airtoll.storage.folders import materialize

ZERO_TOLERANCE = 1e-12


def pair_stage_scores(scored_df: DataFrame) -> DataFrame:
    """Return ``label`` and each stage's latest score per study and county-year, if labels match."""

    def latest_value(column: str, stage: str) -> Column:
        return max_by(column, when(col("stage") == stage, col("score_id")))

    labels = [latest_value("label", stage) for stage in STAGES]
    return (
        scored_df.filter(
            isnotnull("county_id") & is_binary("label") & is_finite("score")
        )
        .groupBy("study", *COUNTY_YEAR)
        .agg(
            when(labels[0] == labels[1], labels[0]).alias("label"),
            *[latest_value("score", stage).alias(stage) for stage in STAGES],
        )
        .filter(isnotnull("label"))
    )


def _placement_values(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute DeLong placement values per stage and score, as an array indexed by label.

    A negative gets the fraction of positives scored above it, and a positive gets the fraction
    of negatives scored below it. Ties count as 0.5.
    """
    scores = df.unpivot([*groups, "label"], list(STAGES), "stage", "score")
    model_keys = [*groups, "stage"]
    counts = score_counts(scores, model_keys)

    def fraction_below(name: str) -> Column:
        return try_divide(col(f"{name}_running") - col(name) / 2, col(f"{name}_total"))

    by_label = array(1 - fraction_below("n_positive"), fraction_below("n_negative"))
    totals = running_totals(counts, model_keys, ["score"], ["n_positive", "n_negative"])
    return materialize(totals.select(*model_keys, "score", by_label.alias("by_label")))


def auc_difference(
    df: DataFrame, groups: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return both AUCs, the gain from ``baseline`` to ``tuned``, its standard error and z-score.

    Each input row has a ``label``, a score per stage, and ``keys`` that uniquely identify it in
    its group. Groups with fewer than two rows of either label are excluded.
    """
    df = materialize(df)
    placements = _placement_values(df, groups)
    for stage in STAGES:
        lookup = placements.filter(col("stage") == stage).drop("stage")
        joined = lookup_join(
            df, lookup.withColumnRenamed("score", stage), [*groups, stage], keys
        )
        df = joined.withColumn(stage, get("by_label", col("label").cast("int")))
        df = df.drop("by_label")

    label_masks = [col("label") == label for label in (0, 1)]
    delta = col("tuned") - col("baseline")
    variance = sum(
        try_divide(var_samp(when(m, delta)), count_if(m)) for m in label_masks
    )
    aucs = {stage: avg(when(label_masks[1], col(stage))) for stage in STAGES}
    return (
        df.groupBy(*groups)
        .agg(
            count_if(label_masks[1]).alias("n_positive"),
            count_if(label_masks[0]).alias("n_negative"),
            *[auc.alias(f"{stage}_auc") for stage, auc in aucs.items()],
            zero_if_tiny(aucs["tuned"] - aucs["baseline"], ZERO_TOLERANCE).alias(
                "auc_gain"
            ),
            zero_if_tiny(sqrt(variance), ZERO_TOLERANCE).alias("std_error"),
        )
        .filter(least("n_positive", "n_negative") >= 2)
        .withColumn("z_score", try_divide("auc_gain", "std_error"))
    )

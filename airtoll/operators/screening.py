"""How well each feature separates two classes on its own, without fitting a model.

Input rows have finite features and a ``label`` of 0 or 1. All results are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from airtoll.operators.ordered import running_totals
from airtoll.operators.profiling import with_every_feature
from airtoll.operators.roc import auc_from_counts, score_counts
from airtoll.schema import FEATURES
from airtoll.storage.folders import materialize

GAIN_TOLERANCE = 1e-12


def _value_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return score_counts(
        rows.unpivot("label", list(features), "feature", "score"), ["feature"]
    )


def single_feature_auc(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Per feature, the ROC area of its value as a score, and the same in its better direction."""
    counts = with_every_feature(_value_counts(rows, features), features).fillna(0)
    areas = auc_from_counts(counts, ["feature"])
    return areas.withColumn("best_direction_auc", greatest("auc", 1 - col("auc")))


def _gini(share: Column) -> Column:
    return 2 * share * (1 - share)


def _entropy(share: Column) -> Column:
    # The logarithm of 0 is null, which happens exactly for a pure side.
    return zeroifnull(-share * log2(share) - (1 - share) * log2(1 - share))


IMPURITIES = {"gini": _gini, "entropy": _entropy}


def _gain(impurity) -> Column:
    def weighted(n_positive: Column, n_rows: Column) -> Column:
        return n_rows * impurity(try_divide(n_positive, n_rows))

    n_left = col("n_left")
    n_right = col("n_right")
    positives = col("n_positive_total")
    left_positives = col("n_positive_running")
    sides = weighted(left_positives, n_left) + weighted(
        positives - left_positives, n_right
    )
    n_rows = n_left + n_right
    return when(n_right > 0, impurity(positives / n_rows) - sides / n_rows)


def best_splits(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature and impurity, the best of all midpoints between neighbouring distinct values.

    Gains within ``GAIN_TOLERANCE`` of the highest tie, and the lowest threshold wins.
    """
    counts = _value_counts(rows, features).select(
        "feature",
        col("score").alias("value"),
        "n_positive",
        (col("n_positive") + col("n_negative")).alias("n"),
    )
    sides = running_totals(
        counts, ["feature"], ["value"], ["n_positive", "n"]
    ).withColumns(
        {"n_left": col("n_running"), "n_right": col("n_total") - col("n_running")}
    )
    cut = ["feature", "value", "n_left", "n_right"]
    gains = [_gain(impurity).alias(name) for name, impurity in IMPURITIES.items()]
    cuts = materialize(sides.select(*cut, *gains)).unpivot(
        cut, list(IMPURITIES), "impurity", "gain"
    )

    # Both broadcast tables have one row per feature and impurity.
    key = ["feature", "impurity"]
    highest = cuts.groupBy(*key).agg(F.max("gain").alias("highest"))
    winners = (
        cuts.join(broadcast(highest), key)
        .filter(col("gain") >= col("highest") - GAIN_TOLERANCE)
        .groupBy(*key)
        .agg(F.min(struct("value", "gain", "n_left", "n_right")).alias("best"))
    )
    return (
        cuts.join(broadcast(winners), key)
        .filter(col("value") > col("best.value"))
        .groupBy(*key, "best")
        .agg(F.min("value").alias("next_value"))
        .select(
            *key,
            (col("best.value") / 2 + col("next_value") / 2).alias("threshold"),
            "best.gain",
            "best.n_left",
            "best.n_right",
        )
    )

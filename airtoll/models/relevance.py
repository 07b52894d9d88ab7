"""Recursive feature elimination, permutation importance and partial dependence for forests."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, explode, expr, inline, lit, when

from airtoll.models.forest import SMALL_FOREST, Forest, ForestSettings, fit_arranged
from airtoll.models.training import arrange_deterministically
from airtoll.operators.ordered import exact_quantiles
from airtoll.operators.profiling import feature_values
from airtoll.operators.roc import roc_area
from airtoll.operators.sampling import with_permuted_columns
from airtoll.schema import FEATURES, SEED
from airtoll.session import create_small_dataframe
from airtoll.storage.folders import materialize

_ELIMINATION_SCHEMA = (
    "round_no int, n_features int, features array<string>, importances array<double>, "
    "dropped string"
)


def eliminate_features(
    train_df: DataFrame,
    test_df: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = SMALL_FOREST,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Run recursive feature elimination, dropping the least important feature until none remain.

    Returns one row per fit with its test ``auc``. The test set does not affect what is dropped.
    """
    arranged_df = arrange_deterministically(train_df, keys, ["label", *features])
    test_df = materialize(test_df.select("label", *features))
    remaining, steps, scored = list(features), [], []
    while remaining:
        forest = fit_arranged(arranged_df, settings, remaining, seed=seed)
        step = len(steps) + 1
        scored.append(
            forest.score(test_df).select(lit(step).alias("round_no"), "label", "score")
        )
        steps.append(
            {
                "round_no": step,
                "n_features": len(forest.features),
                "features": forest.features,
                "importances": forest.importances,
                "dropped": remaining.pop(forest.ranked_indices()[-1]),
            }
        )
    aucs = roc_area(reduce(DataFrame.union, scored), ["round_no"]).select(
        "round_no", "auc"
    )
    return create_small_dataframe(
        train_df.sparkSession, steps, _ELIMINATION_SCHEMA
    ).join(aucs, "round_no", "left")


def _replace_feature(
    df: DataFrame, features: Sequence[str], replacement: Callable[[str], Column]
) -> DataFrame:
    """In each row, replace the value of the feature named in its ``feature`` column."""
    return df.withColumns(
        {
            name: when(col("feature") == name, replacement(name)).otherwise(col(name))
            for name in features
        }
    )


def permutation_importance(
    forest: Forest, test_df: DataFrame, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature alone is permuted across all rows.

    All features share one permutation, and all variants of a row are scored in a single pass.
    """
    features = forest.features
    permuted = with_permuted_columns(
        test_df.select(*keys, "label", *features), keys, features, seed
    )
    # An empty feature name marks the unpermuted baseline row.
    exploded = permuted.withColumn("feature", explode(lit(["", *features])))
    variants = _replace_feature(exploded, features, col("permuted").getField)
    aucs = dict(
        roc_area(forest.score(variants), ["feature"]).select("feature", "auc").collect()
    )
    rows = (
        {"feature": name, "base_auc": aucs.get(""), "shuffled_auc": aucs.get(name)}
        for name in features
    )
    auc_df = create_small_dataframe(
        test_df.sparkSession,
        rows,
        "feature string, base_auc double, shuffled_auc double",
    )
    return auc_df.withColumn("auc_drop", col("base_auc") - col("shuffled_auc"))


def partial_dependence(
    forest: Forest, df: DataFrame, percentiles: Sequence[int] = (10, 30, 50, 70, 90)
) -> DataFrame:
    """Compute the mean score over all rows with each feature in turn fixed at each percentile.

    Unlike feature importance, this shows the direction of an effect and the value where it starts.
    """
    features = forest.features
    fractions = {str(percentile): percentile / 100 for percentile in percentiles}
    quantiles = exact_quantiles(
        feature_values(df, [], features), ["feature"], "value", fractions
    )
    points = [
        f"struct('{row.feature}', {percentile}, {row[percentile]!r}D)"
        for row in quantiles.collect()
        for percentile in fractions
    ]
    grid = expr(f"array({', '.join(points)})").cast(
        "array<struct<feature: string, percentile: int, value: double>>"
    )
    variants = _replace_feature(
        df.select(*features, inline(grid)), features, lambda _: col("value")
    )
    by_point = forest.score(variants).groupBy("feature", "percentile", "value")
    return by_point.agg(avg("score").alias("mean_probability"))

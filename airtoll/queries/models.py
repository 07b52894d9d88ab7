"""Queries that train, apply and interpret models predicting mortality from air quality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from airtoll.functions.numbers import all_finite, is_binary
from airtoll.models import experiments, relevance
from airtoll.models.clusters import cluster_shares, pollutant_shares
from airtoll.models.forest import (
    LARGE_FOREST,
    SMALL_FOREST,
    fit_forest,
    fit_regression_forest,
)
from airtoll.models.linear import logistic_terms
from airtoll.models.nodes import explain, leaf_rules, node_table
from airtoll.models.saved import load_forest, save_forest
from airtoll.models.tuning import tune_forest
from airtoll.operators.labels import (
    BinaryClasses,
    count_classes,
    label_high_mortality,
    label_rarer_class,
    filter_trainable,
)
from airtoll.operators.panel import COUNTY_YEAR, long_panel, tier_by_limits
from airtoll.operators.sampling import (
    is_test,
    train_test_split,
    with_balanced_copies,
    with_split,
)
from airtoll.plans import publishing
from airtoll.schema import CAUSES, FEATURES
from airtoll.sources.tables import OBSERVATION_KEY, read_table
from airtoll.storage.folders import materialize, run_folder
from airtoll.storage.reports import write_ranking

BACKTEST_CUT_YEARS = (1994, 1999, 2004, 2009)

# Inclusive upper bounds of the low and middle cardiovascular mortality tiers.
TIER_LIMITS = (275.0, 325.0)


def _load_high_mortality_labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    return label_high_mortality(
        filter_trainable(read_table(spark, sf_dir, "air_observations"))
    )


def _load_minority_class_labelled(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, BinaryClasses]:
    return label_rarer_class(
        filter_trainable(read_table(spark, sf_dir, "air_observations"))
    )


def _load_panel(spark: SparkSession, sf_dir: str, *causes: str) -> DataFrame:
    observations = read_table(spark, sf_dir, "air_observations")
    return long_panel(
        observations, read_table(spark, sf_dir, "mortality_rates"), causes=causes
    )


def _probability() -> Column:
    return col("score").alias("probability")


def score_gini_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the small forest and score the 30% holdout set."""
    df, _ = _load_minority_class_labelled(spark, sf_dir)
    df = with_split(df, OBSERVATION_KEY, 0.7)
    forest = fit_forest(df.filter(~is_test()), OBSERVATION_KEY, SMALL_FOREST)
    return forest.score(df, only=is_test()).select(
        "obs_id", "label", "side", "raw_score", _probability(), "prediction"
    )


def score_balanced_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the large forest on undersampled training data and score the full 20% holdout set."""
    df, _ = _load_minority_class_labelled(spark, sf_dir)
    df = with_split(df, OBSERVATION_KEY, 0.8)
    fit_result = experiments.fit_rebalanced(df.filter(~is_test()), OBSERVATION_KEY)
    weighted_df = with_balanced_copies(df, OBSERVATION_KEY, labels=fit_result.before)
    copies = when(is_test(), 0).otherwise(col("copies")).alias("copies")
    return fit_result.forest.score(weighted_df, only=is_test()).select(
        "obs_id", "label", "side", copies, _probability(), "prediction"
    )


def rank_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by importance in the small forest and save the ranking by index and by name."""
    forest = fit_forest(
        _load_high_mortality_labelled(spark, sf_dir), OBSERVATION_KEY, SMALL_FOREST
    )
    ranking = forest.ranking(spark)
    output_dir = run_folder(spark, "ranking")
    write_ranking(ranking, f"{output_dir}/by_index", by="feature_index")
    write_ranking(ranking, f"{output_dir}/by_name", by="feature")
    return ranking


def forest_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every split and leaf node of the small forest so its rules can be inspected."""
    df, _ = _load_minority_class_labelled(spark, sf_dir)
    return node_table(spark, fit_forest(df, OBSERVATION_KEY, SMALL_FOREST)).selectExpr(
        *("tree_no", "node_no", "depth"),
        *(
            "label_counts[0] AS n_negative",
            "label_counts[1] AS n_positive",
            "prediction",
        ),
        *("feature", "threshold", "left_node", "right_node", "gain"),
    )


def saved_forest_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload the rebalanced forest, then return each leaf's decision rule and coverage."""
    df, classes = _load_minority_class_labelled(spark, sf_dir)
    forest = experiments.fit_rebalanced(
        df, OBSERVATION_KEY, classes=classes.by_label
    ).forest
    if forest.model is None:
        return leaf_rules(forest, df)
    output_dir = run_folder(spark, "rules")
    return publishing.list_saved_forest(
        save_forest(spark, forest, f"{output_dir}/model"), df, output_dir
    )


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feature contributions to the small forest's probability per complete county-year."""
    df = _load_high_mortality_labelled(spark, sf_dir)
    is_explainable = all_finite(FEATURES) & lit(count_classes(df).has_both)
    complete_df = read_table(spark, sf_dir, "air_observations").filter(is_explainable)
    return explain(fit_forest(df, OBSERVATION_KEY, SMALL_FOREST), complete_df).select(
        "obs_id", *COUNTY_YEAR, "base_probability", "probability", "contributions"
    )


def publish_tuned_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune leaf size and features per split by 10-fold CV; publish and apply the best model."""
    df = read_table(spark, sf_dir, "air_observations")
    output_dir = run_folder(spark, "tuned")
    candidates = publishing.publish_tuned_model(
        df, f"{output_dir}/model", f"{output_dir}/scores"
    )
    return candidates.drop("max_bins", "max_depth", "num_trees", "impurity")


def cross_validate_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 10-fold CV AUCs for 16 hyperparameter combinations; refit and save the best forest."""
    df, classes = _load_minority_class_labelled(spark, sf_dir)
    cv_result = tune_forest(df, OBSERVATION_KEY, classes=classes.by_label)
    if cv_result.n_rows > 0:
        save_forest(spark, cv_result.winner, run_folder(spark, "best-forest"))
    return cv_result.table(spark).drop("min_leaf_rows", "feature_subset")


def compare_balancing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit one forest per class balancing strategy and evaluate each on the same test set."""
    df, _ = _load_minority_class_labelled(spark, sf_dir)
    train, test = train_test_split(df, OBSERVATION_KEY, 0.8)
    return experiments.compare_balancing(train, test, OBSERVATION_KEY)


def score_with_saved_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload a forest, then score all complete county-years, labelled or not."""
    model_dir = run_folder(spark, "forest")
    labelled_df = _load_high_mortality_labelled(spark, sf_dir)
    save_forest(
        spark, fit_forest(labelled_df, OBSERVATION_KEY, LARGE_FOREST), model_dir
    )

    complete_df = read_table(spark, sf_dir, "air_observations").filter(
        all_finite(FEATURES)
    )
    is_labelled = coalesce(is_binary("mortalityclass"), lit(False)).alias("is_labelled")
    scored_df = load_forest(spark, model_dir).score(complete_df)
    return scored_df.select(
        "obs_id", *COUNTY_YEAR, is_labelled, _probability(), "predicted_class"
    )


def forest_per_cause(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a high-mortality classifier per cause and report performance and feature importance."""
    return experiments.forest_per_cause(_load_panel(spark, sf_dir, *CAUSES))


def multiclass_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict low, middle or high cardiovascular mortality for a 20% holdout of county-years."""
    panel = materialize(_load_panel(spark, sf_dir, "cardiovascular"))
    df = with_split(
        panel.withColumn("label", tier_by_limits(TIER_LIMITS)), COUNTY_YEAR, 0.8
    )
    tiers = range(len(TIER_LIMITS) + 1)
    forest = fit_forest(df.filter(~is_test()), COUNTY_YEAR, LARGE_FOREST, classes=tiers)
    return forest.score(df, only=is_test()).select(
        *COUNTY_YEAR,
        col("label").alias("tier"),
        "side",
        "probabilities",
        col("prediction").cast("int"),
    )


def mortality_rate_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the respiratory mortality rate for a 20% holdout of county-years."""
    df = with_split(
        materialize(_load_panel(spark, sf_dir, "respiratory")), COUNTY_YEAR, 0.8
    )
    forest = fit_regression_forest(df.filter(~is_test()), COUNTY_YEAR, "mortality_rate")
    return forest.predict(df, only=is_test()).select(
        *COUNTY_YEAR,
        "mortality_rate",
        "side",
        col("prediction").alias("predicted_rate"),
    )


def backtest_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each observation from 1995 to 2014 with a forest trained only on earlier years."""
    df = _load_high_mortality_labelled(spark, sf_dir)
    scored_df = experiments.backtest(df, OBSERVATION_KEY, BACKTEST_CUT_YEARS)
    return scored_df.select("obs_id", "yr", "mortalityclass", "cut_yr", _probability())


def eliminate_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the small forest at each step of recursive feature elimination."""
    train, test = train_test_split(
        _load_high_mortality_labelled(spark, sf_dir), OBSERVATION_KEY, 0.7
    )
    return relevance.eliminate_features(train, test, OBSERVATION_KEY)


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the drop in the small forest's holdout AUC when each feature is permuted."""
    df = _load_high_mortality_labelled(spark, sf_dir)
    train, test = train_test_split(df, OBSERVATION_KEY, 0.7)
    forest = fit_forest(train, OBSERVATION_KEY, SMALL_FOREST)
    importances = relevance.permutation_importance(forest, test, OBSERVATION_KEY)
    n_rows = lit(df.count()).cast("long").alias("n_rows")
    return importances.select("feature", n_rows, "base_auc", "shuffled_auc", "auc_drop")


def partial_dependence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-feature partial dependence of the small forest's high-mortality probability."""
    df = _load_high_mortality_labelled(spark, sf_dir)
    return relevance.partial_dependence(
        fit_forest(df, OBSERVATION_KEY, SMALL_FOREST), df
    )


def logistic_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression on the mortality class and return its signed coefficients."""
    return logistic_terms(_load_high_mortality_labelled(spark, sf_dir), OBSERVATION_KEY)


def cluster_air_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group counties into four clusters by their share of days per dominant pollutant."""
    return cluster_shares(
        pollutant_shares(read_table(spark, sf_dir, "air_observations"))
    )

"""Random forest hyperparameters, training and scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    greatest,
    lit,
    rint,
    try_divide,
    when,
)

from airtoll.functions.control import pushdown_barrier
from airtoll.models.estimators import ForestClassifier, ForestRegressor
from airtoll.models.training import arrange_deterministically
from airtoll.operators.features import feature_vector
from airtoll.schema import FEATURES, SEED
from airtoll.session import create_small_dataframe

SETTINGS_SCHEMA = (
    "max_bins int, max_depth int, num_trees int, impurity string, min_leaf_rows int, "
    "feature_subset string"
)
RANKING_SCHEMA = "feature string, feature_index int, importance double, rank_no int"

# Internal column names avoid collisions with input columns; empty names disable unused outputs.
PRIVATE_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "rawPredictionCol": "_raw",
    "probabilityCol": "",
    "predictionCol": "",
    "leafCol": "_leaves",
}

# From this depth on, caching node ids is cheaper than traversing the tree again at each level.
_DEEP = 5


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``min_leaf_rows`` counts rows after bootstrap sampling.

    ``feature_subset`` sets how many random features each split considers: ``auto`` (the square
    root of the total for classification), ``all``, ``onethird``, ``log2``, a count or a fraction.
    """

    impurity: str
    max_depth: int
    num_trees: int
    max_bins: int = 32
    min_leaf_rows: int = 1
    feature_subset: str = "auto"

    def parameters(self, seed: int) -> dict:
        """Return the settings as keyword arguments for an MLlib random forest estimator."""
        return {
            "impurity": self.impurity,
            "maxDepth": self.max_depth,
            "numTrees": self.num_trees,
            "maxBins": self.max_bins,
            "minInstancesPerNode": self.min_leaf_rows,
            "featureSubsetStrategy": self.feature_subset,
            "seed": seed,
            "featuresCol": "_features",
            "cacheNodeIds": self.max_depth >= _DEEP,
            "checkpointInterval": -1,
        }


SMALL_FOREST = ForestSettings("gini", max_depth=3, num_trees=20)
LARGE_FOREST = ForestSettings("entropy", max_depth=8, num_trees=80)
RATE_FOREST = ForestSettings("variance", max_depth=8, num_trees=80)


def _apply_model(
    model: Transformer,
    df: DataFrame,
    features: Sequence[str],
    only: Column | bool,
    output: Column,
    name: str,
) -> DataFrame:
    """Add the model's ``output`` as column ``name`` where ``only`` is true, and null elsewhere.

    Projecting the condition as its own column makes it wrap the model call in the query plan, so
    inference is skipped for the other rows.
    """
    inputs = df.select(
        "*", lit(only).alias("_only"), feature_vector(features, "_features")
    )
    return model.transform(inputs).select(
        *df.columns, when(col("_only"), output).alias(name)
    )


@dataclass(frozen=True)
class Forest:
    """A fitted classifier with its feature order and ``classes``, the class value of each label.

    ``model`` is None if the training set was empty, in which case all scores are null.
    """

    model: RandomForestClassificationModel | None
    settings: ForestSettings
    features: tuple[str, ...]
    classes: tuple[float, ...]

    def score(self, df: DataFrame, only: Column | bool = True) -> DataFrame:
        """Score a batch or streaming DataFrame with finite features.

        Adds ``raw_score`` (the sum of per-tree probabilities of label 1), ``score`` (their mean
        over all trees), ``probabilities`` by label, ``prediction`` (the most probable label, the
        lowest on ties) and ``predicted_class``. Rows that do not satisfy ``only`` get nulls.
        """
        if self.model is None:
            votes_df = df.withColumn("_votes", lit(None).cast("array<double>"))
        else:
            raw_prediction = vector_to_array(col("_raw"))
            raw_df = _apply_model(
                self.model, df, self.features, only, raw_prediction, "_tally"
            )
            votes_df = raw_df.withColumn("_votes", pushdown_barrier("_tally"))
        votes = col("_votes")
        if len(self.classes) == 2:
            score = votes[1] / self.settings.num_trees
            probs = [1 - score, score]
            prediction = (score > 0.5).cast("int")
        else:
            # Each tree's votes sum to 1, unless its bootstrap sample was empty.
            label_votes = [votes[label] for label in range(len(self.classes))]
            probs = [try_divide(vote, rint(sum(label_votes))) for vote in label_votes]
            prediction = array_position(array(*probs), greatest(*probs)).cast("int") - 1
        probability_array = when(votes.isNotNull(), array(*probs))
        return votes_df.select(
            *df.columns,
            votes[1].alias("raw_score"),
            probs[1].alias("score"),
            probability_array.alias("probabilities"),
            prediction.cast("double").alias("prediction"),
            get(lit(list(self.classes)), prediction).alias("predicted_class"),
        )

    def with_leaves(self, df: DataFrame) -> DataFrame:
        """Add ``leaves``: the row's leaf index in each tree, numbered left to right from 0."""
        if self.model is None:
            return df.withColumn("leaves", lit(None).cast("array<int>"))
        leaves = vector_to_array(col("_leaves")).cast("array<int>")
        return _apply_model(self.model, df, self.features, True, leaves, "leaves")

    @cached_property
    def importances(self) -> list[float]:
        """Normalised impurity-based feature importances; all 0 if no tree has a split."""
        if self.model is None:
            return [0.0] * len(self.features)
        return self.model.featureImportances.toArray().tolist()

    def ranked_indices(self) -> list[int]:
        """Return feature indices by descending importance; ties keep feature order."""
        return sorted(range(len(self.features)), key=lambda i: -self.importances[i])

    def ranking(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its index, importance and rank."""
        rows = (
            {
                "feature": self.features[i],
                "feature_index": i,
                "importance": self.importances[i],
                "rank_no": rank_no,
            }
            for rank_no, i in enumerate(self.ranked_indices(), start=1)
        )
        return create_small_dataframe(spark, rows, RANKING_SCHEMA)

    def describe(self) -> str:
        """Return a one-line model summary for reports."""
        settings = ", ".join(
            f"{name}={value}" for name, value in asdict(self.settings).items()
        )
        shape = f"{len(self.features)} features and {len(self.classes)} classes"
        return f"random forest of {shape} ({settings})"


def example_columns(features: Sequence[str], n_classes: int = 2) -> list[Column]:
    """Build the feature vector and label columns for training a classifier."""
    # Declare the class count so every class gets a vote, even if absent from the training set.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    label = col("label").cast("double").alias("_label", metadata=label_metadata)
    return [feature_vector(features, "_features"), label]


def fit_examples(
    examples: DataFrame,
    settings: ForestSettings,
    features: Sequence[str] = FEATURES,
    classes: Sequence[float] = (0.0, 1.0),
    seed: int = SEED,
) -> Forest:
    """Fit a classifier on the ``example_columns`` of ``arrange_deterministically`` output."""
    model = None
    if not examples.isEmpty():
        classifier = ForestClassifier(
            labelCol="_label", rawPredictionCol="_raw", **settings.parameters(seed)
        )
        model = classifier.fit(examples)
        model.setProbabilityCol("").setPredictionCol("").setLeafCol("_leaves")
    return Forest(model, settings, tuple(features), tuple(map(float, classes)))


def fit_arranged(
    train_df: DataFrame,
    settings: ForestSettings,
    features: Sequence[str] = FEATURES,
    classes: Sequence[float] = (0.0, 1.0),
    seed: int = SEED,
) -> Forest:
    """Fit a classifier on the output of ``arrange_deterministically``, or a subset of it."""
    examples = train_df.select(example_columns(features, len(classes)))
    return fit_examples(examples, settings, features, classes, seed)


def fit_forest(
    df: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings,
    features: Sequence[str] = FEATURES,
    classes: Sequence[float] = (0.0, 1.0),
    seed: int = SEED,
) -> Forest:
    """Fit a classifier on rows with finite features and a ``label`` that indexes ``classes``.

    ``keys`` must uniquely identify each row.
    """
    train_df = arrange_deterministically(df, keys, ["label", *features])
    return fit_arranged(train_df, settings, features, classes, seed)


@dataclass(frozen=True)
class RegressionForest:
    """A fitted random forest regressor. ``model`` is None if the training set was empty."""

    model: RandomForestRegressionModel | None
    features: tuple[str, ...]

    def predict(self, df: DataFrame, only: Column | bool = True) -> DataFrame:
        """Add ``prediction`` to rows with finite features; null unless ``only`` is true."""
        if self.model is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        return _apply_model(
            self.model, df, self.features, only, col("prediction"), "prediction"
        )


def fit_regression_forest(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    settings: ForestSettings = RATE_FOREST,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> RegressionForest:
    """Fit a random forest regressor on the ``target`` column, minimising squared error."""
    train_df = arrange_deterministically(df, keys, [target, *features])
    model = None
    if not train_df.isEmpty():
        regressor = ForestRegressor(labelCol=target, **settings.parameters(seed))
        model = regressor.fit(
            train_df.select(feature_vector(features, "_features"), target)
        )
    return RegressionForest(model, tuple(features))

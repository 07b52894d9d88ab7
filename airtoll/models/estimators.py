"""MLlib random forest estimators whose models create their Python tree wrappers lazily.

PySpark discovers a new model's params by reading every attribute that is not a plain property.
That includes ``trees``, which costs about sixty JVM calls per tree. These calls hold Python's
lock and block concurrent fits.
"""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor


class _ClassificationModel(RandomForestClassificationModel):
    @property
    def trees(self):
        return super().trees


class _RegressionModel(RandomForestRegressionModel):
    @property
    def trees(self):
        return super().trees


class ForestClassifier(RandomForestClassifier):
    """Random forest classifier whose model loads ``trees`` lazily."""

    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _ClassificationModel(java_model)


class ForestRegressor(RandomForestRegressor):
    """Random forest regressor whose model loads ``trees`` lazily."""

    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _RegressionModel(java_model)

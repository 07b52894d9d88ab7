"""Logistic regression baseline whose signed coefficients show the direction of each effect."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from airtoll.models.training import arrange_deterministically
from airtoll.operators.features import feature_vector
from airtoll.operators.profiling import measure_scaling
from airtoll.schema import FEATURES
from airtoll.session import create_small_dataframe

_TERMS_SCHEMA = "term string, center double, spread double, coefficient double"


def logistic_terms(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = FEATURES,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression of a 0/1 ``label`` on standardised features.

    Minimises the mean log loss plus ``l2_penalty`` times the sum of squared coefficients.
    Returns one row per feature and one for the intercept. A constant feature has spread and
    coefficient 0. The result is empty unless both labels are present.
    """
    scaling = measure_scaling(df, ["label", *features])
    if scaling.spread["label"] == 0:
        return create_small_dataframe(df.sparkSession, [], _TERMS_SCHEMA)

    train_df = arrange_deterministically(df, keys, ["label", *features])
    standardised = scaling.standardise(train_df, features).select(
        "label", feature_vector(features)
    )
    # MLlib scales the L2 term by 1/2, so double the penalty to compensate.
    regression = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-6, maxIter=500
    )
    model = regression.fit(standardised)
    terms = [
        {
            "term": f,
            "center": scaling.center[f],
            "spread": scaling.spread[f],
            "coefficient": coef,
        }
        for f, coef in zip(features, model.coefficients.toArray().tolist(), strict=True)
    ]
    intercept = {"term": "intercept", "coefficient": model.intercept}
    return create_small_dataframe(df.sparkSession, [*terms, intercept], _TERMS_SCHEMA)

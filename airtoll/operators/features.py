"""Feature vector assembly and categorical indexing."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string, raise_error, when

from airtoll.functions.control import first_matching_key
from airtoll.functions.numbers import all_finite, is_finite
from airtoll.schema import FEATURES


def feature_vector(
    features: Sequence[str] = FEATURES, output_col: str = "features"
) -> Column:
    """Build a dense MLlib vector, with size metadata so MLlib need not infer it from the data."""
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(array(*features)).alias(output_col, metadata=metadata)


def assemble_features(
    df: DataFrame, features: Sequence[str] = FEATURES, strict: bool = False
) -> DataFrame:
    """Keep rows whose features are all finite and add an unscaled ``features`` array.

    No values are imputed. With ``strict``, an invalid row fails the query with an error that names
    the non-finite feature.
    """
    is_valid = all_finite(features)
    if strict:
        invalid_feature = first_matching_key(
            {name: ~is_finite(name) for name in features}
        )
        error = raise_error(format_string("feature %s is not finite", invalid_feature))
        is_valid = when(is_valid, True).otherwise(error)
    return df.filter(is_valid).withColumn("features", array(*features))


def index_categorical(
    df: DataFrame, columns: Sequence[str], max_categories: int = 2
) -> tuple[DataFrame, dict[str, dict[float, int]]]:
    """Assemble ``features``, encoding low-cardinality columns as category indices.

    Zero maps to index 0 if present, and the other values follow in ascending order. Returns the
    rows whose columns are all finite, and a value-to-index mapping for each encoded column.
    """
    valid_df = df.filter(all_finite(columns))
    categories = {}
    if not valid_df.isEmpty():
        # Add zero to normalize -0.0 to 0.0; the indexer would treat them as distinct values.
        values_df = valid_df.selectExpr(
            *[f"`{name}` + 0D AS `{name}`" for name in columns]
        )
        indexer = VectorIndexer(maxCategories=max_categories, inputCol="features")
        category_maps = indexer.fit(
            values_df.select(feature_vector(columns))
        ).categoryMaps
        categories = {columns[i]: dict(indices) for i, indices in category_maps.items()}

    def encode(name: str) -> Column:
        if name not in categories:
            return col(name)
        return first_matching_key(
            {float(i): col(name) == v for v, i in categories[name].items()}
        )

    return valid_df.withColumn("features", array(*map(encode, columns))), categories

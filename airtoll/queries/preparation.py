"""Training data preparation: feature vectors, labels, splits, folds and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from airtoll.operators import features, labels, sampling
from airtoll.queries.sql_parts import FEATURE_LIST, FEATURES_FINITE
from airtoll.schema import FEATURES
from airtoll.sources.tables import OBSERVATION_KEY, read_table

INDEXED_COLUMNS = (*FEATURES, "urbancode", "certified")


def _read_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "air_observations")


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the 15 features of each complete observation into an array."""
    assembled_df = features.assemble_features(_read_observations(spark, sf_dir))
    return assembled_df.select("obs_id", "mortalityclass", "features")


FEATURE_VECTORS_SQL = f"""
    SELECT obs_id, mortalityclass, [{FEATURE_LIST}] AS features
    FROM air_observations WHERE {FEATURES_FINITE}
"""


def index_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each observation's class as a label index, ordered by descending frequency."""
    observations = _read_observations(spark, sf_dir)
    label_mapping = labels.build_label_mapping(observations)
    labelled_df = labels.attach_labels(observations, label_mapping, OBSERVATION_KEY)
    return labelled_df.select("obs_id", "mortalityclass", "label")


INDEXED_LABELS_SQL = """
    SELECT obs_id, mortalityclass,
        (dense_rank() OVER (ORDER BY n DESC, (mortalityclass + 0.0)::VARCHAR) - 1)::DOUBLE AS label
    FROM (
        SELECT *, count(*) OVER (PARTITION BY mortalityclass) AS n
        FROM air_observations WHERE isfinite(mortalityclass)
    )
"""


def index_categorical_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble features and county flags, indexing columns with at most two distinct values."""
    indexed_df, categories = features.index_categorical(
        _read_observations(spark, sf_dir), INDEXED_COLUMNS
    )
    return indexed_df.select(
        "obs_id", "features", lit(len(categories)).alias("n_categorical")
    )


def _category_index_sql(name: str) -> str:
    first_category = f"(SELECT if(bool_or({name} = 0), 0, min({name})) FROM complete)"
    return (
        f"if({_is_categorical_sql(name)}, ({name} <> {first_category})::DOUBLE, {name})"
    )


def _is_categorical_sql(name: str) -> str:
    return f"(SELECT count(DISTINCT {name}) <= 2 FROM complete)"


INDEXED_FEATURES_SQL = f"""
    WITH complete AS (
        SELECT * FROM air_observations
        WHERE {FEATURES_FINITE} AND isfinite(urbancode) AND isfinite(certified)
    )
    SELECT obs_id, [{", ".join(map(_category_index_sql, INDEXED_COLUMNS))}] AS features,
        {" + ".join(f"{_is_categorical_sql(name)}::INT" for name in INDEXED_COLUMNS)}
            AS n_categorical
    FROM complete
"""


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each observation to train or test in deterministic 70/30 and 80/20 splits."""
    df = _read_observations(spark, sf_dir).select("obs_id", "yr", "mortalityclass")
    df = sampling.with_split(df, OBSERVATION_KEY, 0.7, name="side_70")
    return sampling.with_split(df, OBSERVATION_KEY, 0.8, name="side_80")


def split_by_county(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split 70/30 by county so that no county appears in both the training and test sets."""
    df = _read_observations(spark, sf_dir).select("obs_id", "county_id", "yr")
    return sampling.with_split(df.filter(isnotnull("county_id")), ["county_id"], 0.7)


def assign_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each labelled observation to one of ten cross-validation folds."""
    labelled_df, _ = labels.label_rarer_class(
        labels.filter_trainable(_read_observations(spark, sf_dir))
    )
    return sampling.with_fold(
        labelled_df.select("obs_id", "yr", "label"), OBSERVATION_KEY
    )


def sample_with_replacement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a deterministic sample with replacement, about half the size of the input."""
    sample_df = sampling.sample_with_replacement(
        _read_observations(spark, sf_dir), OBSERVATION_KEY, 0.5
    )
    return sample_df.select("obs_id", "copy_no", "county_id", "yr")


def rebalance_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep all minority rows and undersample the majority at a rate equal to the minority share."""
    labelled_df, class_counts = labels.label_rarer_class(
        labels.filter_trainable(_read_observations(spark, sf_dir))
    )
    balanced_df = sampling.rebalance(
        labelled_df, OBSERVATION_KEY, labels=class_counts.as_labels()
    )
    return balanced_df.select("obs_id", "copy_no", "label")

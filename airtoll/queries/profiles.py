"""Data profiling queries for the observations, overall and by mortality class."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from airtoll.operators import drift, labels, profiling, screening
from airtoll.queries.sql_parts import (
    FEATURE_LIST,
    FEATURES_FINITE,
    TRAINABLE_OBSERVATIONS_SQL,
    feature_values_sql,
    roc_auc_sql,
)
from airtoll.schema import FEATURES
from airtoll.sources.tables import read_table
from airtoll.storage.folders import materialize, run_folder
from airtoll.storage.reports import write_class_profile

LAST_MORTALITY_YEAR = 2014


def _read_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "air_observations")


def class_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and save mean air quality per mortality class, using SQL on the ``air`` view."""
    profile = materialize(
        profiling.class_profile(_read_observations(spark, sf_dir), view="air")
    )
    write_class_profile(profile, run_folder(spark, "profile"))
    return profile


CLASS_PROFILE_SQL = """
    SELECT mortalityclass,
        avg(gooddays) FILTER (isfinite(gooddays)) AS avggood,
        avg(unhealthydays) FILTER (isfinite(unhealthydays)) AS avgunhealthy,
        avg(maxaqi) FILTER (isfinite(maxaqi)) AS avgmaxaqi
    FROM air_observations WHERE isfinite(mortalityclass) GROUP BY mortalityclass
"""


def class_feature_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of each feature per mortality class."""
    return profiling.class_means(_read_observations(spark, sf_dir))


CLASS_FEATURE_MEANS_SQL = f"""
    SELECT mortalityclass, feature,
        count(*) FILTER (isfinite(v)) AS n_values, avg(v) FILTER (isfinite(v)) AS mean_value
    FROM ({feature_values_sql("air_observations")})
    WHERE isfinite(mortalityclass) GROUP BY mortalityclass, feature
"""


def describe_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's count, missing count, mean, standard deviation and range."""
    return profiling.describe(_read_observations(spark, sf_dir))


FEATURE_SUMMARIES_SQL = f"""
    SELECT feature, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
        stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
    FROM (
        SELECT feature, CASE WHEN isfinite(v) THEN v END AS x
        FROM ({feature_values_sql("air_observations")})
    ) GROUP BY feature
"""


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both class counts and the minority share used for undersampling."""
    return labels.class_balance(
        labels.filter_trainable(_read_observations(spark, sf_dir))
    )


CLASS_BALANCE_SQL = f"""
    SELECT (ones <= zeros)::DOUBLE AS positive_class,
        greatest(zeros, ones) AS n_negative, least(zeros, ones) AS n_positive,
        zeros + ones AS n_rows, n_positive / nullif(n_rows, 0) AS minority_share,
        n_positive / nullif(n_negative, 0) AS equal_fraction
    FROM (
        SELECT count(*) FILTER (mortalityclass = 0) AS zeros,
            count(*) FILTER (mortalityclass = 1) AS ones
        FROM ({TRAINABLE_OBSERVATIONS_SQL})
    )
"""


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 observations, ordered by ``obs_id``."""
    columns = ["obs_id", "county_id", "yr", "mortalityclass", *FEATURES]
    return profiling.preview(
        _read_observations(spark, sf_dir).select(columns), ["obs_id"]
    )


FIRST_OBSERVATIONS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY obs_id))::INT AS row_no,
        obs_id, county_id, yr, mortalityclass, {FEATURE_LIST}
    FROM air_observations ORDER BY obs_id LIMIT 20
"""


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise feature correlations; correlated features share importance in rankings."""
    return profiling.correlations(_read_observations(spark, sf_dir))


FEATURE_CORRELATIONS_SQL = (
    f"WITH complete AS (SELECT * FROM air_observations WHERE {FEATURES_FINITE})"
    + " UNION ALL ".join(f"""
        SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
                AS correlation
        FROM complete
        """ for a, b in combinations(FEATURES, 2))
)


def single_feature_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC as a model-free check on importance rankings."""
    labelled_df, _ = labels.label_rarer_class(
        labels.filter_trainable(_read_observations(spark, sf_dir))
    )
    return screening.single_feature_auc(labelled_df)


SINGLE_FEATURE_AUC_SQL = f"""
    WITH labelled AS (
        SELECT *, (mortalityclass = (avg(mortalityclass) OVER () <= 0.5)::INT)::INT AS label
        FROM ({TRAINABLE_OBSERVATIONS_SQL})
    ), scores AS (SELECT feature, label, v AS score FROM ({feature_values_sql("labelled")}))
    SELECT *, greatest(auc, 1 - auc) AS best_direction_auc
    FROM ({roc_auc_sql("SELECT * FROM scores", "feature")})
"""


def best_split_per_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each feature's best split threshold by Gini impurity and by entropy."""
    trainable_df = labels.filter_trainable(_read_observations(spark, sf_dir))
    return screening.best_splits(labels.label_high_mortality(trainable_df))


def _gain_sql(impurity_template: str) -> str:
    def impurity_sql(share: str) -> str:
        return f"(CASE WHEN {share} IN (0, 1) THEN 0 ELSE {impurity_template.format(p=share)} END)"

    weighted_impurity = (
        f"n_left * {impurity_sql('p_left')} + n_right * {impurity_sql('p_right')}"
    )
    return f"{impurity_sql('p_all')} - ({weighted_impurity}) / (n_left + n_right)"


BEST_SPLITS_SQL = f"""
    WITH usable AS ({TRAINABLE_OBSERVATIONS_SQL}), counts AS (
        SELECT feature, v, count(*) AS n, sum(mortalityclass) AS ones
        FROM ({feature_values_sql("usable")}) GROUP BY feature, v
    ), cuts AS (
        SELECT feature, (v + lead(v) OVER below) / 2 AS threshold,
            (sum(n) OVER below)::BIGINT AS n_left, (sum(n) OVER above)::BIGINT AS n_right,
            sum(ones) OVER below / sum(n) OVER below AS p_left,
            sum(ones) OVER above / sum(n) OVER above AS p_right,
            sum(ones) OVER whole / sum(n) OVER whole AS p_all
        FROM counts
        WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY v),
            above AS (
                PARTITION BY feature ORDER BY v ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        QUALIFY threshold IS NOT NULL
    ), gains AS (
        SELECT *, 'gini' AS impurity, {_gain_sql("2 * {p} * (1 - {p})")} AS gain FROM cuts
        UNION ALL
        SELECT *, 'entropy', {_gain_sql("-{p} * log2({p}) - (1 - {p}) * log2(1 - {p})")} FROM cuts
    ), best AS (
        SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY feature, impurity) - 1e-12
    )
    SELECT feature, impurity, threshold, gain, n_left, n_right FROM best
    QUALIFY row_number() OVER (PARTITION BY feature, impurity ORDER BY threshold) = 1
"""


def approx_feature_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate edges for 32 equal-frequency bins per feature."""
    return profiling.equal_frequency_edges(_read_observations(spark, sf_dir))


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature drift in years without mortality data, relative to the training years."""
    return drift.feature_drift(_read_observations(spark, sf_dir), LAST_MORTALITY_YEAR)


FEATURE_DRIFT_SQL = f"""
    WITH known AS (
        SELECT feature, yr, v FROM ({feature_values_sql("air_observations")}) WHERE isfinite(v)
    ), compared AS (
        SELECT later.feature, later.yr, v, (known.yr <> later.yr)::INT AS in_base
        FROM (SELECT DISTINCT feature, yr FROM known WHERE yr > {LAST_MORTALITY_YEAR}) later
        JOIN known ON known.feature = later.feature
        WHERE known.yr <= {LAST_MORTALITY_YEAR} OR known.yr = later.yr
    ), ranked AS (
        SELECT *,
            sum(in_base) OVER up_to / sum(in_base) OVER whole
                - sum(1 - in_base) OVER up_to / sum(1 - in_base) OVER whole AS gap,
            min(if(in_base = 1, v, NULL)) OVER whole AS lowest,
            max(if(in_base = 1, v, NULL)) OVER whole AS highest
        FROM compared
        WINDOW whole AS (PARTITION BY feature, yr), up_to AS (PARTITION BY feature, yr ORDER BY v)
    )
    SELECT feature, yr,
        count(*) FILTER (in_base = 1) AS n_base, count(*) FILTER (in_base = 0) AS n_values,
        avg(v) FILTER (in_base = 1) AS base_mean, avg(v) FILTER (in_base = 0) AS mean_value,
        max(abs(gap)) AS ks_distance, count(*) FILTER (v < lowest OR v > highest) AS n_outside
    FROM ranked WHERE lowest IS NOT NULL GROUP BY feature, yr
"""

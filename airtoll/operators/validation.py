"""Data quality checks run on the observation table before training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, when

from airtoll.functions.numbers import all_finite, is_binary, row_sum
from airtoll.operators.joins import lookup_join
from airtoll.schema import FEATURES, POLLUTANT_DAYS, RATING_DAYS
from airtoll.storage.folders import materialize

DAYS_IN_LEAP_YEAR = 366
DAY_TOTAL_TOLERANCE = 0.001


def _find_value_problems(observations: DataFrame) -> DataFrame:
    with_totals = observations.withColumns(
        {"is_complete": all_finite(FEATURES), "rated_days": row_sum(RATING_DAYS)}
    )
    is_complete = col("is_complete")
    rated_days = col("rated_days")
    totals_differ = F.abs(rated_days - row_sum(POLLUTANT_DAYS)) > DAY_TOTAL_TOLERANCE
    is_aqi_ordered = col("ninetypercentileaqi").between(col("medianaqi"), col("maxaqi"))
    checks = {
        "missing_feature": ~is_complete,
        "bad_class": ~is_binary("mortalityclass"),
        "negative": is_complete & (least(*FEATURES) < 0),
        "day_total": is_complete & ((rated_days > DAYS_IN_LEAP_YEAR) | totals_differ),
        "aqi_order": is_complete & ~is_aqi_ordered,
    }
    problems = array(*[when(failed, problem) for problem, failed in checks.items()])
    return with_totals.select("obs_id", explode(problems).alias("problem")).dropna()


def find_observation_problems(
    observations: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return one (``obs_id``, ``problem``) row for each check that an observation fails.

    - ``missing_feature``: a feature is not finite.
    - ``bad_class``: the class is neither null, 0 nor 1.
    - ``unknown_county``: the county is null or missing from ``counties``.
    - ``repeated_key``: another row has the same county and year.

    Only for rows whose features are all finite:

    - ``negative``: a feature is below 0.
    - ``day_total``: total days by rating exceed 366, or differ from total days by pollutant.
    - ``aqi_order``: the 90th percentile AQI is below the median or above the maximum.
    """
    key_cols = ["county_id", "yr"]
    keys_df = observations.select("obs_id", *key_cols)
    duplicate_keys = (
        keys_df.groupBy(*key_cols).count().filter(col("count") > 1).select(key_cols)
    )
    duplicates = lookup_join(
        keys_df, materialize(duplicate_keys), key_cols, ["obs_id"], "semi"
    )
    orphans = lookup_join(
        keys_df, counties.select("county_id"), ["county_id"], ["obs_id"], "anti"
    )
    return (
        _find_value_problems(observations)
        .union(orphans.select("obs_id", lit("unknown_county")))
        .union(duplicates.select("obs_id", lit("repeated_key")))
    )

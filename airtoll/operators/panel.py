"""Build the county-year panel by joining the latest air quality data and mortality rates.

Both sides are deduplicated to one row per key before the join, so duplicates cause neither
fan-out nor join key skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from airtoll.functions.numbers import all_finite, finite_or_null, is_finite
from airtoll.operators.joins import lookup_join
from airtoll.operators.latest import get_latest_records
from airtoll.operators.ordered import exact_quantiles
from airtoll.schema import CAUSE_CUTOFFS, CAUSES, FEATURES
from airtoll.storage.folders import materialize

COUNTY_YEAR = ("county_id", "yr")
RATE_KEY = (*COUNTY_YEAR, "cause")
RELEASE_ORDER = ("published_at", "record_id")


def current_observations(
    observations: DataFrame, finite: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the most recently loaded observation for each county-year.

    It is dropped if any column in ``finite`` is non-finite, with no fallback to an older one.
    """
    valid_df = observations.filter(isnotnull("county_id")).select(
        *COUNTY_YEAR, "obs_id", *FEATURES
    )
    latest_df = get_latest_records(valid_df, COUNTY_YEAR, ["obs_id"])
    return latest_df.filter(all_finite(finite)) if finite else latest_df


def current_rates(releases: DataFrame) -> DataFrame:
    """Return the latest published rate per county, year and cause; non-finite means retracted."""
    versions = releases.select(*RATE_KEY, *RELEASE_ORDER, "mortality_rate")
    latest_df = get_latest_records(versions, RATE_KEY, RELEASE_ORDER)
    return latest_df.filter(is_finite("mortality_rate")).drop(*RELEASE_ORDER)


def rates_by_county_year(releases: DataFrame, causes: Sequence[str]) -> DataFrame:
    """Pivot the ``current_rates`` of the given causes into one ``rates`` array per county-year.

    Missing rates are null. Listing the causes allows releases to be aggregated on the join key,
    which saves a shuffle.
    """
    release = struct(*RELEASE_ORDER, finite_or_null("mortality_rate").alias("rate"))
    rates = [F.max(when(col("cause") == cause, release))["rate"] for cause in causes]
    filtered_releases = releases.filter(col("cause").isin(*causes))
    return filtered_releases.groupBy(*COUNTY_YEAR).agg(array(*rates).alias("rates"))


def explode_rates(df: DataFrame, causes: Sequence[str]) -> DataFrame:
    """Explode the ``rates`` array into rows of ``cause`` and nullable ``mortality_rate``."""
    entries = [
        struct(lit(cause).alias("cause"), get("rates", i).alias("mortality_rate"))
        for i, cause in enumerate(causes)
    ]
    return df.select(*df.drop("rates").columns, inline(array(*entries)))


def long_panel(
    observations: DataFrame,
    releases: DataFrame,
    finite: Sequence[str] = FEATURES,
    causes: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join air data to rates, one row per county, year and cause (all causes by default)."""
    air_df = current_observations(observations, finite)
    if causes is None:
        return air_df.join(current_rates(releases), list(COUNTY_YEAR))
    joined_df = air_df.join(rates_by_county_year(releases, causes), list(COUNTY_YEAR))
    return explode_rates(joined_df, causes).filter(isnotnull("mortality_rate"))


def wide_panel(
    observations: DataFrame, releases: DataFrame, causes: Sequence[str] = CAUSES
) -> DataFrame:
    """Return one row per county-year that has air data and any rate, with a column per cause."""
    rate_cols = {f"{cause}_rate": get("rates", i) for i, cause in enumerate(causes)}
    rates = rates_by_county_year(releases, causes).withColumns(rate_cols).drop("rates")
    air_df = current_observations(observations, finite=())
    return air_df.join(rates.dropna("all", subset=list(rate_cols)), list(COUNTY_YEAR))


def unmatched_county_years(
    observations: DataFrame, releases: DataFrame, causes: Sequence[str] = CAUSES
) -> DataFrame:
    """Return county-years the panel join drops, per cause; ``lacks`` names the missing side."""
    air_df = observations.filter(isnotnull("county_id")).select(*COUNTY_YEAR).distinct()
    rates = rates_by_county_year(releases, causes)
    joined_df = air_df.withColumn("has_air", lit(True)).join(
        rates, list(COUNTY_YEAR), "full"
    )
    missing_side = when(col("has_air"), "mortality").otherwise("air")
    return (
        explode_rates(joined_df, causes)
        .filter(isnull("has_air") != isnull("mortality_rate"))
        .select("cause", *COUNTY_YEAR, missing_side.alias("lacks"))
    )


def class_by_cutoff(cutoffs: Mapping[str, float] = CAUSE_CUTOFFS) -> Column:
    """Return 1 where ``mortality_rate`` exceeds the cutoff for the row's ``cause``, else 0."""
    lookup = map_from_arrays(
        lit(list(cutoffs)), lit([float(c) for c in cutoffs.values()])
    )
    return (col("mortality_rate") > try_element_at(lookup, col("cause"))).cast("double")


def tier_by_limits(thresholds: Sequence[float]) -> Column:
    """Return the tier: the number of thresholds that ``mortality_rate`` exceeds, starting at 0."""
    return sum(
        (col("mortality_rate") > threshold).cast("int") for threshold in thresholds
    )


def class_by_quantile(rates: DataFrame, quantile: float) -> DataFrame:
    """Add ``cutoff``, an exact quantile of the rates per cause and year, and ``mortalityclass``."""
    group_cols = ["cause", "yr"]
    rates = materialize(rates)
    cutoffs = materialize(
        exact_quantiles(rates, group_cols, "mortality_rate", {"cutoff": quantile})
    )
    is_high = col("mortality_rate") > col("cutoff")
    return lookup_join(
        rates, cutoffs, group_cols, row_id=["county_id"], how="inner"
    ).select(*rates.columns, "cutoff", is_high.cast("double").alias("mortalityclass"))

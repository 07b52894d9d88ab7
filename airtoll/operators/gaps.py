"""Gap filling for yearly time series. Each county has one row per year, so windows stay small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    explode,
    expr,
    sequence,
    struct,
    when,
    zip_with,
)

from airtoll.functions.numbers import is_finite, zero_if_tiny
from airtoll.schema import FEATURES

ZERO_TOLERANCE = 1e-9

_BY_YEAR = "OVER (PARTITION BY county_id ORDER BY yr)"


def _with_nearest_values(county_years: DataFrame, features: Sequence[str]) -> DataFrame:
    """Find each feature's nearest finite values at or ``before`` a row and strictly ``after`` it.

    The same values bound the missing years that follow the row, through ``until``. A task buffers
    everything it sorts, so rows are sorted once, before the extra columns are added, and all
    windows reuse that ordering.
    """
    points = {
        f"point_{i}": when(is_finite(name), struct("yr", col(name).alias("value")))
        for i, name in enumerate(features)
    }

    def find_nearest(window_fn: str) -> Column:
        return array(
            *[expr(f"{window_fn}({name}) IGNORE NULLS {_BY_YEAR}") for name in points]
        )

    return (
        county_years.select("county_id", "yr", "obs_id", *features)
        .repartition("county_id")
        .sortWithinPartitions("county_id", "yr")
        .withColumns(points)
        .select(
            *("county_id", "yr", "obs_id"),
            expr(f"coalesce(lead(yr) {_BY_YEAR} - 1, yr)").alias("until"),
            find_nearest("last").alias("before"),
            find_nearest("lead").alias("after"),
        )
    )


def _with_missing_years(df: DataFrame) -> DataFrame:
    """Explode each row into one per year through ``until``; added rows have a null ``obs_id``."""
    return df.select("*", explode(sequence("yr", "until")).alias("each_yr")).select(
        "county_id",
        col("each_yr").alias("yr"),
        when(col("each_yr") == col("yr"), col("obs_id")).alias("obs_id"),
        "before",
        "after",
    )


def fill_gaps(county_years: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return a row with a ``features`` array for every year from a county's first to its last.

    Missing or non-finite values are linearly interpolated between the county's nearest finite
    values, or set to null if either side has none. ``n_filled`` counts the interpolated values and
    ``n_missing`` counts the nulls.
    """

    def is_observed(before: Column) -> Column:
        return before["yr"] == col("yr")

    def interpolate(before: Column, after: Column) -> Column:
        fraction = (col("yr") - before["yr"]) / (after["yr"] - before["yr"])
        interpolated = before["value"] + fraction * (after["value"] - before["value"])
        fill_value = zero_if_tiny(interpolated, ZERO_TOLERANCE)
        return when(is_observed(before), before["value"]).otherwise(fill_value)

    n_observed = array_size(F.filter("before", is_observed))
    n_non_null = array_size(array_compact("features"))
    return (
        _with_missing_years(_with_nearest_values(county_years, features))
        .withColumn("features", zip_with("before", "after", interpolate))
        .withColumns(
            {
                "n_filled": n_non_null - n_observed,
                "n_missing": len(features) - n_non_null,
            }
        )
        .drop("before", "after")
    )

"""Air quality and mortality analysis over time and by geographic area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    regr_slope,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from airtoll.functions.numbers import row_sum, has_multiple_values, zero_if_tiny
from airtoll.operators.ordered import running_totals
from airtoll.operators.profiling import feature_values
from airtoll.schema import BAD_DAYS, FEATURES

SLOPE_TOLERANCE = 1e-9
PEOPLE_PER_RATE = 100_000


def rate_correlations(
    panel: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the mortality rate's correlation and slope per cause and feature of a long panel."""
    rate = "mortality_rate"
    covariance = when(has_multiple_values(rate), covar_pop("value", rate)).otherwise(
        0.0
    )
    slope = when(has_multiple_values("value"), try_divide(covariance, var_pop("value")))
    stddev_ratio = sqrt(try_divide(var_pop("value"), var_pop(rate)))
    correlation = when(has_multiple_values(rate), slope * stddev_ratio)
    return (
        feature_values(panel, ["cause", rate], features)
        .groupBy("cause", "feature")
        .agg(
            count("*").alias("n_rows"),
            correlation.alias("correlation"),
            slope.alias("slope"),
        )
    )


def within_county_slopes(
    panel: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Regress the mortality rate on each feature per cause, with county fixed effects.

    Using only within-county variation controls for time-invariant differences between counties,
    such as age or income. The slope is null if the feature is constant within every county.
    """
    n_years = count("*")
    # Shuffling a county's few yearly rows is cheaper than shuffling partial aggregates per feature.
    by_county = panel.repartition("cause", "county_id")
    county_stats = (
        feature_values(by_county, ["cause", "county_id", "mortality_rate"], features)
        .groupBy("cause", "county_id", "feature")
        .agg(
            n_years.alias("n_years"),
            when(
                has_multiple_values("value"),
                n_years * covar_pop("value", "mortality_rate"),
            ).alias("xy"),
            when(has_multiple_values("value"), n_years * var_pop("value")).alias("xx"),
        )
    )
    return county_stats.groupBy("cause", "feature").agg(
        count("*").alias("n_counties"),
        F.sum("n_years").alias("n_rows"),
        try_divide(F.sum("xy"), F.sum("xx")).alias("slope"),
    )


def lagged_exposure(county_years: DataFrame, n_years: int = 5) -> DataFrame:
    """Aggregate air quality over the preceding ``n_years`` calendar years, without filling gaps.

    Expects one row per county-year, so window partitions stay small regardless of table size.
    """
    county_window = Window.partitionBy("county_id").orderBy(col("yr").cast("long"))
    lookback_window = county_window.rangeBetween(-n_years, -1)
    return county_years.select(
        "county_id",
        "yr",
        count("*").over(lookback_window).cast("int").alias("n_years"),
        F.max("medianaqi")
        .over(county_window.rangeBetween(-1, -1))
        .alias("previous_medianaqi"),
        avg("medianaqi").over(lookback_window).alias("mean_medianaqi"),
        F.sum(row_sum(BAD_DAYS)).over(lookback_window).alias("bad_days"),
    )


def area_rollup(panel: DataFrame, counties: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up population-weighted median AQI and mortality rate per cause and year.

    The panel is aggregated once by state; regional and national totals reuse the state aggregates.
    """
    population = col("population")
    state_totals = (
        panel.join(counties.filter(population > 0), "county_id")
        .groupBy("cause", "yr", "state_id")
        .agg(
            count("*").alias("n_counties"),
            F.sum(population).alias("population"),
            F.sum(population * col("medianaqi")).alias("weighted_aqi"),
            F.sum(population * col("mortality_rate")).alias("weighted_rate"),
        )
    )
    area_by_level = map_from_arrays(
        lit(["state", "region", "nation"]),
        array("state_name", "region_name", lit("all")),
    )
    return (
        state_totals.join(states, "state_id")
        .select("*", explode(area_by_level).alias("area_level", "area_name"))
        .groupBy("cause", "yr", "area_level", "area_name")
        .agg(
            F.sum("n_counties").alias("n_counties"),
            F.sum(population).alias("population"),
            (F.sum("weighted_aqi") / F.sum(population)).alias("mean_medianaqi"),
            (F.sum("weighted_rate") / F.sum(population)).alias("mean_rate"),
        )
    )


def deaths_by_exposure(
    panel: DataFrame, counties: DataFrame, n_bands: int = 5
) -> DataFrame:
    """Compute observed and expected deaths per cause and median AQI band.

    Expected deaths use the mortality rates of the lowest AQI band. Bands are exact quantiles
    within each cause and year, and ties share a band. Rows are pre-aggregated by value, so neither
    ties nor a large year cause task skew.
    """
    population = col("population")
    keys = ["cause", "yr"]
    sums = [
        F.sum(name).alias(name)
        for name in ("n_rows", "person_years", "exposure", "deaths")
    ]
    totals_by_aqi = (
        panel.join(counties.filter(population > 0), "county_id")
        .groupBy(*keys, "medianaqi")
        .agg(
            count("*").alias("n_rows"),
            F.sum(population).alias("person_years"),
            F.sum(population * col("medianaqi")).alias("exposure"),
            F.sum(population * col("mortality_rate") / PEOPLE_PER_RATE).alias("deaths"),
        )
    )
    band = expr(f"int(1 + {n_bands} * (n_rows_running - n_rows) div n_rows_total)")
    base_rate = when(col("band") == 1, col("deaths") / col("person_years"))
    return (
        running_totals(totals_by_aqi, keys, ["medianaqi"], ["n_rows"])
        .groupBy(*keys, band.alias("band"))
        .agg(*sums)
        .withColumn(
            "expected",
            col("person_years") * F.max(base_rate).over(Window.partitionBy(keys)),
        )
        .groupBy("cause", "band")
        .agg(*sums, F.sum("expected").alias("expected_deaths"))
        .select(
            *("cause", "band", "n_rows", "person_years"),
            (col("exposure") / col("person_years")).alias("mean_medianaqi"),
            *("deaths", "expected_deaths"),
            try_divide("deaths", "expected_deaths").alias("mortality_ratio"),
        )
    )


def county_trends(panel: DataFrame) -> DataFrame:
    """Compute yearly median AQI and mortality rate slopes per county and cause with 2+ years."""

    def yearly_slope(column: str) -> Column:
        return zero_if_tiny(regr_slope(column, "yr"), SLOPE_TOLERANCE)

    return (
        panel.groupBy("county_id", "cause")
        .agg(
            count("*").cast("int").alias("n_years"),
            F.min("yr").alias("first_yr"),
            F.max("yr").alias("last_yr"),
            yearly_slope("medianaqi").alias("aqi_slope"),
            yearly_slope("mortality_rate").alias("rate_slope"),
        )
        .filter(col("n_years") >= 2)
    )


def worst_counties(
    county_years: DataFrame, counties: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each year's ``top_n`` counties by bad days, breaking ties by highest AQI, then id.

    Spark applies the rank filter in every task before the shuffle, so each year's window partition
    receives only the local top N from each task.
    """
    window = Window.partitionBy("yr").orderBy(
        desc("bad_days"), desc("maxaqi"), "county_id"
    )
    top_counties = (
        county_years.select(
            "yr", "county_id", row_sum(BAD_DAYS).alias("bad_days"), "maxaqi"
        )
        .withColumn("rank_no", row_number().over(window))
        .filter(col("rank_no") <= top_n)
    )
    return top_counties.join(counties, "county_id", "left").select(
        "yr", "rank_no", "county_id", "county_name", "bad_days", "maxaqi"
    )

"""Queries on mortality rates and their association with air quality by county and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtoll.operators import exposure, gaps, panel
from airtoll.plans.mortality import merge_releases
from airtoll.queries.sql_parts import (
    CURRENT_OBSERVATIONS_SQL,
    CURRENT_RATES_SQL,
    FEATURE_LIST,
    FEATURES_FINITE,
    feature_values_sql,
)
from airtoll.schema import CAUSES, FEATURES, STUDY_YEARS
from airtoll.sources.tables import read_table
from airtoll.storage.folders import run_folder, write_table

FIRST_LOAD_AT = "2010-01-01 00:00:00"

LONG_PANEL_SQL = f"""
    SELECT * FROM ({CURRENT_OBSERVATIONS_SQL}) JOIN ({CURRENT_RATES_SQL}) USING (county_id, yr)
"""


def _load_observations_and_rates(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    observations = read_table(spark, sf_dir, "air_observations")
    return observations, read_table(spark, sf_dir, "mortality_rates")


def upsert_mortality_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert later releases into the pre-2010 rate table and report each row's merge outcome."""
    releases = read_table(spark, sf_dir, "mortality_rates")
    output_dir = run_folder(spark, "rates")
    is_initial = col("published_at") < lit(FIRST_LOAD_AT).cast("timestamp_ntz")
    merge_releases(releases.filter(is_initial), output_dir)
    return merge_releases(releases.filter(~is_initial), output_dir)


MERGED_RATES_SQL = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (ORDER BY published_at, record_id) AS age FROM mortality_rates
    ), stored AS (
        SELECT * FROM ranked WHERE published_at < TIMESTAMP '{FIRST_LOAD_AT}'
        QUALIFY row_number() OVER (PARTITION BY county_id, yr, cause ORDER BY age DESC) = 1
    ), merged AS (
        SELECT * FROM ranked
        QUALIFY row_number() OVER (PARTITION BY county_id, yr, cause ORDER BY age DESC) = 1
    )
    SELECT county_id, yr, cause, m.record_id,
        CASE WHEN isfinite(m.mortality_rate) THEN m.mortality_rate END AS mortality_rate,
        CASE WHEN s.record_id IS NULL THEN 'inserted'
            WHEN s.record_id <> m.record_id THEN 'updated' ELSE 'kept' END AS outcome,
        CASE WHEN outcome = 'updated' AND isfinite(s.mortality_rate) THEN s.mortality_rate END
            AS previous_rate
    FROM merged m LEFT JOIN stored s USING (county_id, yr, cause)
"""


def join_mortality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the wide panel of air quality and three mortality rates per county-year."""
    return write_table(
        panel.wide_panel(*_load_observations_and_rates(spark, sf_dir)),
        run_folder(spark, "panel"),
    )


WIDE_PANEL_SQL = f"""
    SELECT county_id, yr, obs_id, {FEATURE_LIST},
        {", ".join(f"max(mortality_rate) FILTER (cause = '{c}') AS {c}_rate" for c in CAUSES)}
    FROM ({LONG_PANEL_SQL}) WHERE cause IN {CAUSES} GROUP BY ALL
"""


def unmatched_county_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return county-years that have air quality data or a mortality rate, but not both."""
    return panel.unmatched_county_years(*_load_observations_and_rates(spark, sf_dir))


UNMATCHED_COUNTY_YEARS_SQL = f"""
    WITH air AS (
        SELECT unnest({list(CAUSES)}) AS cause, county_id, yr FROM ({CURRENT_OBSERVATIONS_SQL})
    ), rates AS (
        SELECT cause, county_id, yr FROM ({CURRENT_RATES_SQL}) WHERE cause IN {CAUSES}
    )
    SELECT *, 'mortality' AS lacks FROM (SELECT * FROM air EXCEPT SELECT * FROM rates)
    UNION ALL SELECT *, 'air' FROM (SELECT * FROM rates EXCEPT SELECT * FROM air)
"""


def derive_mortality_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify current rates as high (above the 75th percentile for the cause and year) or low."""
    rates = panel.current_rates(read_table(spark, sf_dir, "mortality_rates"))
    return panel.class_by_quantile(rates, 0.75)


MORTALITY_CLASSES_SQL = f"""
    SELECT county_id, yr, cause, mortality_rate, cutoff,
        (mortality_rate > cutoff)::DOUBLE AS mortalityclass
    FROM (
        SELECT *,
            min(mortality_rate) FILTER (covered >= 0.75) OVER (PARTITION BY cause, yr) AS cutoff
        FROM (
            SELECT *, cume_dist() OVER (PARTITION BY cause, yr ORDER BY mortality_rate) AS covered
            FROM ({CURRENT_RATES_SQL})
        )
    )
"""


def air_mortality_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation between each feature and the mortality rate for each cause."""
    return exposure.rate_correlations(
        panel.long_panel(*_load_observations_and_rates(spark, sf_dir))
    )


RATE_CORRELATIONS_SQL = f"""
    WITH joined AS (SELECT * FROM ({LONG_PANEL_SQL}) WHERE {FEATURES_FINITE})
    SELECT cause, feature, count(*) AS n_rows,
        CASE WHEN min(v) < max(v) AND min(mortality_rate) < max(mortality_rate)
            THEN corr(mortality_rate, v) END AS correlation,
        CASE WHEN min(v) < max(v) THEN regr_slope(mortality_rate, v) END AS slope
    FROM ({feature_values_sql("joined")}) GROUP BY cause, feature
"""


def within_county_slopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress each mortality rate on each feature with county fixed effects."""
    return exposure.within_county_slopes(
        panel.long_panel(*_load_observations_and_rates(spark, sf_dir))
    )


WITHIN_COUNTY_SLOPES_SQL = f"""
    WITH joined AS (SELECT * FROM ({LONG_PANEL_SQL}) WHERE {FEATURES_FINITE})
    SELECT cause, feature, count(DISTINCT county_id) AS n_counties, count(*) AS n_rows,
        sum(x * y) / sum(x * x) AS slope
    FROM (
        SELECT cause, feature, county_id, mortality_rate - avg(mortality_rate) OVER own AS y,
            CASE WHEN min(v) OVER own < max(v) OVER own THEN v - avg(v) OVER own END AS x
        FROM ({feature_values_sql("joined")})
        WINDOW own AS (PARTITION BY cause, feature, county_id)
    ) GROUP BY cause, feature
"""


def lagged_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the previous five years of exposure per county-year, as mortality lags exposure."""
    observations = read_table(spark, sf_dir, "air_observations")
    return exposure.lagged_exposure(panel.current_observations(observations))


LAGGED_EXPOSURE_SQL = f"""
    WITH years AS (SELECT * FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE {FEATURES_FINITE})
    SELECT y.county_id, y.yr, count(h.yr)::INT AS n_years,
        max(h.medianaqi) FILTER (h.yr = y.yr - 1) AS previous_medianaqi,
        avg(h.medianaqi) AS mean_medianaqi,
        sum(h.unhealthydays + h.veryunhealthydays + h.hazardousdays) AS bad_days
    FROM years y
    LEFT JOIN years h ON h.county_id = y.county_id AND h.yr BETWEEN y.yr - 5 AND y.yr - 1
    GROUP BY y.county_id, y.yr
"""


def state_year_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up annual population-weighted AQI and mortality by state, region and nation."""
    panel_df = panel.long_panel(
        *_load_observations_and_rates(spark, sf_dir), finite=["medianaqi"]
    )
    counties = read_table(spark, sf_dir, "counties")
    states = read_table(spark, sf_dir, "states")
    return exposure.area_rollup(panel_df, counties, states)


AREA_ROLLUP_SQL = f"""
    SELECT cause, yr,
        CASE WHEN state_name IS NOT NULL THEN 'state'
            WHEN region_name IS NOT NULL THEN 'region' ELSE 'nation' END AS area_level,
        coalesce(state_name, region_name, 'all') AS area_name,
        count(*) AS n_counties, sum(c.population)::BIGINT AS population,
        sum(c.population * medianaqi) / sum(c.population) AS mean_medianaqi,
        sum(c.population * mortality_rate) / sum(c.population) AS mean_rate
    FROM ({LONG_PANEL_SQL}) JOIN counties c USING (county_id) JOIN states USING (state_id)
    WHERE isfinite(medianaqi) AND c.population > 0
    GROUP BY GROUPING SETS ((cause, yr, state_name), (cause, yr, region_name), (cause, yr))
"""


def county_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute annual linear trends in median AQI and mortality for each county and cause."""
    panel_df = panel.long_panel(
        *_load_observations_and_rates(spark, sf_dir), finite=["medianaqi"]
    )
    return exposure.county_trends(panel_df)


COUNTY_TRENDS_SQL = f"""
    SELECT county_id, cause, n_years, first_yr, last_yr,
        if(abs(aqi) < 1e-9, 0, aqi) AS aqi_slope, if(abs(rate) < 1e-9, 0, rate) AS rate_slope
    FROM (
        SELECT county_id, cause, count(*)::INT AS n_years, min(yr) AS first_yr, max(yr) AS last_yr,
            regr_slope(medianaqi, yr) AS aqi, regr_slope(mortality_rate, yr) AS rate
        FROM ({LONG_PANEL_SQL}) WHERE isfinite(medianaqi) GROUP BY county_id, cause
    ) WHERE n_years >= 2
"""


def worst_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten counties with the most unhealthy days in each year."""
    county_years = panel.current_observations(
        read_table(spark, sf_dir, "air_observations")
    )
    return exposure.worst_counties(county_years, read_table(spark, sf_dir, "counties"))


WORST_COUNTIES_SQL = f"""
    SELECT yr, (row_number() OVER worst_first)::INT AS rank_no, county_id, county_name, bad_days,
        maxaqi
    FROM (
        SELECT *, unhealthydays + veryunhealthydays + hazardousdays AS bad_days
        FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE {FEATURES_FINITE}
    ) LEFT JOIN counties USING (county_id)
    WINDOW worst_first AS (PARTITION BY yr ORDER BY bad_days DESC, maxaqi DESC, county_id)
    QUALIFY rank_no <= 10
"""


def mortality_by_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare deaths in each AQI quintile with those expected at the lowest quintile's rates."""
    panel_df = panel.long_panel(
        *_load_observations_and_rates(spark, sf_dir), finite=["medianaqi"]
    )
    return exposure.deaths_by_exposure(panel_df, read_table(spark, sf_dir, "counties"))


DEATHS_BY_EXPOSURE_SQL = f"""
    WITH banded AS (
        SELECT *, (1 + 5 * (rank() OVER (PARTITION BY cause, yr ORDER BY medianaqi) - 1)
            // count(*) OVER (PARTITION BY cause, yr))::INT AS band
        FROM ({LONG_PANEL_SQL}) JOIN counties USING (county_id)
        WHERE isfinite(medianaqi) AND population > 0
    ), cleanest AS (
        SELECT cause, yr, sum(mortality_rate * population) / sum(population) AS clean_rate
        FROM banded WHERE band = 1 GROUP BY cause, yr
    )
    SELECT cause, band, count(*) AS n_rows, sum(population)::BIGINT AS person_years,
        sum(medianaqi * population) / sum(population) AS mean_medianaqi,
        sum(mortality_rate * population / 100000) AS deaths,
        sum(clean_rate * population / 100000) AS expected_deaths,
        deaths / nullif(expected_deaths, 0) AS mortality_ratio
    FROM banded JOIN cleanest USING (cause, yr) GROUP BY cause, band
"""


def fill_panel_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolate each county's missing annual features so that joins drop fewer rows."""
    observations = read_table(spark, sf_dir, "air_observations")
    study_period_df = observations.filter(
        col("yr").between(STUDY_YEARS[0], STUDY_YEARS[-1])
    )
    return gaps.fill_gaps(panel.current_observations(study_period_df, finite=()))


FILLED_SERIES_SQL = f"""
    WITH air AS (
        SELECT * FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE yr BETWEEN 1980 AND 2019
    ), known AS (
        SELECT county_id, yr AS known_yr, feature, v FROM ({feature_values_sql("air")})
        WHERE isfinite(v)
    ), cells AS (
        SELECT *, unnest({list(FEATURES)}) AS feature, unnest(range(15)) AS feature_no
        FROM (
            SELECT county_id, unnest(range(first_yr, last_yr + 1))::INT AS yr
            FROM (SELECT county_id, min(yr) AS first_yr, max(yr) AS last_yr FROM air GROUP BY 1)
        )
    ), framed AS (
        SELECT county_id, yr, feature_no,
            max(known_yr) FILTER (known_yr <= yr) AS y0,
            min(known_yr) FILTER (known_yr >= yr) AS y1,
            arg_max(v, known_yr) FILTER (known_yr <= yr) AS v0,
            arg_min(v, known_yr) FILTER (known_yr >= yr) AS v1
        FROM cells LEFT JOIN known USING (county_id, feature) GROUP BY county_id, yr, feature_no
    ), filled AS (
        SELECT *, (v0 * (y1 - yr) + v1 * (yr - y0)) / nullif(y1 - y0, 0) AS line,
            CASE WHEN y0 = y1 THEN v0 WHEN abs(line) < 1e-9 THEN 0 ELSE line END AS v
        FROM framed
    )
    SELECT county_id, yr, obs_id, list(v ORDER BY feature_no) AS features,
        count(line)::INT AS n_filled, (15 - count(v))::INT AS n_missing
    FROM filled LEFT JOIN air USING (county_id, yr) GROUP BY county_id, yr, obs_id
"""

"""Queries on daily monitoring site readings."""

from pyspark.sql import DataFrame, SparkSession

from airtoll.operators import readings
from airtoll.queries.sql_parts import RATING_COUNTS_SQL
from airtoll.sources.tables import read_table


def annual_summary_from_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily site readings into the 15 annual features for each county."""
    return readings.annual_summary(read_table(spark, sf_dir, "daily_readings"))


ANNUAL_SUMMARY_SQL = f"""
    WITH used AS (
        SELECT county_id, reading_date, year(reading_date)::INT AS yr, aqi,
            list_position(
                ['co', 'no2', 'ozone', 'so2', 'pm2.5', 'pm10'], lower(trim(pollutant, ' '))
            ) AS chief
        FROM daily_readings WHERE county_id IS NOT NULL AND aqi >= 0 AND chief > 0
    ), days AS (
        SELECT * FROM used
        QUALIFY row_number() OVER (
            PARTITION BY county_id, reading_date ORDER BY aqi DESC, chief) = 1
    )
    SELECT county_id, yr, {RATING_COUNTS_SQL},
        (min(aqi) FILTER (10 * at_or_below >= 9 * n_days))::DOUBLE AS ninetypercentileaqi,
        (min(aqi) FILTER (2 * at_or_below >= n_days))::DOUBLE AS medianaqi,
        sum((chief = 1)::DOUBLE) AS codays, sum((chief = 2)::DOUBLE) AS no2days,
        sum((chief = 3)::DOUBLE) AS ozonedays, sum((chief = 4)::DOUBLE) AS so2days,
        sum((chief = 5)::DOUBLE) AS pm25days, sum((chief = 6)::DOUBLE) AS pm10days
    FROM (
        SELECT *, count(*) OVER (PARTITION BY county_id, yr ORDER BY aqi) AS at_or_below,
            count(*) OVER (PARTITION BY county_id, yr) AS n_days
        FROM days
    ) GROUP BY county_id, yr
"""


def pollution_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive days with AQI above 100 per county, which annual counts hide."""
    return readings.pollution_episodes(read_table(spark, sf_dir, "daily_readings"))


POLLUTION_EPISODES_SQL = """
    WITH days AS (
        SELECT county_id, reading_date, max(aqi) AS aqi FROM daily_readings
        WHERE county_id IS NOT NULL GROUP BY county_id, reading_date HAVING max(aqi) > 100
    ), starts AS (
        SELECT county_id, reading_date AS first_day FROM days
        EXCEPT SELECT county_id, reading_date + 1 FROM days
    )
    SELECT d.county_id, first_day, max(reading_date) AS last_day, count(*) AS n_days,
        max(aqi) AS peak_aqi
    FROM days d ASOF JOIN starts s ON d.county_id = s.county_id AND reading_date >= first_day
    GROUP BY d.county_id, first_day
"""


def approx_aqi_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of AQI readings per state and year."""
    return readings.state_percentiles(
        read_table(spark, sf_dir, "daily_readings"),
        read_table(spark, sf_dir, "counties"),
    )


def approx_monitoring_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of counties, sites and county-days per pollutant and year."""
    return readings.monitoring_coverage(read_table(spark, sf_dir, "daily_readings"))

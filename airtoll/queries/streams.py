"""Queries that run streaming jobs over all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from airtoll.models.forest import SMALL_FOREST, Forest, fit_forest
from airtoll.operators.labels import label_high_mortality, filter_trainable
from airtoll.queries.sql_parts import (
    CONFUSION_COUNTS_SQL,
    RATING_COUNTS_SQL,
    loaded_lines_sql,
)
from airtoll.schema import FEATURES
from airtoll.sources.annual_records import RECORD_KEY
from airtoll.sources.prepared import TSV
from airtoll.sources.tables import OBSERVATION_KEY, read_table, stream_table
from airtoll.storage.batches import BATCH_NO
from airtoll.storage.folders import run_folder
from airtoll.streaming import archives, monitor, scoring, summaries


def stream_archive_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest archives and return records from the latest readable one per agency and year."""
    output_dir = run_folder(spark, "archive-stream")
    stream_df = stream_table(spark, sf_dir, "aqi_archives")
    archives.start_archive_ingest(stream_df, output_dir).awaitTermination()
    records = archives.record_table(spark, output_dir).rows()
    features = array(*FEATURES).alias("features")
    return records.select(
        *RECORD_KEY, "agency_id", "state_name", "county_name", "yr", features
    )


def stream_class_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute row counts and mean air quality per class from a TSV stream."""
    output_dir = run_folder(spark, "profile-stream")
    stream_df = stream_table(spark, sf_dir, "tsv_lines")
    summaries.start_class_profile(stream_df, output_dir).awaitTermination()
    return summaries.profile_table(spark, output_dir).current().drop(BATCH_NO)


LINE_PROFILE_SQL = f"""
    SELECT label, count(*) AS n_rows, avg(gooddays) AS avggood,
        avg(unhealthydays) AS avgunhealthy, avg(maxaqi) AS avgmaxaqi
    FROM ({loaded_lines_sql(TSV)}) GROUP BY label
"""


def stream_annual_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count days by AQI rating per county-year, handling late and duplicate readings."""
    output_dir = run_folder(spark, "ratings-stream")
    stream_df = stream_table(spark, sf_dir, "daily_readings")
    summaries.start_annual_ratings(stream_df, output_dir).awaitTermination()
    return summaries.ratings_table(spark, output_dir).current().drop(BATCH_NO)


ANNUAL_RATINGS_SQL = f"""
    SELECT county_id, year(reading_date)::INT AS yr, {RATING_COUNTS_SQL}
    FROM (
        SELECT county_id, reading_date, max(aqi) AS aqi FROM daily_readings
        WHERE county_id IS NOT NULL AND aqi >= 0 GROUP BY county_id, reading_date
    ) GROUP BY 1, 2
"""


def stream_score_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score a stream of CSV lines with a small random forest trained on the observations."""

    def fit_model() -> Forest:
        train_df = filter_trainable(read_table(spark, sf_dir, "air_observations"))
        return fit_forest(label_high_mortality(train_df), OBSERVATION_KEY, SMALL_FOREST)

    output_dir = run_folder(spark, "score-stream")
    scoring.start_scoring(
        stream_table(spark, sf_dir, "csv_lines"), fit_model, output_dir
    ).awaitTermination()
    return scoring.read_scores(spark, output_dir)


def stream_model_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each model's errors by data year, using only the latest prediction per county-year."""
    output_dir = run_folder(spark, "monitor-stream")
    stream_df = stream_table(spark, sf_dir, "scored_rows")
    monitor.start_model_monitor(stream_df, output_dir).awaitTermination()
    return monitor.error_table(spark, output_dir).current().drop(BATCH_NO)


ERRORS_BY_YEAR_SQL = f"""
    SELECT study, stage, yr, {CONFUSION_COUNTS_SQL}, avg((label <> prediction)::INT) AS error_rate
    FROM (
        SELECT * FROM scored_rows
        WHERE county_id IS NOT NULL AND label IN (0, 1) AND prediction IN (0, 1)
        QUALIFY score_id = max(score_id) OVER (PARTITION BY study, stage, county_id, yr)
    ) GROUP BY study, stage, yr
"""

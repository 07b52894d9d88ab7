"""Queries that load prepared TSV and CSV lines and validate the observations."""

from pyspark.sql import DataFrame, SparkSession

from airtoll.operators.validation import find_observation_problems
from airtoll.queries.sql_parts import (
    FEATURE_LIST,
    FEATURES_FINITE,
    loaded_lines_sql,
    parse_number_sql,
    split_lines_sql,
)
from airtoll.schema import POLLUTANT_DAYS, RATING_DAYS
from airtoll.sources.lines import read_lines
from airtoll.sources.prepared import CSV, TSV, Layout, load_observations, rejected_lines
from airtoll.sources.tables import read_table, table_path
from airtoll.storage.folders import run_folder, write_table


def load_tsv_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the TSV lines into typed observations."""
    return load_observations(read_lines(spark, table_path(sf_dir, "tsv_lines")), TSV)


TSV_OBSERVATIONS_SQL = loaded_lines_sql(TSV)


def load_csv_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the CSV lines into typed observations."""
    return load_observations(read_lines(spark, table_path(sf_dir, "csv_lines")), CSV)


CSV_OBSERVATIONS_SQL = loaded_lines_sql(CSV)


def quarantine_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return rejected TSV and CSV lines; only the stored copy has ``line_text``."""
    rejected_tsv = rejected_lines(read_table(spark, sf_dir, "tsv_lines"), TSV)
    rejected_csv = rejected_lines(read_table(spark, sf_dir, "csv_lines"), CSV)
    return write_table(
        rejected_tsv.union(rejected_csv), run_folder(spark, "quarantine")
    ).drop("line_text")


def _bad_lines_sql(layout: Layout) -> str:
    when_clauses = " ".join(
        f"WHEN {parse_number_sql(f'f[{i + 1}]')} IS NULL THEN {i}"
        for i in layout.number_fields
    )
    return rf"""
    SELECT '{layout.name}' AS layout, file_name, line_no, reason,
        CASE WHEN reason = 'bad_number' THEN first_bad END AS bad_field,
        CASE WHEN reason = 'bad_number' THEN f[first_bad + 1] END AS bad_text
    FROM (
        SELECT l.*, CASE {when_clauses} END AS first_bad,
            CASE WHEN regexp_full_match(l.line_text, '[\x00-\x20]*') THEN 'blank'
                WHEN l.line_text = h.line_text THEN 'header'
                WHEN len(f) <= {layout.class_field} THEN 'short'
                ELSE 'bad_number' END AS reason
        FROM ({split_lines_sql(layout)}) l
        LEFT JOIN {layout.name}_lines h ON h.file_name = l.file_name AND h.line_no = 1
    ) WHERE first_bad IS NOT NULL
    """


BAD_LINES_SQL = f"{_bad_lines_sql(TSV)} UNION ALL {_bad_lines_sql(CSV)}"


def check_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check observations for missing or invalid values, duplicate keys and unknown counties."""
    return find_observation_problems(
        read_table(spark, sf_dir, "air_observations"),
        read_table(spark, sf_dir, "counties"),
    )


OBSERVATION_PROBLEMS_SQL = f"""
    WITH o AS (
        SELECT *, coalesce({FEATURES_FINITE}, false) AS complete,
            {" + ".join(RATING_DAYS)} AS rated, {" + ".join(POLLUTANT_DAYS)} AS attributed,
            count(county_id) OVER (PARTITION BY county_id, yr) AS n_alike
        FROM air_observations
    )
    SELECT obs_id, 'missing_feature' AS problem FROM o WHERE NOT complete
    UNION ALL SELECT obs_id, 'bad_class' FROM o WHERE mortalityclass NOT IN (0, 1)
    UNION ALL SELECT obs_id, 'unknown_county' FROM o ANTI JOIN counties USING (county_id)
    UNION ALL SELECT obs_id, 'repeated_key' FROM o WHERE n_alike > 1
    UNION ALL SELECT obs_id, 'negative' FROM o WHERE complete AND least({FEATURE_LIST}) < 0
    UNION ALL SELECT obs_id, 'day_total' FROM o
        WHERE complete AND (rated > 366 OR abs(rated - attributed) > 0.001)
    UNION ALL SELECT obs_id, 'aqi_order' FROM o
        WHERE complete AND (medianaqi > ninetypercentileaqi OR ninetypercentileaqi > maxaqi)
"""

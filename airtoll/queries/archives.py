"""Queries over the downloaded air-quality archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from airtoll.operators.places import name_matches
from airtoll.plans import ingest, labelling
from airtoll.schema import FEATURES
from airtoll.sources.annual_records import parse_records, well_formed
from airtoll.sources.archives import member_lines, unpack, verdicts, year_coverage
from airtoll.sources.revisions import diff_archive_records
from airtoll.sources.tables import read_table, table_path
from airtoll.storage.folders import run_folder

FIRST_REFRESH_AT = "2021-05-01 00:00:00"


def ingest_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each agency's latest 1980-2019 archives into a CSV dataset and return its lines."""
    input_path = table_path(sf_dir, "aqi_archives")
    return ingest.ingest_archives(spark, input_path, run_folder(spark, "combined")).rows


def refresh_combined_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a dataset built as of 1 May 2021 and report what was added, replaced or unchanged."""
    archives = read_table(spark, sf_dir, "aqi_archives")
    output_dir = run_folder(spark, "lines")
    cutoff = lit(FIRST_REFRESH_AT).cast("timestamp_ntz")
    ingest.refresh_lines(archives.filter(col("fetched_at") < cutoff), output_dir)
    return ingest.refresh_lines(archives, output_dir).rows


def archive_year_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest archive per agency and year for 1980-2019, flagging missing years."""
    return year_coverage(read_table(spark, sf_dir, "aqi_archives"))


ARCHIVE_YEAR_COVERAGE_SQL = """
    SELECT wanted.agency_id, yr::INT AS yr,
        count(archive_id) OVER same_year AS n_fetches,
        archive_id IS NULL AS is_missing, archive_id, octet_length(zip_bytes) AS n_bytes
    FROM (
        SELECT agency_id, unnest(range(1980, 2020)) AS yr
        FROM (SELECT DISTINCT agency_id FROM aqi_archives)
    ) wanted
    LEFT JOIN aqi_archives a
        ON a.agency_id = wanted.agency_id AND file_name = 'annual_aqi_by_county_' || yr || '.zip'
    WINDOW same_year AS (PARTITION BY wanted.agency_id, yr)
    QUALIFY row_number() OVER (same_year ORDER BY fetched_at DESC, archive_id DESC) = 1
"""


def audit_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each downloaded archive for corruption, invalid UTF-8 or a changed header."""
    audit_df = verdicts(
        unpack(read_table(spark, sf_dir, "aqi_archives"), with_lines=False)
    )
    return audit_df.select("archive_id", "file_name", "verdict", "n_members", "n_lines")


def archive_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records added, removed or changed between successive downloads of a yearly archive."""
    return diff_archive_records(read_table(spark, sf_dir, "aqi_archives"))


def load_annual_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load typed county-year records from the latest yearly archives and return the stored rows."""
    archives = read_table(spark, sf_dir, "aqi_archives")
    return ingest.load_annual_records(archives, run_folder(spark, "annual")).rows


def match_county_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each place name variant in the readable archives to its candidate counties."""
    lines = member_lines(unpack(read_table(spark, sf_dir, "aqi_archives")))
    return name_matches(
        well_formed(parse_records(lines)),
        read_table(spark, sf_dir, "counties"),
        read_table(spark, sf_dir, "states"),
    )


def prepare_labelled_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label archive records with a mortality class per cause and return the rows as written."""
    prepared = labelling.prepare_labelled_files(
        read_table(spark, sf_dir, "aqi_archives"),
        read_table(spark, sf_dir, "counties"),
        read_table(spark, sf_dir, "states"),
        read_table(spark, sf_dir, "mortality_rates"),
        run_folder(spark, "prepared"),
    )
    features = array(*FEATURES).alias("features")
    return prepared.rows.select(
        "cause", "county_id", "yr", features, "mortality_rate", "mortalityclass"
    )

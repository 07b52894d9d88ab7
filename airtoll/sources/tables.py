"""Schemas and readers for the study's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from airtoll.schema import FEATURES, double_columns_ddl

BYTES_PER_BATCH = 64 << 30

OBSERVATION_KEY = ("obs_id",)

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "aqi_archives": (
        "archive_id bigint, agency_id bigint, file_name string, fetched_at timestamp_ntz, "
        "zip_bytes binary"
    ),
    "tsv_lines": LINES_SCHEMA,
    "csv_lines": LINES_SCHEMA,
    "air_observations": (
        f"obs_id bigint, county_id bigint, yr int, {double_columns_ddl(FEATURES)}, "
        "urbancode double, certified double, mortalityclass double"
    ),
    "mortality_rates": (
        "record_id bigint, county_id bigint, yr int, cause string, mortality_rate double, "
        "published_at timestamp_ntz"
    ),
    "daily_readings": (
        "reading_id bigint, county_id bigint, site_id bigint, reading_date date, "
        "pollutant string, aqi int, reported_at timestamp_ntz, remark string"
    ),
    "scored_rows": (
        "score_id bigint, study string, stage string, county_id bigint, yr int, label double, "
        "prediction double, score double"
    ),
    "counties": "county_id bigint, state_id bigint, county_name string, population bigint",
    "states": "state_id bigint, state_name string, region_name string",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path under ``folder``. The table may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def is_table_path(location: str) -> bool:
    """Return whether a location refers to a Parquet table rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder``. The explicit schema avoids inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size.

    Overrides the default ``maxFileAge``, which skips files over a week older than the newest one.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d")


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    # The file source treats a plain path as a directory; a glob can also match a single file.
    glob_pattern = path.rstrip("/").removesuffix("parquet") + "{parquet}"
    return file_stream(spark, schema).parquet(glob_pattern)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` as a file stream."""
    return stream_parquet(spark, table_path(folder, name), SCHEMAS[name])

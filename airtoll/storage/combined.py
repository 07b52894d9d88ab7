"""Read and write the combined CSV dataset: all yearly archive lines with their source metadata."""

from pyspark.sql import DataFrame, SparkSession

from airtoll.storage.folders import writer_for

COMBINED_COLUMNS = (
    "agency_id",
    "yr",
    "member_no",
    "member_name",
    "line_no",
    "line_text",
)

_SCHEMA = "agency_id bigint, member_no int, member_name string, line_no bigint, line_text string, yr int"

# RFC 4180, but with LF as the only line ending so that embedded carriage returns are kept as data.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def write_combined(lines: DataFrame, folder: str) -> None:
    """Write the lines partitioned by year, overwriting any existing dataset."""
    writer_for(lines.select(*COMBINED_COLUMNS), folder, overwrite=True).partitionBy(
        "yr"
    ).save(
        format="csv",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS
    )


def read_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dataset. Sorting by agency, year, member and line restores the archive order."""
    lines = (
        spark.read.schema(_SCHEMA).options(multiLine=True, **_CSV_OPTIONS).csv(folder)
    )
    return lines.fillna("", ["member_name", "line_text"]).select(*COMBINED_COLUMNS)

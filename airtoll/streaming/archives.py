"""Ingest a stream of archives into a table of typed records from the active archives."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtoll.schema import STUDY_YEARS
from airtoll.sources.annual_records import RECORD_SCHEMA, parse_records, well_formed
from airtoll.storage.archive_table import ArchiveTable
from airtoll.streaming.control import start_foreach_batch


def record_table(spark: SparkSession, folder: str) -> ArchiveTable:
    """Return the sink table: current records in ``rows``, the quarantine in ``unreadable``."""
    return ArchiveTable(
        spark,
        f"{folder}/records",
        f"agency_id bigint, archive_yr int, {RECORD_SCHEMA}",
        lambda lines: well_formed(parse_records(lines)),
    )


def start_archive_ingest(
    archives: DataFrame,
    folder: str,
    interval: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
) -> StreamingQuery:
    """Start a stream that unpacks incoming archives into ``record_table``.

    A newer readable archive replaces all records for its agency and year. Late-arriving older
    archives have no effect, and unreadable archives are quarantined.
    """
    table = record_table(archives.sparkSession, folder)
    return start_foreach_batch(
        archives, partial(table.add, years=years), folder, interval
    )

"""Change detection between successive downloads of the same annual archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, isnull

from airtoll.functions.control import first_matching_key
from airtoll.operators.joins import lookup_join
from airtoll.operators.latest import get_latest_records
from airtoll.operators.ordered import with_position
from airtoll.schema import STUDY_YEARS
from airtoll.sources.annual_records import (
    MEASURES,
    RECORD_KEY,
    parse_records,
    well_formed,
)
from airtoll.sources.archives import (
    DOWNLOAD_ORDER,
    YEARLY_KEY,
    is_readable,
    member_lines,
    refetched_archives,
    unpack,
    verdicts,
)
from airtoll.storage.folders import materialize, stored

_RECORD_KEY = ("state_name", "county_name", "yr")
_COMPARISON_KEY = ("archive_id", "previous_archive_id", "agency_id")


def _pair_with_previous_archive(readable_archives: DataFrame) -> DataFrame:
    """Pair each archive after the first for its agency and year with the previous download."""
    downloads = readable_archives.select(*YEARLY_KEY, *DOWNLOAD_ORDER)
    ranked_df = materialize(with_position(downloads, [], downloads.columns, "position"))
    previous_df = ranked_df.select(
        *YEARLY_KEY,
        (col("position") + 1).alias("position"),
        col("archive_id").alias("previous_archive_id"),
    )
    return materialize(
        ranked_df.join(previous_df, [*YEARLY_KEY, "position"]).select(*_COMPARISON_KEY)
    )


def diff_archive_records(
    archives: DataFrame, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` records with their old and new values.

    Unreadable downloads are skipped. Records are keyed by state name, county name and year, and
    deduplicated within each archive by keeping the last occurrence. Archives downloaded only once
    are not extracted.
    """
    with stored(unpack(refetched_archives(archives, years)), "unpacked") as unpacked_df:
        archive_pairs = _pair_with_previous_archive(
            verdicts(unpacked_df).filter(is_readable())
        )
        valid_df = well_formed(parse_records(member_lines(unpacked_df)))
        measures_df = valid_df.select(
            *RECORD_KEY, *_RECORD_KEY, array(*MEASURES).alias("values")
        )
        records = materialize(
            get_latest_records(
                measures_df, ["archive_id", *_RECORD_KEY], ["member_no", "line_no"]
            )
        )

    def get_snapshot(id_col: str, values_col: str) -> DataFrame:
        renamed_df = records.select("archive_id", *_RECORD_KEY, "values").toDF(
            id_col, *_RECORD_KEY, values_col
        )
        return lookup_join(renamed_df, archive_pairs, [id_col], _RECORD_KEY, "inner")

    old_df = get_snapshot("previous_archive_id", "old_values")
    new_df = get_snapshot("archive_id", "new_values")
    change_type = first_matching_key(
        {
            "added": isnull("old_values"),
            "removed": isnull("new_values"),
            "changed": col("old_values") != col("new_values"),
        }
    )
    return (
        old_df.join(new_df, [*_COMPARISON_KEY, *_RECORD_KEY], "full")
        .select(
            *_COMPARISON_KEY,
            *_RECORD_KEY,
            change_type.alias("change"),
            "old_values",
            "new_values",
        )
        .filter(isnotnull("change"))
    )

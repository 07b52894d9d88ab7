"""Incrementally store the contents of the latest readable archive for each agency and year."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airtoll.operators.joins import broadcast_if_small, filter_by_keys, lookup_join
from airtoll.operators.latest import get_latest_records
from airtoll.schema import STUDY_YEARS
from airtoll.sources.archives import (
    DOWNLOAD_ORDER,
    YEARLY_KEY,
    is_readable,
    member_lines,
    unpack,
    unreadable_archives,
    verdicts,
    yearly_archives,
)
from airtoll.storage.batches import BATCH_NO, BatchTable
from airtoll.storage.folders import materialize, stored

ARCHIVE_KEY = (*YEARLY_KEY, "archive_id")

_LEDGER_SCHEMA = (
    "agency_id bigint, archive_yr int, archive_id bigint, file_name string, "
    "fetched_at timestamp_ntz, verdict string, n_members int, n_lines bigint"
)


class ArchiveTable:
    """Rows extracted from archives, with a ledger of every processed archive.

    The ledger is the source of truth for each agency-year's active archive, and a batch's ledger
    entries are committed after its contents. As a result, a year is replaced atomically, a
    late-arriving older archive has no effect, and stored rows are never rewritten.

    ``extract`` transforms ``member_lines`` into rows matching ``schema``, which must include the
    ``ARCHIVE_KEY`` columns, ``member_no`` and ``line_no``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        extract: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    ):
        self.contents = BatchTable(spark, f"{folder}/contents", schema)
        self.ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self._extract = extract

    def add(
        self, archives: DataFrame, batch_no: int, years: Sequence[int] = STUDY_YEARS
    ) -> None:
        """Unpack and store the yearly archives not processed by an earlier batch.

        New archives are identified using only key columns to avoid shuffling archive contents.
        """
        new_archives = yearly_archives(archives, years)
        if self.ledger.live_folders(before=batch_no):
            seen_keys = self.ledger.read(before=batch_no).select(*ARCHIVE_KEY)
            new_keys = new_archives.select(seen_keys.columns).join(
                broadcast_if_small(seen_keys), seen_keys.columns, "anti"
            )
            new_archives = filter_by_keys(new_archives, new_keys)
        with stored(unpack(new_archives), "unpacked") as unpacked_df:
            self.contents.write(self._extract(member_lines(unpacked_df)), batch_no)
            self.ledger.write(verdicts(unpacked_df), batch_no)
        if self.ledger.needs_snapshot():
            self.ledger.write_snapshot(self.ledger.read(), through=batch_no)

    def held(self, before: int | None = None) -> DataFrame:
        """Return each agency-year's active ledger entry, optionally as it was before a batch."""
        return get_latest_records(
            self.ledger.read(before).filter(is_readable()), YEARLY_KEY, DOWNLOAD_ORDER
        )

    def rows(self) -> DataFrame:
        """Return the rows of the active archives."""
        join_keys = [*ARCHIVE_KEY, BATCH_NO]
        active_archives = materialize(self.held().select(join_keys))
        return lookup_join(
            self.contents.read(),
            active_archives,
            join_keys,
            ["member_no", "line_no"],
            how="semi",
        )

    def unreadable(self) -> DataFrame:
        """Return the quarantined archives with their names and failure reasons."""
        return unreadable_archives(self.ledger.read())

    def compact(self) -> None:
        """Write a snapshot without the rows of superseded archives, so that reads skip them."""
        # An interrupted run may leave contents without ledger entries; don't mask its retry.
        last_batch_no = self.ledger.next_batch_no() - 1
        if last_batch_no >= 0:
            self.contents.write_snapshot(self.rows(), through=last_batch_no)
            self.ledger.write_snapshot(self.ledger.read(), through=last_batch_no)

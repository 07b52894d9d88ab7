"""Append-only Parquet tables with atomic batch commits.

Each batch is written to its own folder and becomes visible when its commit marker appears in
``_commits``. Nothing is modified in place: a batch rewritten after a failure or a stream replay
gets a new folder and supersedes the earlier attempt.
A table supports a single writer and any number of concurrent readers.

Markers are stored in a folder tree keyed by the digits of the batch number. Reads traverse it from
the latest marker back to the last snapshot, so listing cost stays bounded as the history grows.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from airtoll.operators.joins import broadcast_if_small
from airtoll.operators.latest import get_latest_records
from airtoll.session import create_small_dataframe
from airtoll.storage.folders import create_marker, list_entry_names, exists, materialize

BATCH_NO = "batch_no"
BATCHES_PER_SNAPSHOT = 16


class _Commit(NamedTuple):
    """A commit identifier. Sorts oldest first, with a snapshot after the same-numbered batch."""

    number: int
    kind: str
    attempt: int

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        kind, number, attempt = name.split("_")
        return cls(int(number), kind, int(attempt))

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.number:010d}_{self.attempt:04d}"

    @property
    def marker(self) -> str:
        digits = f"{self.number:010d}"
        return f"_commits/{digits[:4]}/{digits[4:6]}/{digits[6:8]}/{self.name}"


class BatchTable:
    """A table stored as numbered batches. Each row includes its batch number."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, {BATCH_NO} bigint"

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 if there are no commits."""
        return next((commit.number + 1 for commit in self._newest_first()), 0)

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write and commit ``df`` as the given batch."""
        self._commit(
            "batch", batch_no, df.withColumn(BATCH_NO, lit(batch_no).cast("long"))
        )

    def write_snapshot(self, df: DataFrame, through: int) -> None:
        """Commit rows read from this table as a snapshot superseding batches <= ``through``."""
        self._commit("snapshot", through, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those numbered below ``before``."""
        return self.scan(self.live_folders(before))

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single committed batch."""
        commits = (
            commit
            for commit in self._newest_first()
            if commit[:2] == (batch_no, "batch")
        )
        return self.scan([next(commits).name])

    def live_folders(self, before: int | None = None) -> list[str]:
        """Return the folder names needed for a read: the latest snapshot and later batches."""
        folders_by_batch = {}
        for commit in self._newest_first():
            if before is None or commit.number < before:
                folders_by_batch.setdefault(commit.number, commit.name)
                if commit.kind == "snapshot":
                    break
        return list(reversed(folders_by_batch.values()))

    def needs_snapshot(self) -> bool:
        """Return whether the number of live folders exceeds ``BATCHES_PER_SNAPSHOT``."""
        return len(self.live_folders()) > BATCHES_PER_SNAPSHOT

    def scan(self, folder_names: Sequence[str]) -> DataFrame:
        """Read the given subset of ``live_folders``."""
        if not folder_names:
            return create_small_dataframe(self.spark, [], self._stored_schema)
        paths = [f"{self.folder}/{name}" for name in folder_names]
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _newest_first(self, subfolder: str = "_commits") -> Iterator[_Commit]:
        names = list_entry_names(self.spark, f"{self.folder}/{subfolder}")
        for digits in filter(str.isdigit, reversed(names)):
            yield from self._newest_first(f"{subfolder}/{digits}")
        markers = [name for name in names if name.startswith(("batch_", "snapshot_"))]
        yield from sorted(map(_Commit.parse, markers), reverse=True)

    def _commit(self, kind: str, batch_no: int, df: DataFrame) -> None:
        attempts = (_Commit(batch_no, kind, attempt) for attempt in count())
        commit = next(
            c for c in attempts if not exists(self.spark, f"{self.folder}/{c.name}")
        )
        df.select(*self.schema.names, BATCH_NO).write.parquet(
            f"{self.folder}/{commit.name}"
        )
        create_marker(self.spark, f"{self.folder}/{commit.marker}")


class KeyedTable:
    """A merge-on-read table with one current row per key. Each batch stores only changed rows.

    The current rows are periodically compacted into a snapshot, which keeps reads cheap for
    long-running streams.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.batches = BatchTable(spark, folder, schema)

    def current(
        self, before: int | None = None, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows with their ``batch_no``, optionally as they were before a batch.

        ``touched_by`` restricts the result to the keys of a materialized DataFrame. If both it and
        the changes since the oldest live folder are small enough to broadcast, that folder is
        filtered during the scan and the bulk of the table is not shuffled.
        """
        folders = self.batches.live_folders(before)
        current_df = self.batches.scan(folders[:1])
        if len(folders) > 1:
            changes_df = self.batches.scan(folders[1:])
            latest_df = (
                get_latest_records(changes_df, self.keys, [BATCH_NO])
                if len(folders) > 2
                else changes_df
            )
            current_df = self._filter(current_df, changes_df, "anti").unionByName(
                latest_df
            )
        if touched_by is not None and folders:
            current_df = self._filter(current_df, touched_by, "semi")
        return current_df

    def _filter(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast_if_small(other_df.select(self.keys))
        return df.join(keys_df, self.keys, how).select(df.columns)

    def put(self, df: DataFrame, batch_no: int) -> None:
        """Upsert ``df``, which must have one row per key."""
        self.batches.write(df, batch_no)
        if self.batches.needs_snapshot():
            self.batches.write_snapshot(self.current(), through=batch_no)

    def merge(
        self, df: DataFrame, version_cols: Sequence[str], batch_no: int
    ) -> DataFrame:
        """Upsert each key's latest row by ``version_cols`` if it is newer than the stored row.

        Return the rows written. The schema must have a struct column ``previous``, which is
        populated from the same-named columns of the replaced row and is null for a new key.
        """
        incoming_df = get_latest_records(df, self.keys, version_cols)
        previous_type = self.batches.schema["previous"].dataType
        if self.batches.live_folders(batch_no):
            incoming_df = materialize(incoming_df)
            existing_df = self.current(batch_no, touched_by=incoming_df).select(
                *self.keys,
                struct(*version_cols).alias("_stored_version"),
                struct(*previous_type.fieldNames()).alias("previous"),
            )
            is_newer = isnull("previous") | (
                struct(*version_cols) > col("_stored_version")
            )
            changes_df = incoming_df.join(existing_df, self.keys, "left").filter(
                is_newer
            )
        else:
            changes_df = incoming_df.withColumn(
                "previous", lit(None).cast(previous_type)
            )
        self.put(changes_df, batch_no)
        return self.batches.read_batch(batch_no)

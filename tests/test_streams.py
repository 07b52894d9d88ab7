"""Tests for streaming queries with incremental, out-of-order input and crash recovery."""

import glob
import random
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from airtoll.sources import tables
from airtoll.sources.tables import read_table, stream_table
from airtoll.streaming import archives, monitor, summaries
from tests.support import (
    settings,
    stop_at_marker,
    write_rows,
)


@pytest.fixture(autouse=True)
def small_batches(spark, monkeypatch):
    """Read one file per micro-batch and use two shuffle partitions to keep state commits cheap."""
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_stream_with_crash(
    spark, rows: list[dict], table: str, start_query, base_dir, crash_at: str
) -> str:
    """Stream the rows as four micro-batches over several runs, one of which crashes mid-batch."""
    input_dir = str(base_dir / "in")
    output_dir = str(base_dir / "out")
    random.Random(0).shuffle(rows)

    def process_available() -> None:
        start_query(
            stream_table(spark, input_dir, table), output_dir
        ).awaitTermination()

    write_rows(input_dir, table, rows[0::4], part=0)
    process_available()
    write_rows(input_dir, table, rows[1::4], part=1)
    with stop_at_marker(crash_at), pytest.raises(StreamingQueryException):
        process_available()
    for part in (2, 3):
        write_rows(input_dir, table, rows[part::4], part)
    process_available()
    process_available()
    return output_dir


@pytest.mark.parametrize(
    "table, start",
    [
        ("scored_rows", monitor.start_model_monitor),
        ("daily_readings", summaries.start_annual_ratings),
    ],
)
def test_small_batch_accesses_only_affected_keys_in_rocksdb_state(
    spark, tmp_path, table, start
):
    def run_batch(part: int, years: range):
        base_row = {
            "study": "s",
            "stage": "t",
            "county_id": 1,
            "label": 1.0,
            "prediction": part,
            "aqi": 9,
        }
        rows = [
            base_row | {"score_id": part, "yr": yr, "reading_date": date(yr, 1, 1)}
            for yr in years
        ]
        write_rows(tmp_path, table, rows, part)
        query = start(stream_table(spark, str(tmp_path), table), f"{tmp_path}/out")
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    run_batch(0, range(1900, 2000))
    state_metrics = run_batch(1, range(1950, 1951))
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (100, 1)
    assert state_metrics.customMetrics["rocksdbGetCount"] < 10

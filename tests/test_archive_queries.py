"""Tests for the archive queries."""

import math

import pytest

from airtoll.queries import archives, streams


@pytest.mark.parametrize(
    "query",
    [
        archives.ingest_archives,
        archives.audit_archives,
        archives.load_annual_records,
        archives.refresh_combined_dataset,
        archives.match_county_names,
        archives.prepare_labelled_files,
        streams.stream_archive_ingest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_archive_revisions_is_empty_without_downloads(spark, empty_data):
    assert archives.archive_revisions(spark, empty_data).collect() == []

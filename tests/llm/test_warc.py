"""Tests for WARC reading and writing. All pages and archives, even corrupt ones, are synthetic."""

import gzip
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from airtoll.llm import queries, warc
from tests.llm.sql import run_corpus_sql
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4


def make_warc_record(kind: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {kind}\r\nNote: a\r\n\tb\r\nCONTENT-LENGTH:{len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_paths_df(spark, paths):
    return spark.createDataFrame(
        [(path and str(path),) for path in paths], "path string"
    ).coalesce(1)


def test_normalise_preserves_bytes_and_indexes_every_gzip_member(spark, tmp_path):
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", bytes(range(256)) * 9000),
    ]
    records += [make_warc_record("metadata", RECORD_LIKE_PAYLOAD.encode())]
    source = tmp_path / "_crawl.warc.gz"
    output_dir = tmp_path / "seekable"
    source.write_bytes(gzip.compress(b"".join(records)))
    (result,) = warc.normalise_archives(
        make_paths_df(spark, [source, source, None]), str(output_dir)
    ).collect()

    content = (output_dir / result.file).read_bytes()
    assert gzip.decompress(content) == b"".join(records) and result.n_records == 3
    index_df = warc.read_index(spark, str(output_dir))
    members = [
        content[row.offset :][: row.length]
        for row in index_df.orderBy("offset").collect()
    ]
    assert (
        list(map(gzip.decompress, members)) == records and b"".join(members) == content
    )
    (record,) = warc.read_records(
        index_df.filter("record_type = 'metadata'"), str(output_dir)
    ).collect()
    assert (record.headers["note"], record.payload.decode()) == (
        "a b",
        RECORD_LIKE_PAYLOAD,
    )


def test_corrupt_archives_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    record = make_warc_record("resource", b"0123456789" * 50)
    contents = {
        "sound": gzip.compress(record),
        "empty": gzip.compress(b""),
        "cut stream": gzip.compress(record)[:-9],
        "cut record": gzip.compress(record + record[:-40]),
        "no gzip": record,
        "no archive": gzip.compress(b"<html>"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths_df = make_paths_df(spark, [tmp_path / name for name in contents])
    results = warc.normalise_archives(
        paths_df, f"{tmp_path}/lenient", strict=False
    ).collect()
    assert (
        len(results) == 6 and warc.read_index(spark, f"{tmp_path}/lenient").count() == 1
    )
    valid_counts = {
        Path(row.source).name: row.n_records for row in results if row.error is None
    }
    assert valid_counts == {"sound": 1, "empty": 0}
    with pytest.raises(Exception, match="is damaged"):
        warc.normalise_archives(paths_df, f"{tmp_path}/strict")


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, as_if_large):
    big = RECORD_LIKE_PAYLOAD
    small = "x" * 99
    huge = "<p>é</p>" * 700_000
    rows = [(n, "https://example.com/", big) for n in (9, 3, 3, None, *range(20, 32))]
    rows += [
        (1, None, None),
        (2, "", ""),
        (4, "a b\r\nPage-ID: é", small),
        (5, "u", small),
    ]
    rows += [
        (6, "u", "é" * 50),
        (7, "u", "é" * 50),
        (8, "u", huge),
        *[(None, "u", "z" * 100)] * 2,
    ]
    pages_df = (
        spark.createDataFrame(rows, PAGE_SCHEMA)
        .coalesce(2)
        .withColumn("digest", lit(1))
    )
    paths_df = warc.write_archives(
        pages_df, f"{tmp_path}/streams", datetime(2020, 1, 2, tzinfo=UTC)
    )
    warc.normalise_archives(paths_df, f"{tmp_path}/out")
    records = warc.read_records(
        warc.read_index(spark, f"{tmp_path}/out"), f"{tmp_path}/out"
    ).collect()

    def expected_record(page_id, html):
        original_id = {big: 3, "é" * 50: 6}.get(html, page_id)
        ref_and_payload = (
            (None, html or "") if original_id == page_id else (str(original_id), "")
        )
        return page_id and str(page_id), *ref_and_payload

    assert Counter(
        (
            row.headers.get("page-id"),
            row.headers.get("refers-to-page-id"),
            row.payload.decode(),
        )
        for row in records
    ) == Counter(expected_record(page_id, html) for page_id, _, html in rows)
    by_id = {row.headers.get("page-id"): row.headers for row in records}
    assert (
        by_id["9"]["warc-refers-to"]
        == by_id["3"]["warc-record-id"]
        != by_id["9"]["warc-record-id"]
    )
    assert (by_id["9"]["warc-type"], by_id["9"]["warc-date"]) == (
        "revisit",
        "2020-01-02T00:00:00Z",
    )
    assert by_id["4"]["warc-target-uri"] == "a%20b%0D%0APage-ID:%20%C3%A9"
    assert by_id["1"]["warc-target-uri"] == "about:blank"


def test_empty_pages_table_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark, sample_data):
    expected = run_corpus_sql(sample_data, queries.ARCHIVED_PAGES_SQL)
    assert_same_rows(queries.archived_pages(spark, sample_data), expected)

"""Write, normalise and read web archives (WARC 1.1) in parallel.

An archive compressed as a single gzip stream is not splittable. Normalising decompresses it once
and rewrites each record as a separate gzip member, with a sidecar index of offsets. This gives
tasks random access to records, while standard gzip tools still see the same content.
"""

import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
)

from airtoll.errors import InputError
from airtoll.llm.files import create_file, open_file
from airtoll.llm.tasks import (
    BATCH_BYTES,
    split_batches,
    map_batches,
    get_shuffle_partitions,
)
from airtoll.operators.joins import lookup_join
from airtoll.storage.folders import check_writable, exists, materialize

MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string, url string"
RECORD_SCHEMA = (
    "headers map<string,string>, http_headers map<string,string>, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read a WARC or HTTP header as raw bytes and fields by lowercase name; both empty at EOF."""
    header, fields, name = bytearray(), {}, None
    while line := stream.readline(_CHUNK_BYTES - len(header)):
        text = line.decode(errors="replace").strip()
        if not header:
            header += line if text else b""
            continue
        header += line
        if not text:
            break
        if name and line[:1] in b" \t":
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return bytes(header), fields


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _build_record(page: dict, date: str) -> bytes:
    def make_record_id(key: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, date + key).urn}>"

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["key"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    original = page["original"]
    if original and original["key"] != page["key"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original["key"]),
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += page["payload"]
    return (
        _format_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write ``page_id, url, html`` rows as single-stream gzip archives and return each ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a response record and the others become revisit records with no payload. The extension
    fields ``Page-ID`` and ``Refers-To-Page-ID`` hold the ids. ``captured_at`` defaults to now.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and whitespace
    and non-ASCII characters in URLs are percent-encoded. A page with a null id is never the target
    of a revisit. Every row produces a record, and exact duplicates produce identical records.
    Other columns are ignored. Empty input writes no files.
    """
    check_writable(pages.sparkSession, [folder], overwrite=False)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumns({"digest": sha2("payload", 256), "size": octet_length("payload")})
        .withColumn("key", concat_ws(" ", "page_id", xxhash64("url", "payload")))
    )
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "key")))
    originals = materialize(
        hashed_pages.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )

    def write_partition(batches):
        records = (
            _build_record(page, date)
            for page in _rows(split_batches(batches, "payload"))
        )
        if first_record := next(records, None):
            path = f"{folder}/part-{TaskContext.get().partitionId():08d}.warc.gz"
            with (
                create_file(path) as file,
                gzip.GzipFile("", "wb", level, file, 0) as stream,
            ):
                stream.writelines(chain([first_record], records))
            yield [[path]]

    pages_with_originals = lookup_join(hashed_pages, originals, ["digest"], ["key"])
    return materialize(
        map_batches(pages_with_originals, write_partition, "path string")
    )


def _write_gzip_members(
    stream: BinaryIO, target: pa.NativeFile, level: int
) -> Iterator[dict]:
    """Write each record of a decompressed stream as a gzip member and yield its index entry."""
    while True:
        header, fields = _read_header(stream)
        if not header:
            return
        if (
            not header.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise InputError(
                f"a record starts with {header[:40]!r} or does not state its length"
            )
        offset = target.tell()
        remaining_bytes = int(fields["content-length"])
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        target.write(compressor.compress(header))
        while chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES)):
            target.write(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        if remaining_bytes:
            raise InputError(f"the last record lacks {remaining_bytes} bytes")
        target.write(compressor.compress(_RECORD_END) + compressor.flush())
        yield {
            "offset": offset,
            "length": target.tell() - offset,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
        }


def _normalise(source: str, folder: str, level: int) -> tuple[str, int]:
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    n_records = 0
    # Close the index last so that its presence marks the archive as complete.
    with (
        create_file(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        create_file(f"{folder}/{name}") as target,
        open_file(source) as compressed,
    ):
        for entry in _write_gzip_members(
            gzip.GzipFile("", "rb", fileobj=compressed), target, level
        ):
            index.write(json.dumps({"file": name} | entry).encode() + b"\n")
            n_records += 1
    return name, n_records


def normalise_archives(
    archives: DataFrame, folder: str, level: int = 3, strict: bool = True
) -> DataFrame:
    """Rewrite the gzipped archive at each ``path`` into a new folder, one gzip member per record.

    Each archive gets a JSON Lines sidecar index matching ``INDEX_SCHEMA``. Records are streamed
    unchanged in small chunks, so neither a file nor a record has to fit in memory. Returns
    ``source, file, n_records, error`` per archive.

    A corrupt archive fails the job; if ``strict`` is false it is skipped and reported in ``error``.
    Null paths are dropped, duplicate paths are read once, and an empty archive stays empty.
    """
    spark = archives.sparkSession
    check_writable(spark, [folder], overwrite=False)

    def normalise_partition(batches):
        for source in (row["path"] for row in _rows(batches)):
            try:
                result = *_normalise(source, folder, level), None
            except (InputError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                if strict:
                    raise InputError(f"{source} is damaged: {exc}") from exc
                result = None, 0, str(exc)
            yield [[value] for value in (source, *result)]

    paths = (
        archives.select("path")
        .dropna()
        .repartitionByRange(get_shuffle_partitions(spark), "path")
    )
    schema = "source string, file string, n_records long, error string"
    return materialize(map_batches(paths.distinct(), normalise_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives; empty if the folder does not exist."""
    if not exists(spark, folder):
        return spark.createDataFrame([], INDEX_SCHEMA)
    reader = spark.read.schema(INDEX_SCHEMA)
    return reader.json(folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}")


def _parse_record(member: bytes) -> tuple[dict, dict, bytes]:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_FORMAT))
    _, fields = _read_header(stream)
    block = io.BytesIO(stream.read(int(fields["content-length"])))
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, _read_header(block)[1] if is_http else {}, block.read()


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by ``index`` into a DataFrame with ``RECORD_SCHEMA``.

    Filter the index first to read a subset. Header names are lowercased. ``payload`` is the
    content after the HTTP header and is empty for revisit records.
    """

    def read_partition(batches):
        records, buffered_bytes = [], 0
        for name, entries in groupby(_rows(batches), lambda entry: entry["file"]):
            with open_file(f"{folder}/{name}") as file:
                for entry in entries:
                    records.append(
                        _parse_record(file.read_at(entry["length"], entry["offset"]))
                    )
                    buffered_bytes += entry["length"] + len(records[-1][2])
                    if buffered_bytes >= BATCH_BYTES:
                        yield zip(*records)
                        records, buffered_bytes = [], 0
        if records:
            yield zip(*records)

    n_tasks = get_shuffle_partitions(index.sparkSession)
    ranges = index.select("file", "offset", "length").repartitionByRange(
        n_tasks, "file", "offset"
    )
    return map_batches(
        ranges.sortWithinPartitions("file", "offset"), read_partition, RECORD_SCHEMA
    )

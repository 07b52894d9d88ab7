"""Read and write a tokenized corpus as block-compressed binary files.

A directory contains ``.tok`` files and a Parquet ``manifest`` that lists their blocks. Each file
is a sequence of independently readable blocks of whole documents. All numbers are little-endian:

    magic "ATK1" | u32 documents | u32 body bytes | u32 CRC-32 of the body | u32 CRC-32 of the ids
    body: per document (i64 id, u8 id is null, u32 token count), then the range-coded token ids

Only files listed in the manifest are read, and Spark commits the manifest last, so orphaned files
from failed tasks are ignored.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from airtoll.errors import InputError
from airtoll.llm.arrays import to_binary_array, split_by_weight, lengths_to_offsets
from airtoll.llm.files import create_file, open_file
from airtoll.llm.range_coder import decode_block, encode_block
from airtoll.llm.tasks import split_batches, map_batches, get_shuffle_partitions
from airtoll.llm.tokenizing import DocumentEncoder
from airtoll.operators.ordered import running_totals
from airtoll.storage.folders import check_writable, materialize, write_table

BLOCK_IDS = 1 << 21

_MAGIC = b"ATK1"
_BLOCK_HEADER = struct.Struct("<4sIIII")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = "file string, offset long, n_bytes long, n_docs long, n_tokens long"


def _serialise_block(documents: np.ndarray, token_ids: np.ndarray) -> bytes:
    body = documents.tobytes() + encode_block(token_ids)
    checksums = zlib.crc32(body), zlib.crc32(token_ids)
    return _BLOCK_HEADER.pack(_MAGIC, len(documents), len(body), *checksums) + body


def _deserialise_block(block: bytes, location: str) -> tuple[np.ndarray, np.ndarray]:
    header = block[: _BLOCK_HEADER.size]
    body = block[_BLOCK_HEADER.size :]
    magic, n_docs, size, body_crc, ids_crc = _BLOCK_HEADER.unpack(
        header.ljust(_BLOCK_HEADER.size)
    )
    if (magic, size, body_crc) != (_MAGIC, len(body), zlib.crc32(body)):
        raise InputError(f"the token block at {location} is damaged")
    documents = np.frombuffer(body, _DOCUMENT, n_docs)
    token_ids = decode_block(body[documents.nbytes :])
    if zlib.crc32(token_ids) != ids_crc:
        raise InputError(
            f"the token block at {location} decodes to other ids than were written"
        )
    return documents, token_ids


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, block_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize a stream of documents and yield each block's document metadata and token ids."""
    documents = np.empty(0, _DOCUMENT)
    token_ids = np.empty(0, "<u4")
    for batch in split_batches(batches, "text"):
        batch_token_ids, offsets = encoder.encode(batch["text"])
        fields = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            np.diff(offsets),
        )
        documents = np.concatenate(
            [documents, np.rec.fromarrays(fields, dtype=_DOCUMENT)]
        )
        token_ids = np.concatenate([token_ids, batch_token_ids])
        offsets = lengths_to_offsets(documents["n_tokens"])
        *full_blocks, (tail_start, _) = split_by_weight(
            documents["n_tokens"], block_ids
        )
        for start, end in full_blocks:
            yield documents[start:end], token_ids[offsets[start] : offsets[end]]
        documents = documents[tail_start:]
        token_ids = token_ids[offsets[tail_start] :]
    if len(documents):
        yield documents, token_ids


def write_token_files(
    docs_df: DataFrame,
    encoder: DocumentEncoder,
    output_dir: str,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows and write them to a new directory, sorted by ``doc_id``.

    Returns the manifest: each block's ``file``, ``offset``, ``n_bytes``, ``n_docs``, ``n_tokens``
    and ``start``, its global token offset. A block contains at most ``block_ids`` tokens, unless
    a single document exceeds that limit.

    A null or empty text is stored as just the end-of-document token. Null document ids sort first;
    rows with duplicate ids are all stored, ordered by text hash. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    check_writable(spark, [output_dir], overwrite=False)

    def write_partition(batches):
        blocks = _iter_token_blocks(batches, encoder, block_ids)
        first_block = next(blocks, None)
        if first_block is None:
            return
        filename = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tok"
        entries = []
        with create_file(f"{output_dir}/{filename}") as file:
            for documents, token_ids in chain([first_block], blocks):
                offset, size = file.tell(), file.write(
                    _serialise_block(documents, token_ids)
                )
                entries.append((filename, offset, size, len(documents), len(token_ids)))
        yield zip(*entries)

    sorted_df = (
        docs_df.select(
            col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
        )
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    blocks_df = materialize(map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA))
    cumulative_df = running_totals(blocks_df, [], ["file", "offset"], ["n_tokens"])
    start = (col("n_tokens_running") - col("n_tokens")).alias("start")
    return write_table(
        cumulative_df.select(*blocks_df.columns, start), f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode a directory of token files into rows of ``doc_id, start, n_tokens, token_ids``.

    ``start`` is the document's global token offset, and ``token_ids`` are little-endian
    unsigned 32-bit integers. A mismatch in either block checksum fails the job.
    """

    def read_blocks(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{entry['file']}") as file:
                block = file.read_at(entry["n_bytes"], entry["offset"])
            documents, token_ids = _deserialise_block(
                block, f"byte {entry['offset']} of {entry['file']}"
            )
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield [
                pa.array(documents["doc_id"].copy(), mask=documents["no_id"].copy()),
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                to_binary_array(token_ids, offsets),
            ]

    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{input_dir}/manifest"
    )
    partitioned_df = manifest_df.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(partitioned_df, read_blocks, schema)

"""Line-level deduplication to remove boilerplate that repeats across documents.

Line hashes are counted over the whole corpus and stored in shards. Each shard uses a minimal
perfect hash to index arrays of fingerprints, document counts and owners. Lines are looked up in
those arrays by hash, so line text is never shuffled or joined.
"""

import io
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
)

from airtoll.llm.arrays import (
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from airtoll.llm.files import create_file, open_file
from airtoll.llm.perfect_hash import PerfectHash
from airtoll.llm.tasks import split_batches, map_batches, map_groups, named
from airtoll.storage.folders import materialize, run_folder

MIN_CHARS = 20
MIN_DOCS = 3
LINES_PER_SHARD = 1 << 17
RESIDENT_BYTES = 128 << 20

_NULL_ID_SENTINEL = -(1 << 63)
_ENTRY = np.dtype([("fingerprint", "<u8"), ("n_docs", "<u4"), ("owner", "<i8")])


class _Lines(NamedTuple):
    """The flattened lines of a batch of texts, with per-text offsets."""

    strings: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        return cls(
            lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy())
        )

    def hashed(self, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return line index, text index and 128-bit hash for keys of at least ``min_chars``."""
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.strings))
        line_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        key_bytes = keys.take(line_idx).cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<u8")
        return (
            line_idx,
            offsets_to_row_indices(self.offsets)[line_idx],
            hashes.reshape(-1, 2),
        )


def _extract_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch["high"], batch["low"]]).view(np.uint64)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.npz"


def _document_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias(
        "document"
    )


@dataclass(frozen=True)
class LineIndex:
    """A persisted, sharded index of the line keys that occur in more than one document."""

    folder: str
    min_chars: int
    n_shards: int
    shard_bytes: dict[int, int]

    def _load(self, shard: int) -> tuple[PerfectHash, np.ndarray]:
        with open_file(_shard_path(self.folder, shard)) as file:
            arrays = np.load(io.BytesIO(file.read()))
        return PerfectHash(arrays["bitmap"], arrays["level_offsets"]), arrays["entries"]

    def prober(self, min_docs: int, resident_shards: int) -> Callable[..., np.ndarray]:
        """Return a function that maps line hashes and document ids to a mask of lines to drop."""
        load_shard = lru_cache(resident_shards)(self._load)

        def should_drop(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
            shards = hashes[:, 0].view(np.int64) % self.n_shards
            order = np.argsort(shards)
            drop_mask = np.zeros(len(hashes), bool)
            for line_idx in np.split(order, run_offsets(shards[order])[1:-1]):
                if len(line_idx) and shards[line_idx[0]] in self.shard_bytes:
                    perfect_hash, entries = load_shard(shards[line_idx[0]])
                    candidates = entries[perfect_hash.index(hashes[line_idx])]
                    drop_mask[line_idx] = (
                        (candidates["fingerprint"] == hashes[line_idx, 1])
                        & (candidates["n_docs"] >= min_docs)
                        & (candidates["owner"] != doc_ids[line_idx])
                    )
            return drop_mask

        return should_drop


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document id, text hash, line number and line hash of each long enough line."""

    def hash_batches(batches):
        for batch in split_batches(batches, "text"):
            lines = _Lines.of(batch["text"])
            line_idx, row_idx, hashes = lines.hashed(min_chars)
            doc_keys = batch["document"].take(row_idx), batch["version"].take(row_idx)
            yield [
                *doc_keys,
                line_idx - lines.offsets[row_idx],
                *hashes.view(np.int64).T,
            ]

    texts = docs.select(_document_key(), xxhash64("text").alias("version"), "text")
    schema = "document long, version long, line_no int, high long, low long"
    return map_batches(texts, hash_batches, schema)


def build_line_index(
    docs: DataFrame, min_chars: int = MIN_CHARS, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Count distinct documents per line key and write the index shards to the shared folder.

    A key is the line with ASCII whitespace trimmed and A-Z lowercased, and must have at least
    ``min_chars`` code points. Its owner is the largest id among the documents containing it. Keys
    found in only one document need no entry, since their lookups fail the fingerprint check.
    """
    folder = run_folder(docs.sparkSession, "line-index")
    repeated_lines = materialize(
        _hash_lines(docs, min_chars)
        .groupBy("high", "low")
        .agg(
            count_distinct("document").alias("n_docs"), F.max("document").alias("owner")
        )
        .filter(col("n_docs") > 1)
    )
    n_shards = repeated_lines.count() // lines_per_shard + 1

    def write_shard(lines: pa.RecordBatch):
        shard = lines["shard"][0].as_py()
        hashes = _extract_hashes(lines)
        perfect_hash = PerfectHash.build(hashes)
        fields = hashes[:, 1], np.minimum(lines["n_docs"], 2**32 - 1), lines["owner"]
        entries = np.empty(len(hashes), _ENTRY)
        entries[perfect_hash.index(hashes)] = np.rec.fromarrays(fields, dtype=_ENTRY)
        buffer = io.BytesIO()
        np.savez(
            buffer,
            bitmap=perfect_hash.bitmap,
            level_offsets=perfect_hash.level_offsets,
            entries=entries,
        )
        with create_file(_shard_path(folder, shard)) as file:
            n_bytes = file.write(buffer.getvalue())
        return [[shard], [n_bytes]]

    sharded = repeated_lines.withColumn("shard", pmod("high", lit(n_shards)))
    shard_sizes = map_groups(
        sharded, ["shard"], write_shard, "shard long, n_bytes long"
    )
    return LineIndex(folder, min_chars, n_shards, dict(shard_sizes.collect()))


def _probe_shards(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    """Shuffle line hashes by shard and return the ``dropped`` line numbers for each text.

    Range partitioning by shard and document spreads lookups of a hot key across many tasks.
    """

    def probe_batches(batches):
        should_drop = index.prober(min_docs, resident_shards=1)
        for batch in batches:
            drop_mask = should_drop(
                _extract_hashes(batch), batch["document"].to_numpy()
            )
            yield batch.filter(pa.array(drop_mask)).columns[:3]

    line_hashes = (
        _hash_lines(docs, index.min_chars)
        .withColumn("shard", pmod("high", lit(index.n_shards)))
        .repartitionByRange("shard", "document", "version")
        .sortWithinPartitions("shard")
    )
    dropped = map_batches(
        line_hashes, probe_batches, "document long, version long, line_no int"
    )
    return dropped.groupBy("document", "version").agg(
        collect_set("line_no").alias("dropped")
    )


def remove_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_docs: int = MIN_DOCS,
    with_counts: bool = True,
    resident_bytes: int = RESIDENT_BYTES,
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_docs`` documents.

    The key's owner document keeps the line. All columns are preserved. ``with_counts`` adds
    ``n_lines`` and ``n_dropped``, replacing any existing columns with those names. An index of at
    most ``resident_bytes`` is probed map-side; for a larger one, line hashes are shuffled by
    shard. Both strategies produce the same result.

    A null or empty text counts as one empty line and is returned as an empty string. A document
    counts once per key, however often it repeats the line. Rows with the same ``doc_id`` are
    treated as one document, as are all rows with a null id, which sorts lowest. No rows are
    dropped, and empty input produces empty output.
    """
    if min_docs < 2:
        raise ValueError(f"a repeated line is in at least 2 documents, not {min_docs}")
    passthrough_cols = struct(*[named(name) for name in docs.columns if name != "text"])
    rows = docs.select(_document_key(), "text", passthrough_cols.alias("others"))
    fits_in_memory = sum(index.shard_bytes.values()) <= resident_bytes
    if not fits_in_memory:
        dropped_lines = _probe_shards(docs, index, min_docs).hint("merge")
        rows = rows.withColumn("version", xxhash64("text"))
        rows = rows.join(dropped_lines, ["document", "version"], "left")

    def filter_lines(batches):
        should_drop = index.prober(min_docs, index.n_shards)
        for batch in split_batches(batches, "text"):
            lines = _Lines.of(batch["text"])
            keep_mask = np.ones(len(lines.strings), bool)
            if fits_in_memory:
                line_idx, row_idx, hashes = lines.hashed(index.min_chars)
                keep_mask[line_idx] = ~should_drop(
                    hashes, batch["document"].to_numpy()[row_idx]
                )
            else:
                line_no, offsets = unpack_list_array(batch["dropped"])
                keep_mask[lines.offsets[offsets_to_row_indices(offsets)] + line_no] = (
                    False
                )
            n_lines = np.diff(lines.offsets)
            n_kept = row_sums(keep_mask, lines.offsets)
            kept_lines = to_list_array(
                lines.strings.filter(pa.array(keep_mask)), lengths_to_offsets(n_kept)
            )
            yield [
                batch["others"],
                pc.binary_join(kept_lines, "\n"),
                n_lines,
                n_lines - n_kept,
            ]

    count_cols = ["n_lines", "n_dropped"]
    output_template = rows.select(
        "others", "text", *[lit(0).cast("long").alias(name) for name in count_cols]
    )
    added_cols = count_cols if with_counts else []
    original_cols = [
        col("text") if name == "text" else col("others")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return map_batches(rows, filter_lines, output_template.schema).select(
        *original_cols, *added_cols
    )

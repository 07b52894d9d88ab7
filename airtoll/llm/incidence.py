"""Sparse incidence matrix of documents by word n-grams, compressed for computing overlaps.

The matrix is transposed in column blocks. Single-entry columns contribute to no overlap and are
dropped. Identical columns are merged into one, weighted by their count. This shrinks a pair of
near-duplicates from hundreds of entries to a few while keeping all overlaps exact.

N-grams, n-gram sets and row sets are identified by 64-bit hashes.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    desc,
    inline,
    spark_partition_id,
    zeroifnull,
)

from airtoll.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    hash_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    concat_ranges,
    split_words,
)
from airtoll.llm.tasks import (
    split_batches,
    map_batches,
    map_numbered_groups,
    get_shuffle_partitions,
)
from airtoll.storage.folders import materialize

BLOCK_ENTRIES = 1 << 20

# Each batch emits one packet per block. Above this many blocks (about a terabyte of text), headers
# would dominate the packet size, so entries are first shuffled into a few bands of blocks.
MOST_DIRECT_BLOCKS = 1 << 17
N_BANDS = 1 << 12

# Columns with at least this many rows are salted across all blocks. The list of hot columns is
# broadcast, so its size is capped. A column excluded by the cap holds under a millionth of all
# entries and is transposed without salting.
HOT_ROWS = 10_000
MAX_HOT_COLUMNS = 1_000_000

_ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PACKET_SCHEMA = "block int, first_row long, width int, gaps binary, grams binary"


class Incidence(NamedTuple):
    """A compressed incidence matrix and its document-to-row mapping.

    ``members`` has each document's ``doc_id, n_shingles, set_key`` and its matrix ``row``.
    ``entries`` has ``row, column, weight``, plus the column's ``n_rows`` and ``first_row``. The
    last two are estimates for hot columns and are used only for ordering and partitioning.
    """

    members: DataFrame
    entries: DataFrame


class _HotColumns(NamedTuple):
    grams: np.ndarray
    n_rows: np.ndarray
    first_row: np.ndarray

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of hot n-grams and their positions in this sorted table."""
        positions = np.searchsorted(self.grams, ngrams)
        in_bounds = np.flatnonzero(positions < len(self.grams))
        hot_idx = in_bounds[self.grams[positions[in_bounds]] == ngrams[in_bounds]]
        return hot_idx, positions[hot_idx]


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's distinct n-grams.

    A text with at least one but fewer than ``n`` words yields a single n-gram.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Zero-pad between texts so that a short text still fills one window.
    text_starts = words.offsets[:-1] + n * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + n * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, n_words)] = hash_strings(words.distinct)[
        words.codes
    ]
    window_hashes = np.zeros(len(padded) - n, np.uint64)
    for shift in range(n):
        window_hashes *= _ODD_FACTOR
        window_hashes += padded[shift : shift + len(window_hashes)]

    n_windows = np.maximum(n_words - n + 1, n_words > 0)
    ngrams = mix64(window_hashes[concat_ranges(text_starts, n_windows)]).view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        ngrams[start:end].sort()
    unique_idx = run_offsets(ngrams, offsets_to_row_indices(offsets))[:-1]
    return ngrams[unique_idx], np.searchsorted(unique_idx, offsets)


def _summarise_batches(docs_df: DataFrame, n: int) -> DataFrame:
    """Compute each batch's n-gram set sizes and keys, and its n-grams shared by 3+ documents."""

    def summarise(batches):
        for batch in split_batches(batches, "text"):
            ngrams, offsets = ngram_sets(batch["text"], n)
            set_keys = row_sums(ngrams, offsets)
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            is_common = counts >= 3
            idx = (
                pc.index_in(ngrams, pa.array(unique_ngrams[is_common]))
                .fill_null(-1)
                .to_numpy()
            )
            min_keys = np.full(is_common.sum(), np.iinfo(np.int64).max)
            np.minimum.at(
                min_keys,
                idx[idx >= 0],
                set_keys[offsets_to_row_indices(offsets)[idx >= 0]],
            )
            columns = batch["doc_id"], np.diff(offsets), set_keys
            columns += unique_ngrams[is_common], counts[is_common], min_keys
            yield [to_list_array(values, [0, len(values)]) for values in columns]

    col_names = "doc_id", "n_shingles", "set_key", "gram", "n_rows", "first_row"
    return map_batches(
        docs_df, summarise, ", ".join(f"{name} array<long>" for name in col_names)
    )


def _find_hot_columns(summaries_df: DataFrame, hot_rows: int) -> _HotColumns:
    hot_columns_df = (
        summaries_df.select(inline(arrays_zip("gram", "n_rows", "first_row")))
        .groupBy("gram")
        .agg(F.sum("n_rows").alias("n_rows"), F.min("first_row"))
        .filter(col("n_rows") >= hot_rows)
        .orderBy(desc("n_rows"), "gram")
        .limit(MAX_HOT_COLUMNS)
    )
    return _HotColumns(
        *(column.to_numpy() for column in hot_columns_df.toArrow().sort_by("gram"))
    )


def _extract_entries(
    batch: pa.RecordBatch, n: int, ids_are_unique: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's n-grams and row IDs, sorted by row. Duplicate sets keep the lowest row."""
    ngrams, offsets = ngram_sets(batch["text"], n)
    set_keys = row_sums(ngrams, offsets)
    # Nearby IDs delta-encode to one byte. Set keys do not, but they work when IDs are not unique.
    rows = batch["doc_id"].to_numpy() if ids_are_unique else set_keys
    order = np.argsort(rows)
    unique_idx = order[np.sort(np.unique(set_keys[order], return_index=True)[1])]
    sizes = np.diff(offsets)[unique_idx]
    return ngrams[concat_ranges(offsets[unique_idx], sizes)], np.repeat(
        rows[unique_idx], sizes
    )


def _partition_into_packets(
    ngrams: np.ndarray, rows: np.ndarray, hot: _HotColumns, n_blocks: int, band: int = 1
):
    """Build one packet per ``band`` column blocks, with n-grams and minimum-width row deltas."""
    blocks = ngrams % n_blocks
    hot_idx, _ = hot.find(ngrams)
    blocks[hot_idx] = (
        mix64((ngrams[hot_idx] ^ rows[hot_idx]).view(np.uint64)) % n_blocks
    )
    blocks //= band
    order = np.argsort(blocks.astype(np.min_scalar_type(n_blocks)), kind="stable")
    blocks, rows = blocks[order], rows[order]
    offsets = run_offsets(blocks)
    deltas = np.diff(rows, prepend=0).view(np.uint64)
    deltas[offsets[:-1]] = 0
    deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
    headers = [
        blocks[offsets[:-1]],
        rows[offsets[:-1]],
        np.full(len(offsets) - 1, deltas.itemsize),
    ]
    return [
        *headers,
        to_binary_array(deltas, offsets),
        to_binary_array(ngrams[order], offsets),
    ]


def _unpack_packets(packets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ngrams, rows = [], []
    for width in pc.unique(packets["width"]).to_pylist():
        width_group = packets.filter(pc.equal(packets["width"], width))
        deltas, offsets = unpack_binary_array(width_group["gaps"], f"u{width}")
        prefix_sums = np.cumsum(deltas, dtype=np.uint64).view(np.int64)
        bases = width_group["first_row"].to_numpy() - prefix_sums[offsets[:-1]]
        rows.append(prefix_sums + np.repeat(bases, np.diff(offsets)))
        ngrams.append(unpack_binary_array(width_group["grams"], np.int64)[0])
    return np.concatenate(ngrams), np.concatenate(rows)


def _relay(packets: DataFrame, hot: Broadcast, n_blocks: int, band: int) -> DataFrame:
    """Repartition band-level packets into block-level packets.

    Each band is split into as many buckets (``lane``) as it has blocks, so a bucket is about the
    size of a block. Buckets are derived from the source partition ID and are stable across retries.
    """

    def repartition_bucket(bucket: pa.RecordBatch):
        ngrams, rows = _unpack_packets(bucket)
        order = np.lexsort((ngrams, rows))
        unique_idx = order[run_offsets(rows[order], ngrams[order])[:-1]]
        return _partition_into_packets(
            ngrams[unique_idx], rows[unique_idx], hot.value, n_blocks
        )

    bucketed_df = packets.withColumn(
        "lane", col("block") * band + spark_partition_id() % band
    )
    return map_numbered_groups(bucketed_df, "lane", repartition_bucket, _PACKET_SCHEMA)


def _merge_columns(
    ngrams: np.ndarray, rows: np.ndarray, hot: _HotColumns
) -> list[np.ndarray]:
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    lengths = np.diff(run_offsets(ngrams))
    keep_mask = np.repeat(lengths > 1, lengths)
    keep_mask[hot.find(ngrams)[0]] = True
    ngrams = ngrams[keep_mask]
    rows = rows[order[keep_mask]]
    rows = rows[np.lexsort((rows, ngrams))]
    unique_idx = run_offsets(ngrams, rows)[:-1]
    ngrams = ngrams[unique_idx]
    rows = rows[unique_idx]

    offsets = run_offsets(ngrams)
    starts, lengths = offsets[:-1], np.diff(offsets)
    col_ids = row_sums(
        mix64(rows.view(np.uint64) + _ODD_FACTOR).view(np.int64), offsets
    )
    n_rows, first_row = lengths.copy(), rows[starts]
    # A block holds only part of a hot column, so that column keeps its n-gram hash as its ID.
    hot_idx, positions = hot.find(ngrams[starts])
    col_ids[hot_idx], n_rows[hot_idx], first_row[hot_idx] = (
        column[positions] for column in hot
    )
    col_ids, first_idx, weights = np.unique(
        col_ids, return_index=True, return_counts=True
    )
    per_column = col_ids, weights, n_rows[first_idx], first_row[first_idx]
    per_entry = [np.repeat(values, lengths[first_idx]) for values in per_column]
    return [rows[concat_ranges(starts[first_idx], lengths[first_idx])], *per_entry]


def build_incidence_matrix(
    docs_df: DataFrame, n: int, hot_rows: int = HOT_ROWS
) -> Incidence:
    """Build the compressed matrix from ``doc_id, text`` rows. Text is read twice, not shuffled."""
    spark = docs_df.sparkSession
    docs_df = docs_df.select(col("doc_id").cast("long"), "text")
    summaries_df = materialize(_summarise_batches(docs_df, n))
    members_df = summaries_df.select(
        inline(arrays_zip("doc_id", "n_shingles", "set_key"))
    )
    n_entries, ids_are_unique = members_df.agg(
        zeroifnull(F.sum("n_shingles")), count_distinct("doc_id") == count("*")
    ).first()
    n_blocks = max(n_entries // BLOCK_ENTRIES + 1, get_shuffle_partitions(spark))
    band = 1 if n_blocks <= MOST_DIRECT_BLOCKS else math.ceil(n_blocks / N_BANDS)
    hot = spark.sparkContext.broadcast(_find_hot_columns(summaries_df, hot_rows))

    def partition_batches(batches):
        for batch in split_batches(batches, "text"):
            yield _partition_into_packets(
                *_extract_entries(batch, n, ids_are_unique), hot.value, n_blocks, band
            )

    packets = map_batches(docs_df, partition_batches, _PACKET_SCHEMA)
    entries_df = map_numbered_groups(
        packets if band == 1 else _relay(packets, hot, n_blocks, band),
        "block",
        lambda block: _merge_columns(*_unpack_packets(block), hot.value),
        "row long, column long, weight long, n_rows long, first_row long",
    )
    grouped_entries = entries_df.groupBy("row", "column", "n_rows", "first_row")
    return Incidence(
        members_df.withColumn("row", col("doc_id" if ids_are_unique else "set_key")),
        grouped_entries.agg(F.sum("weight").alias("weight")),
    )

"""Pack documents into training sequences with balanced compute cost.

With attention restricted to each piece, a sequence with one long document is more expensive than
one with many short documents, and a training step is bottlenecked by its most expensive sequence.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from airtoll.llm.arrays import to_binary_array, lengths_to_offsets
from airtoll.llm.tasks import split_batches, map_numbered_groups
from airtoll.llm.tokenizing import DocumentEncoder
from airtoll.operators.joins import lookup_join
from airtoll.operators.sampling import CONTENT_KEY, with_content_key
from airtoll.storage.folders import materialize

POOL_BYTES = 3 << 20

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, token_ids binary"
)

_ROW_BYTES = 16

# Duplicate rows whose combined size exceeds this fraction of a pool are salted across pools.
_SKEW_FRACTION = 1 / 8


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens: ``linear * n + quadratic * n**2``.

    A transformer layer of width d takes about ``24 * d**2 * n + 4 * d * n**2`` operations. The
    defaults match that ratio for a width of 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, n_tokens):
        return (self.linear + self.quadratic * n_tokens) * n_tokens


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> np.ndarray:
    """Pack documents into the minimum number of sequences, greedily balancing their cost.

    The longest pending document is assigned to the lowest-cost sequence that can hold all of it.
    If none can, it fills the sequence with the most free space and the remainder is requeued.
    Returns one (document, start, length, sequence, offset) row per piece, sorted by document and
    start.
    """
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Lengths are non-increasing, so a sequence stays eligible until it is assigned a piece.
    cost_heap = []
    fill_heap = [(0, 0.0, seq_idx) for seq_idx in range(-(-sum(lengths) // capacity))]
    pieces = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        while fill_heap and fill_heap[0][0] + length <= capacity:
            seq_length, seq_cost, seq_idx = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, seq_length))
        if cost_heap:
            seq_cost, seq_idx, seq_length = heapq.heappop(cost_heap)
        else:
            seq_length, seq_cost, seq_idx = heapq.heappop(fill_heap)
        n_packed = min(length, capacity - seq_length)
        pieces.append((doc_idx, start, n_packed, seq_idx, seq_length))
        if n_packed < length:
            heapq.heappush(pending, (n_packed - length, doc_idx, start + n_packed))
        if seq_length + n_packed < capacity:
            heapq.heappush(
                fill_heap, (seq_length + n_packed, seq_cost + cost(n_packed), seq_idx)
            )
    return np.array(sorted(pieces), np.int64).reshape(-1, 5)


def _assign_pools(docs: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Assign each row a ``pool`` by hash, and return the rows and the number of pools.

    Heavily duplicated rows would skew a single pool, so they are first salted with a copy number.
    """
    keyed = docs.withColumn("key", xxhash64("doc_id", "text"))
    size = F.sum(zeroifnull(octet_length("text")).cast("long") + _ROW_BYTES)
    sizes = materialize(
        keyed.groupBy("key").agg(size.alias("size"), count("*").alias("n"))
    )
    is_skewed = (col("n") > 1) & (col("size") > _SKEW_FRACTION * pool_bytes)
    total_bytes, n_skewed = sizes.agg(
        zeroifnull(F.sum("size")), count_if(is_skewed)
    ).first()
    if n_skewed:
        skewed_keys = sizes.filter(is_skewed).select("key")
        duplicates = with_content_key(
            lookup_join(keyed, skewed_keys, ["key"], ["key"], "semi")
        )
        salted = duplicates.select(
            "doc_id", "text", xxhash64(*CONTENT_KEY).alias("key")
        )
        keyed = lookup_join(keyed, skewed_keys, ["key"], ["key"], "anti").unionByName(
            salted
        )
    n_pools = total_bytes // pool_bytes + 1
    pool = pmod("key", lit(n_pools)).cast("int").alias("pool")
    return keyed.select("doc_id", "text", pool), n_pools


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack ``doc_id`` and ``text`` rows, returning one ``PIECE_SCHEMA`` row per piece.

    A piece holds ``length`` token ids beginning at ``start`` in its document, and is placed at
    ``offset`` in its sequence. ``token_ids`` are little-endian unsigned 32-bit integers.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which mixes sources
    and duplicates and makes the result independent of the input layout. Each pool is packed
    separately and needs less than one sequence of padding. Sequence ids are unique but not
    necessarily consecutive.

    A null or empty text produces a piece containing only the end token; long texts span multiple
    sequences. Every row is packed, even if its id is null or duplicated. Ties on length are broken
    by id, then text. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    pooled, n_pools = _assign_pools(
        docs.select(col("doc_id").cast("long"), "text"), pool_bytes
    )

    def pack_pool(pool: pa.RecordBatch):
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = [
            encoder.encode(batch["text"]) for batch in split_batches([pool], "text")
        ]
        doc_tokens = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        doc_idx, start, length, seq_idx, offset = pack_balanced(
            doc_tokens.tolist(), capacity, cost
        ).T
        return [
            pool["doc_id"].take(doc_idx),
            start,
            length,
            doc_tokens[doc_idx],
            seq_idx * n_pools + pool["pool"][0].as_py(),
            offset,
            cost(length),
            to_binary_array(
                np.concatenate([ids for ids, _ in encoded]), lengths_to_offsets(length)
            ),
        ]

    return map_numbered_groups(pooled, "pool", pack_pool, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id, piece_lengths, cost, token_ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two. ``piece_lengths``
    gives the block sizes of the attention mask, and their sum is the offset where padding starts.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("filled"),
        F.sum("cost").alias("cost"),
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("filled") == 1, col("filled")).otherwise(capacity)
    pad_bytes = lit(pad_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("piece_lengths"),
        "cost",
        rpad(token_ids, (4 * padded_length).cast("int"), pad_bytes).alias("token_ids"),
    )

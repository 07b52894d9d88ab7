"""Joins that handle key skew and lookup tables too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from airtoll.storage.folders import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SLICE = 20_000

# Salt buckets grow with the table to cap the number of hot keys, which bounds the size of their
# broadcast. No bucket then holds more than a millionth of a large table.
MAX_HOT_KEYS = 1_000_000

# A Bloom filter is a broadcast table of at most this many 64-bit words, about four keys per word.
MAX_BLOOM_WORDS = 1 << 22
_KEYS_PER_BLOOM_WORD = 4

_FIELD_BYTES = 16


def _field_bytes(field: StructField) -> Column:
    match field.dataType:
        case StringType() | BinaryType():
            payload_bytes = octet_length(field.name)
        case ArrayType(elementType=NumericType()):
            payload_bytes = 8 * size(field.name)
        case ArrayType() | MapType() | StructType():
            payload_bytes = octet_length(to_json(field.name))
        case _:
            return lit(_FIELD_BYTES)
    return _FIELD_BYTES + zeroifnull(payload_bytes).cast("long")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its size is within the broadcast threshold."""
    size_bytes = df.agg(F.sum(sum(map(_field_bytes, df.schema)))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small enough, otherwise a sort-merge join.

    The measured size overrides Spark's estimate, which can be far too low for compressed input.
    """
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with one row per join key; ``how`` is left, inner, semi or anti.

    A small lookup table is broadcast. Otherwise both sides are shuffled and hot keys are salted:
    their rows are bucketed by a hash of ``row_id``, and the lookup row is replicated per bucket.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)

    # Identify hot keys by hash so that skewed null keys are salted like any other key.
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in keys]
    )
    key_counts = df.groupBy(key_hash.alias("_key")).count()
    frequent_keys = materialize(key_counts.filter(col("count") > ROWS_PER_SLICE))
    n_frequent_rows = frequent_keys.agg(zeroifnull(F.sum("count"))).first()[0]
    salt_count = ceil(
        col("count") / max(ROWS_PER_SLICE, n_frequent_rows / MAX_HOT_KEYS)
    )
    hot_keys = frequent_keys.select("_key", salt_count.alias("_slices")).filter(
        col("_slices") > 1
    )
    n_buckets = coalesce("_slices", lit(1))

    def add_salt(side_df: DataFrame, salt) -> DataFrame:
        joined_df = side_df.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_slice"))

    salted_df = add_salt(df, pmod(xxhash64(*row_id), n_buckets))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_buckets - 1)))
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_slice"], how).drop(
        "_slice"
    )


def filter_by_keys(df: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Semi join rows that are expensive to shuffle, such as files, to non-null ``included_keys``.

    Broadcasts the included keys if they fit, otherwise the excluded keys. If neither set fits, a
    Bloom filter is built for each, which resolves nearly every row without a shuffle. Only rows
    that match both filters are shuffled for an exact join.
    """
    keys = included_keys.columns
    included_keys = materialize(included_keys)
    if fits_broadcast(included_keys):
        return df.join(broadcast(included_keys), keys, "semi")
    excluded_keys = materialize(
        df.select(keys).join(included_keys.hint("merge"), keys, "anti")
    )
    if fits_broadcast(excluded_keys):
        return df.join(broadcast(excluded_keys), keys, "anti")

    flagged_keys = included_keys.withColumn("_wanted", lit(True))
    flagged_keys = flagged_keys.unionByName(
        excluded_keys.withColumn("_wanted", lit(False))
    )
    n_words = min(flagged_keys.count() // _KEYS_PER_BLOOM_WORD + 1, MAX_BLOOM_WORDS)
    typed_keys = [col(name).try_cast(df.schema[name].dataType) for name in keys]
    word_index, *hashes = (xxhash64(lit(seed), *typed_keys) for seed in range(6))
    word_index = pmod(word_index, lit(n_words)).alias("_word")
    one = lit(1).cast("long")
    bits = [
        call_function("shiftleft", one, pmod(h, lit(64)).cast("int")) for h in hashes
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filters = flagged_keys.groupBy(word_index).agg(
        bit_or(when(col("_wanted"), mask)).alias("_wanted_bits"),
        bit_or(when(~col("_wanted"), mask)).alias("_unwanted_bits"),
    )
    probed_df = df.select("*", word_index).join(
        broadcast(materialize(bloom_filters)), "_word"
    )
    candidates = probed_df.filter(mask.bitwiseAND(col("_wanted_bits")) == mask)
    is_ambiguous = mask.bitwiseAND(zeroifnull("_unwanted_bits")) == mask
    matched_df = candidates.filter(~is_ambiguous).select(df.columns)
    ambiguous_df = candidates.filter(is_ambiguous).select(df.columns)
    return matched_df.unionByName(
        ambiguous_df.join(included_keys.hint("merge"), keys, "semi")
    )

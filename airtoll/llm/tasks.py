"""Run this package's vectorized code in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtoll.llm.arrays import split_by_weight
from airtoll.storage.folders import run_folder, write_bytes

BATCH_BYTES = 4 << 20

GroupFunction = Callable[[pa.RecordBatch], Sequence]

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so tasks can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was imported from an archive Spark already distributes.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{run_folder(spark, package_dir.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops Spark from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a string, binary or list column has at most ``BATCH_BYTES`` in each.

    Rows are never split: an oversized row gets its own batch.
    """
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = pc.multiply(
                values.value_lengths(), values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values)
        for start, end in split_by_weight(sizes.fill_null(0).to_numpy(), BATCH_BYTES):
            yield batch.slice(start, end - start)


def _as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column lists matching ``schema``."""
    ship_package(df.sparkSession)
    spark_schema = _as_struct(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _apply_to_groups(
    groups: GroupedData, func: GroupFunction, schema: str
) -> DataFrame:
    ship_package(groups.session)
    spark_schema = _as_struct(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group):
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_arrays(list(func(batch)), schema=arrow_schema)

    return groups.applyInArrow(process_group, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group. It must return columns matching ``schema``.

    The caller is responsible for limiting group size.
    """
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return _apply_to_groups(partitioned_df.groupBy(*keys), func, schema)


def map_numbered_groups(
    df: DataFrame, group_id_col: str, func: GroupFunction, schema: str
) -> DataFrame:
    """Like ``map_groups``, for groups keyed by a sequential 0-based integer column.

    Groups are assigned to partitions round-robin; hash partitioning would cause skew.
    """
    partitioned_df = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), group_id_col
    )
    return _apply_to_groups(partitioned_df.groupBy(group_id_col), func, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` followed by the columns that ``func`` computes from ``input_col``.

    A computed column replaces a kept column of the same name. Does not trigger a shuffle.
    """
    computed_schema = _as_struct(schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in computed_schema.names
    ]
    input_df = df.select(
        [
            named(name).alias(f"_{i}")
            for i, name in enumerate([*passthrough_cols, input_col])
        ]
    )

    def compute_columns(batches):
        for batch in split_batches(batches, -1):
            yield [*batch.columns[:-1], *func(batch.column(-1))]

    result_df = map_batches(
        input_df, compute_columns, StructType([*input_df.schema[:-1], *computed_schema])
    )
    return result_df.toDF(*passthrough_cols, *computed_schema.names)


def filter_by_text(
    df: DataFrame, predicate: Callable[[pa.Array], Sequence[bool]]
) -> DataFrame:
    """Return rows whose ``text`` satisfies ``predicate``, with all columns and without a shuffle."""
    ship_package(df.sparkSession)

    @arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        masks = [pa.array(predicate(batch["text"])) for batch in batches]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    return df.where(predicate_udf("text"))

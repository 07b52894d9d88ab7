"""Start streaming queries. Each query stores its checkpoint and tables in a dedicated folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint.

    With a trigger ``interval`` such as ``5 minutes``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent.

    These streams never expire state, so it is kept on disk rather than on the heap.
    """
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return start(
            stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
            folder,
            interval,
        )

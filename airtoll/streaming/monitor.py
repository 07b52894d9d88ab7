"""Monitor model error rates from a stream of scored rows.

A newer entry for a county-year must retract the previous entry's contribution, which streaming
aggregations do not support. Instead, a stateful operator tracks the latest entries and emits count
deltas for each micro-batch. A batch reads and writes state only for the keys it contains.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from airtoll.operators.metrics import (
    CELLS,
    CELLS_SCHEMA,
    binary_predictions,
    error_rate,
    sum_cells,
)
from airtoll.storage.batches import BATCH_NO, KeyedTable
from airtoll.storage.folders import materialize
from airtoll.streaming import latest_entries
from airtoll.streaming.control import start_foreach_batch

cloudpickle.register_pickle_by_value(latest_entries)

# Counties whose IDs differ only in this many low-order bits share a state group.
_COUNTY_RANGE_BITS = 10

_MODEL_YEAR_KEY = ["study", "stage", "yr"]
_MODEL_YEAR_SCHEMA = "study string, stage string, yr int"


def error_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the sink table of ``start_model_monitor``, with one row per model and data year."""
    schema = f"{_MODEL_YEAR_SCHEMA}, {CELLS_SCHEMA}, error_rate double"
    return KeyedTable(spark, f"{folder}/errors", schema, _MODEL_YEAR_KEY)


def _confusion_count_deltas(scored: DataFrame) -> DataFrame:
    cell_index = (2 * col("label") + col("prediction")).cast("long").alias("cell")
    valid_df = binary_predictions(scored).where(isnotnull("county_id"))
    entries_df = valid_df.select(*_MODEL_YEAR_KEY, "county_id", "score_id", cell_index)
    deduplicate_batches = partial(
        latest_entries.latest_in_each, keys=[*_MODEL_YEAR_KEY, "county_id"]
    )
    group_keys = [*_MODEL_YEAR_KEY, "county_range"]
    return (
        entries_df.mapInPandas(deduplicate_batches, entries_df.schema)
        .withColumn("county_range", shiftright("county_id", _COUNTY_RANGE_BITS))
        .groupBy(group_keys)
        .applyInPandasWithState(
            partial(latest_entries.apply_entries, columns=[*group_keys, *CELLS]),
            outputStructType=f"{_MODEL_YEAR_SCHEMA}, county_range bigint, {CELLS_SCHEMA}",
            stateStructType="entries binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def start_model_monitor(
    scored: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each model's confusion counts, using the highest ``score_id`` per county-year."""
    table = error_table(scored.sparkSession, folder)

    def upsert_counts(batch_df: DataFrame, batch_no: int) -> None:
        deltas_df = materialize(sum_cells(batch_df, _MODEL_YEAR_KEY))
        existing_df = table.current(before=batch_no, touched_by=deltas_df).drop(
            BATCH_NO, "error_rate"
        )
        counts_df = sum_cells(existing_df.unionByName(deltas_df), _MODEL_YEAR_KEY)
        table.put(counts_df.withColumn("error_rate", error_rate()), batch_no)

    return start_foreach_batch(
        _confusion_count_deltas(scored), upsert_counts, folder, interval
    )

"""Batch job that maintains the table of current mortality rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from airtoll.functions.numbers import finite_or_null
from airtoll.operators.panel import RATE_KEY, RELEASE_ORDER
from airtoll.storage.batches import BATCH_NO, KeyedTable

_RATE_SCHEMA = (
    "county_id bigint, yr int, cause string, published_at timestamp_ntz, record_id bigint, "
    "mortality_rate double, previous struct<record_id: bigint, mortality_rate: double>"
)


def rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the latest record per county, year and cause."""
    return KeyedTable(spark, path, _RATE_SCHEMA, RATE_KEY)


def merge_releases(releases: DataFrame, path: str) -> DataFrame:
    """Upsert mortality records into the ``rate_table``; older records never overwrite newer ones.

    A non-finite rate acts as a soft delete: the row is retained with a null rate. Returns the
    full table with this merge's ``outcome`` per row (``inserted``, ``updated`` or ``kept``) and
    the ``previous_rate`` of updated rows.
    """
    table = rate_table(releases.sparkSession, path)
    batch_no = table.batches.next_batch_no()
    cleaned = releases.withColumn("mortality_rate", finite_or_null("mortality_rate"))
    table.merge(cleaned, RELEASE_ORDER, batch_no)

    is_changed = col(BATCH_NO) == batch_no
    change_type = when(isnull("previous"), "inserted").otherwise("updated")
    return table.current().select(
        *RATE_KEY,
        "record_id",
        "mortality_rate",
        when(is_changed, change_type).otherwise("kept").alias("outcome"),
        when(is_changed, col("previous.mortality_rate")).alias("previous_rate"),
    )

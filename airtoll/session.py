"""SparkSession helpers. All library functions also work with a caller-provided session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_JOBS = 8


def create_session(app_name: str = "airtoll", config: Mapping[str, str] | None = None):
    """Get or create a session, leaving master, memory and partition counts to the submitter."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(config or {})}).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    parallelism: int = CONCURRENT_JOBS,
) -> list:
    """Run one Spark action per item concurrently and return the results in input order.

    Iterative fits leave executors idle between passes, so overlapping them improves utilization.
    The actions inherit the caller's job group, so cancelling it cancels them too.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)

"""Streaming aggregations backed by Spark's state store. Each micro-batch upserts changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from airtoll.operators.profiling import PROFILE_MEANS
from airtoll.operators.readings import annual_ratings
from airtoll.schema import RATING_DAYS, double_columns_ddl
from airtoll.sources.prepared import TSV, Layout, load_observations
from airtoll.storage.batches import KeyedTable
from airtoll.streaming.control import start_foreach_batch


def profile_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the sink table of ``start_class_profile``, with one row per class."""
    schema = f"label double, n_rows bigint, {double_columns_ddl(PROFILE_MEANS)}"
    return KeyedTable(spark, f"{folder}/profile", schema, ["label"])


def start_class_profile(
    lines: DataFrame, folder: str, interval: str | None = None, layout: Layout = TSV
) -> StreamingQuery:
    """Maintain the row count and mean air quality per class, skipping invalid lines."""
    profile_df = (
        load_observations(lines, layout)
        .groupBy(col(layout.class_column).alias("label"))
        .agg(
            count("*").alias("n_rows"),
            *[avg(feature).alias(name) for name, feature in PROFILE_MEANS.items()],
        )
    )
    return start_foreach_batch(
        profile_df, profile_table(lines.sparkSession, folder).put, folder, interval
    )


def ratings_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the sink table of ``start_annual_ratings``, with one row per county and year."""
    schema = f"county_id bigint, yr int, {double_columns_ddl(['dayswithaqi', *RATING_DAYS, 'maxaqi'])}"
    return KeyedTable(spark, f"{folder}/ratings", schema, ["county_id", "yr"])


def start_annual_ratings(
    readings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain day counts by rating for each county-year, handling late and duplicate readings."""
    table = ratings_table(readings.sparkSession, folder)
    return start_foreach_batch(annual_ratings(readings), table.put, folder, interval)

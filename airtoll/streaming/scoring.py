"""Score a stream of prepared lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airtoll.models.forest import Forest
from airtoll.models.saved import load_forest, save_forest, saved_pipeline
from airtoll.sources.lines import LINE_KEY
from airtoll.sources.prepared import CSV, Layout, load_observations
from airtoll.streaming.control import start

_SCORES_SCHEMA = (
    "file_name string, line_no bigint, mortalityclass double, probability double, "
    "predicted_class double"
)


def start_scoring(
    lines: DataFrame,
    make_forest: Callable[[], Forest],
    folder: str,
    interval: str | None = None,
    layout: Layout = CSV,
) -> StreamingQuery:
    """Append a score for each valid line exactly once, skipping invalid lines.

    ``make_forest`` is called only on the first start. The model is saved in the stream's folder,
    so all scores in the table come from the same model across restarts.
    """
    spark = lines.sparkSession
    model_folder = f"{folder}/model"
    if saved_pipeline(spark, model_folder) is None:
        save_forest(spark, make_forest(), model_folder)
    scored_df = load_forest(spark, model_folder).score(load_observations(lines, layout))
    output_df = scored_df.select(
        *LINE_KEY,
        col(layout.class_column).alias("mortalityclass"),
        col("score").alias("probability"),
        "predicted_class",
    )
    writer = output_df.writeStream.format("parquet").option("path", f"{folder}/scores")
    return start(writer, folder, interval)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores from all committed batches."""
    return spark.read.schema(_SCORES_SCHEMA).parquet(f"{folder}/scores")

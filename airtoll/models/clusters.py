"""K-means clustering of counties by their share of days per dominant pollutant."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    get,
    isnotnull,
    least,
    lit,
)

from airtoll.functions.numbers import all_finite, row_sum
from airtoll.models.training import arrange_deterministically
from airtoll.schema import POLLUTANT_DAYS, SEED
from airtoll.storage.folders import materialize

MAX_STARTS = 10
MAX_ITERATIONS = 500


def pollutant_shares(observations: DataFrame) -> DataFrame:
    """Compute ``shares`` per county: the fraction of days each pollutant dominated, all years."""
    valid = (
        isnotnull("county_id")
        & all_finite(POLLUTANT_DAYS)
        & (least(*POLLUTANT_DAYS) >= 0)
    )
    totals = (
        observations.filter(valid)
        .groupBy("county_id")
        .agg(*[F.sum(name).alias(name) for name in POLLUTANT_DAYS])
    )
    total_days = row_sum(POLLUTANT_DAYS)
    shares = array(*[col(name) / total_days for name in POLLUTANT_DAYS])
    return totals.filter(total_days > 0).select("county_id", shares.alias("shares"))


def _fit_centroids(df: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means centroids, restarting if the fit fails to converge or leaves a cluster empty.

    Duplicate points are collapsed into one weighted point, so they neither slow the fit nor get
    selected as multiple initial centroids.
    """
    points = arrange_deterministically(
        df.groupBy("shares").count(), ["shares"], ["shares", "count"]
    )
    first_points = points.take(k + 1)
    if len(first_points) <= k:
        return [point.shares for point in first_points]
    vectors = points.select(array_to_vector(col("shares")).alias("features"), "count")
    for attempt in range(MAX_STARTS):
        init_mode = "k-means||" if attempt == 0 else "random"
        k_means = KMeans(
            k=k, initMode=init_mode, seed=seed + attempt, tol=1e-6, weightCol="count"
        )
        model = k_means.setMaxIter(MAX_ITERATIONS).fit(vectors)
        converged = model.summary.numIter < MAX_ITERATIONS
        if converged and sum(size > 0 for size in model.summary.clusterSizes) == k:
            return [centre.tolist() for centre in model.clusterCenters()]
    raise RuntimeError(
        f"k-means did not converge on {k} clusters in {MAX_STARTS} starts"
    )


def _squared_distance(centre: list[float]) -> Column:
    return sum((col("shares")[i] - value) ** 2 for i, value in enumerate(centre))


def cluster_shares(df: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Run k-means on the ``shares`` array and add ``cluster_no`` and ``centroid`` columns."""
    df = materialize(df)
    centres = _fit_centroids(df, k, seed)
    distances = array(*map(_squared_distance, centres)).cast("array<double>")
    centroids = array(*map(lit, centres)).cast("array<array<double>>")
    nearest_index = array_position(distances, array_min(distances)).cast("int") - 1
    clustered = df.withColumn("cluster_no", nearest_index)
    return clustered.withColumn("centroid", get(centroids, "cluster_no"))

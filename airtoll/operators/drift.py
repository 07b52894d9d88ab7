"""Feature drift between recent years and the baseline years used for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from airtoll.operators.ordered import running_totals
from airtoll.operators.profiling import feature_values
from airtoll.schema import FEATURES


def feature_drift(
    observations: DataFrame, last_baseline_year: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per feature and later year.

    Also returns the size and mean of both samples, and ``n_outside``, the count of values outside
    the baseline range. Non-finite values are ignored. The distance peaks at or just below one of
    the later year's values, so the baseline is ranked once regardless of the number of years.
    """
    comparison_year = when(col("yr") > last_baseline_year, col("yr")).alias("yr")
    value_counts = (
        feature_values(observations, ["yr"], features)
        .dropna()
        .groupBy("feature", "value", comparison_year)
        .agg(count("*").alias("n"))
        .groupBy("feature", "value")
        .agg(
            F.sum(when(isnull("yr"), col("n")).otherwise(0)).alias("base"),
            collect_list(when(isnotnull("yr"), struct("yr", "n"))).alias("years"),
        )
        .withColumn("base_sum", col("base") * col("value"))
    )
    counts_with_baseline = (
        running_totals(value_counts, ["feature"], ["value"], ["base", "base_sum"])
        .filter(col("base_total") > 0)
        .select("*", inline("years"))
        .drop("years", "base_sum", "base_sum_running")
    )

    def cdf(count_col: str) -> Column:
        return col(f"{count_col}_running") / col(f"{count_col}_total")

    def left_cdf(count_col: str) -> Column:
        return (col(f"{count_col}_running") - col(count_col)) / col(
            f"{count_col}_total"
        )

    cdf_diff = greatest(
        F.abs(cdf("n") - cdf("base")), F.abs(left_cdf("n") - left_cdf("base"))
    )
    is_out_of_range = (cdf("base") == 0) | (left_cdf("base") == 1)
    return (
        running_totals(counts_with_baseline, ["feature", "yr"], ["value"], ["n"])
        .groupBy("feature", "yr")
        .agg(
            F.max("base_total").alias("n_base"),
            F.sum("n").alias("n_values"),
            F.max(col("base_sum_total") / col("base_total")).alias("base_mean"),
            (F.sum(col("n") * col("value")) / F.sum("n")).alias("mean_value"),
            F.max(cdf_diff).alias("ks_distance"),
            F.sum(when(is_out_of_range, col("n")).otherwise(0)).alias("n_outside"),
        )
    )

"""Aggregate daily site readings into yearly features, episodes, percentiles and coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    dayofyear,
    element_at,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sort_array,
    translate,
    trim,
    unix_date,
    when,
    xxhash64,
    year,
)

from airtoll.functions.control import pushdown_barrier
from airtoll.operators.joins import lookup_join
from airtoll.operators.ordered import exact_quantiles
from airtoll.schema import POLLUTANT_DAYS, POLLUTANTS, RATING_DAYS, RATING_FLOORS

# An HLL sketch with 2^14 buckets estimates a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# A bitmap of six 64-bit words has room for one bit per day of a leap year.
_WORD_BITS = 64
_WORDS_PER_YEAR = 6


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null county and failed readings (null or negative AQI)."""
    return readings.filter(isnotnull("county_id") & (col("aqi") >= 0))


def _filter_known_pollutants(readings: DataFrame) -> DataFrame:
    """Keep valid readings of ``POLLUTANTS`` and add the one-based index ``pollutant_no``."""
    # The names are ASCII, so lowercase with translate to save seconds of ICU table loading per JVM.
    letters = "".join(sorted(filter(str.isalpha, set("".join(POLLUTANTS).upper()))))
    normalized = translate(trim("pollutant"), letters, letters.lower())
    exact_idx = array_position(lit(list(POLLUTANTS)), col("pollutant"))
    normalized_idx = array_position(
        lit([name.lower() for name in POLLUTANTS]), normalized
    )
    idx = pushdown_barrier(
        when(exact_idx > 0, exact_idx).otherwise(normalized_idx).cast("int")
    )
    return (
        _filter_valid_readings(readings)
        .withColumn("pollutant_no", idx)
        .filter(col("pollutant_no") > 0)
    )


def _year() -> Column:
    return year("reading_date").alias("yr")


def _days_by_rating(cumulative_days: list[Column]) -> list[Column]:
    """Convert counts of days at or above each rating's lower bound into days per rating."""
    higher_days = [*cumulative_days[1:], lit(0)]
    return [
        (n_days - n_higher).cast("double").alias(name)
        for name, n_days, n_higher in zip(
            RATING_DAYS, cumulative_days, higher_days, strict=True
        )
    ]


def annual_summary(readings: DataFrame) -> DataFrame:
    """Compute ``dayswithaqi`` and the 15 features per county and calendar year.

    A county's daily AQI is its highest reading, which also determines the day's main pollutant;
    ties are broken by ``POLLUTANTS`` order. Readings are aggregated by day before the shuffle, so
    a county-year has at most 366 rows regardless of how many sites report for it.
    """
    # Pack AQI and pollutant priority into one numeric sort key to allow hash aggregation.
    base = len(POLLUTANTS)
    sort_key = col("aqi").cast("long") * base + (base - col("pollutant_no"))
    daily_df = (
        _filter_known_pollutants(readings)
        .groupBy("county_id", "reading_date")
        .agg(F.max(sort_key).alias("strength"))
        .select(
            "county_id",
            _year(),
            floor(col("strength") / base).cast("double").alias("aqi"),
            (base - col("strength") % base).alias("pollutant_no"),
        )
    )
    n_days = count("*")
    sorted_aqi = sort_array(collect_list("aqi"))

    def compute_percentile(percent: int) -> Column:
        return element_at(sorted_aqi, ceil(n_days * percent / 100).cast("int"))

    return daily_df.groupBy("county_id", "yr").agg(
        n_days.cast("double").alias("dayswithaqi"),
        *_days_by_rating(
            [count_if(col("aqi") >= min_aqi) for min_aqi in RATING_FLOORS]
        ),
        F.max("aqi").alias("maxaqi"),
        compute_percentile(90).alias("ninetypercentileaqi"),
        compute_percentile(50).alias("medianaqi"),
        *[
            count_if(col("pollutant_no") == i).cast("double").alias(name)
            for i, name in enumerate(POLLUTANT_DAYS, start=1)
        ],
    )


def annual_ratings(readings: DataFrame) -> DataFrame:
    """Compute days per rating and max AQI per county-year, for any pollutant, in one aggregation.

    A bitmap per rating tracks the days with a reading at or above it. Bitmap updates are
    idempotent and order-independent, so a stream needs no watermark for late or duplicate
    readings, and the state per county-year is 37 numbers regardless of input volume.
    """
    day_index = dayofyear("reading_date") - 1
    day_bits = _filter_valid_readings(readings).select(
        "county_id",
        _year(),
        "aqi",
        floor(day_index / _WORD_BITS).alias("word"),
        call_function("shiftleft", lit(1).cast("long"), day_index % _WORD_BITS).alias(
            "bit"
        ),
    )

    def count_days_at_or_above(min_aqi: int) -> Column:
        bit_counts = (
            f"bit_count(bit_or(if(aqi >= {min_aqi} AND word = {word}, bit, 0)))"
            for word in range(_WORDS_PER_YEAR)
        )
        return expr(" + ".join(bit_counts))

    cumulative_days = [count_days_at_or_above(min_aqi) for min_aqi in RATING_FLOORS]
    return day_bits.groupBy("county_id", "yr").agg(
        cumulative_days[0].cast("double").alias("dayswithaqi"),
        *_days_by_rating(cumulative_days),
        F.max("aqi").cast("double").alias("maxaqi"),
    )


def pollution_episodes(
    readings: DataFrame, min_aqi: int = RATING_FLOORS[2]
) -> DataFrame:
    """Find runs of consecutive days on which a county's highest reading is at least ``min_aqi``.

    A day without a reading ends a run. The window processes one row per qualifying day, not one
    per reading.
    """
    daily_df = (
        _filter_valid_readings(readings)
        .filter(col("aqi") >= min_aqi)
        .groupBy("county_id", "reading_date")
        .agg(F.max("aqi").alias("aqi"))
    )
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
    row_number = F.row_number().over(
        Window.partitionBy("county_id").orderBy("reading_date")
    )
    return (
        daily_df.withColumn("run", unix_date("reading_date") - row_number)
        .groupBy("county_id", "run")
        .agg(
            F.min("reading_date").alias("first_day"),
            F.max("reading_date").alias("last_day"),
            count("*").alias("n_days"),
            F.max("aqi").alias("peak_aqi"),
        )
        .drop("run")
    )


def state_percentiles(readings: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute the distinct reading count and the p50, p90 and p99 AQI per state and year.

    AQI is a small integer, so counts per value are as compact as a quantile sketch. They are also
    exact and cheaper to compute.
    """
    states = counties.select("county_id", "state_id")
    joined_df = lookup_join(
        _filter_valid_readings(readings), states, ["county_id"], ["reading_id"], "inner"
    )
    deduplicated_df = joined_df.select(
        "reading_id", "state_id", _year(), "aqi"
    ).distinct()
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = exact_quantiles(deduplicated_df, ["state_id", "yr"], "aqi", quantiles)
    return percentiles.withColumnRenamed("n_values", "n_readings")


def monitoring_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct counties, sites and county-days per year and pollutant, and for ``all``.

    HLL sketches are built in one pass; ``all`` is the union of the six pollutants' sketches.
    """
    metrics = {
        "n_counties": col("county_id"),
        "n_sites": col("site_id"),
        "n_county_days": xxhash64("county_id", "reading_date"),
    }
    sketches = [
        hll_sketch_agg(v, DISTINCT_SKETCH_BITS).alias(n) for n, v in metrics.items()
    ]
    by_pollutant = (
        _filter_known_pollutants(readings)
        .groupBy(_year(), "pollutant_no")
        .agg(*sketches)
    )
    canonical_name = element_at(lit(list(POLLUTANTS)), col("pollutant_no"))
    return (
        by_pollutant.withColumn("pollutant", explode(array(canonical_name, lit("all"))))
        .groupBy("yr", "pollutant")
        .agg(
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics]
        )
    )

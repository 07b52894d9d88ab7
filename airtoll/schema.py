"""Shared study constants: features, pollutants, causes of death, years and the random seed."""

# Day count columns by AQI rating, from best to worst, and each rating's lower AQI bound.
RATING_DAYS = (
    "gooddays",
    "moderatedays",
    "unhealthysensitivedays",
    "unhealthydays",
    "veryunhealthydays",
    "hazardousdays",
)
RATING_FLOORS = (0, 51, 101, 151, 201, 301)

# Ratings considered unhealthy for the general population.
BAD_DAYS = RATING_DAYS[3:]

# Annual summary statistics of the daily AQI.
AQI_LEVELS = ("maxaqi", "ninetypercentileaqi", "medianaqi")

# The six pollutants, and the columns counting days on which each was the dominant pollutant.
POLLUTANTS = ("CO", "NO2", "Ozone", "SO2", "PM2.5", "PM10")
POLLUTANT_DAYS = ("codays", "no2days", "ozonedays", "so2days", "pm25days", "pm10days")

# The 15 feature columns, in the order used by files, vectors and rankings.
FEATURES = RATING_DAYS + AQI_LEVELS + POLLUTANT_DAYS

# Deaths per 100,000 people above which a county-year is classified as high mortality.
CAUSE_CUTOFFS = {"cardiovascular": 325.0, "respiratory": 65.0, "infectious": 42.0}
CAUSES = tuple(CAUSE_CUTOFFS)

STUDY_YEARS = range(1980, 2020)

SEED = 5043


def double_columns_ddl(column_names) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in column_names)

"""Test queries on small datasets against hand-calculated expected values."""

from datetime import date

import pytest

from airtoll.queries import evaluation, mortality, profiles, readings
from airtoll.schema import FEATURES
from tests.support import assert_same_rows, write_rows

# County ID, year, median AQI and respiratory mortality rate. All other features are set to 1.
PANEL = [
    (1, 2000, 10, 50),
    (1, 2001, 20, 60),
    (1, 2003, 40, 80),
    (2, 2000, 60, 30),
    (2, 2001, 40, 20),
    (3, 2000, 30, 100),
]


def make_observation(obs_id: int, county_id: int, yr: int, median_aqi: float) -> dict:
    key = {"obs_id": obs_id, "county_id": county_id, "yr": yr}
    return dict.fromkeys(FEATURES, 1.0) | key | {"medianaqi": median_aqi}


def rows_to_dicts(column_names: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def assert_rows(actual_df, expected_rows: list[tuple]) -> None:
    assert_same_rows(
        actual_df, rows_to_dicts(" ".join(actual_df.columns), expected_rows)
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    rates = [
        (i, county_id, yr, "respiratory", rate, 0)
        for i, (county_id, yr, _, rate) in enumerate(PANEL)
    ]
    tables = {
        "air_observations": [
            make_observation(i, *row[:3]) for i, row in enumerate(PANEL)
        ],
        "mortality_rates": rows_to_dicts(
            "record_id county_id yr cause mortality_rate published_at", rates
        ),
        "counties": rows_to_dicts(
            "county_id state_id population", [(1, 1, 1000), (2, 1, 3000), (3, 2, 6000)]
        ),
        "states": rows_to_dicts(
            "state_id state_name region_name", [(1, "A", "west"), (2, "B", "west")]
        ),
    }
    for table_name, rows in tables.items():
        write_rows(path, table_name, rows)
    return str(path)


def test_within_county_slopes(spark, folder):
    slopes_df = (
        mortality.within_county_slopes(spark, folder)
        .filter("feature LIKE 'm%aqi'")
        .drop("cause")
    )
    # Slopes are weighted by sum of squared deviations: 1400/3 for county 1 (slope 1) and
    # 200 for county 2 (slope 1/2).
    assert_rows(slopes_df, [("medianaqi", 3, 6, 0.85), ("maxaqi", 3, 6, None)])


def test_county_trends(spark, folder):
    trends_df = mortality.county_trends(spark, folder).drop("cause")
    assert_rows(
        trends_df, [(1, 3, 2000, 2003, 10.0, 10.0), (2, 2, 2000, 2001, -20.0, -10.0)]
    )


def test_lagged_exposure(spark, folder):
    lagged_df = (
        mortality.lagged_exposure(spark, folder)
        .filter("county_id = 1")
        .drop("county_id")
    )
    assert_rows(
        lagged_df,
        [(2000, 0, None, None, None), (2001, 1, 10, 10, 3), (2003, 2, None, 15, 6)],
    )


def test_state_year_rollup(spark, folder):
    assert_rows(
        mortality.state_year_rollup(spark, folder)
        .filter("yr = 2000")
        .drop("cause", "yr"),
        [
            ("state", "A", 2, 4000, 47.5, 35.0),
            ("state", "B", 1, 6000, 30.0, 100.0),
            ("region", "west", 3, 10_000, 37.0, 74.0),
            ("nation", "all", 3, 10_000, 37.0, 74.0),
        ],
    )


def test_mortality_by_exposure(spark, folder):
    # County 1 has the lowest median AQI every year. Years with three counties use exposure
    # bands 1, 2 and 4; years with two use bands 1 and 3.
    assert_rows(
        mortality.mortality_by_exposure(spark, folder).drop("cause"),
        [
            (1, 3, 3000, 70 / 3, 1.9, 1.9, 1.0),
            (2, 1, 6000, 30.0, 6.0, 3.0, 2.0),
            (3, 1, 3000, 40.0, 0.6, 1.8, 1 / 3),
            (4, 1, 3000, 60.0, 0.9, 1.5, 0.6),
        ],
    )


def test_fill_panel_gaps(spark, tmp_path):
    aqi_by_year = {2000: None, 2001: 10.0, 2002: float("nan"), 2005: 50.0}
    write_rows(
        tmp_path,
        "air_observations",
        [make_observation(yr, 1, yr, aqi) for yr, aqi in aqi_by_year.items()],
    )
    filled_df = mortality.fill_panel_gaps(spark, str(tmp_path))
    assert_rows(
        filled_df.selectExpr("yr", "obs_id", "features[8]", "n_filled", "n_missing"),
        [
            (2000, 2000, None, 0, 1),
            (2001, 2001, 10.0, 0, 0),
            (2002, 2002, 20.0, 1, 0),
            (2003, None, 30.0, 15, 0),
            (2004, None, 40.0, 15, 0),
            (2005, 2005, 50.0, 0, 0),
        ],
    )


def test_feature_drift(spark, tmp_path):
    rows = [(2014, 1), (2013, 2), (2014, 3), (2000, 4), (2015, 4), (2015, 9), (2016, 0)]
    write_rows(
        tmp_path,
        "air_observations",
        [make_observation(i, 1, *row) for i, row in enumerate(rows)],
    )
    drift_df = (
        profiles.feature_drift(spark, str(tmp_path))
        .filter("feature = 'medianaqi'")
        .drop("feature")
    )
    assert_rows(
        drift_df, [(2015, 4, 2, 2.5, 6.5, 0.75, 1), (2016, 4, 1, 2.5, 0.0, 1.0, 1)]
    )


def test_pollution_episodes(spark, tmp_path):
    days = [date(2010, 12, 31), *(date(2011, 1, day) for day in (1, 1, 2, 3, 5))]
    rows = [
        (1, day, aqi)
        for day, aqi in zip(days, [101, 20, 150, 100, 120, 130], strict=True)
    ]
    write_rows(
        tmp_path, "daily_readings", rows_to_dicts("county_id reading_date aqi", rows)
    )
    assert_rows(
        readings.pollution_episodes(spark, str(tmp_path)).drop("county_id"),
        [
            (days[0], days[1], 2, 150),
            (days[4], days[4], 1, 120),
            (days[5], days[5], 1, 130),
        ],
    )


def test_tuning_gain_significance(spark, tmp_path):
    scores_by_stage = {"baseline": [0.9, 0.4, 0.6, 0.1], "tuned": [0.9, 0.8, 0.6, 0.1]}
    rows = [
        (county_id, "s", stage, county_id, 2000, float(county_id < 2), score)
        for stage, scores in scores_by_stage.items()
        for county_id, score in enumerate(scores)
    ]
    write_rows(
        tmp_path,
        "scored_rows",
        rows_to_dicts("score_id study stage county_id yr label score", rows),
    )
    # In each class, one DeLong placement value increases by 1/2 and the other is unchanged,
    # giving a sample variance of 1/8 with n = 2.
    gain_df = evaluation.tuning_gain_significance(spark, str(tmp_path))
    assert_rows(gain_df, [("s", 2, 2, 0.75, 1.0, 0.25, 0.125**0.5, 0.5**0.5)])

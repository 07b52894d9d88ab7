"""Small test tables covering as many edge cases as their schemas allow.

All data is synthetic, and the malformed text and corrupt archives are intentional.
"""

import math
import random
import zipfile
from datetime import date, datetime, timedelta

from airtoll.schema import CAUSE_CUTOFFS, FEATURES, POLLUTANTS

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
NUMERIC_STRINGS = [
    " 7 ",
    "+7",
    "70e-1",
    "7d",
    "7F",
    "7.",
    ".5",
    "-0",
    "\x0b7\x01",
    "1E+2",
    "007",
]
INVALID_NUMERIC_STRINGS = ["", " ", "NA", "NaN", "inf", "-Infinity", "0x1p3", "1e999"]
INVALID_NUMERIC_STRINGS += ["\uff17", "7\u00a0", "1_0", "."]

STATES = [
    (1, "Übria", "North"),
    (2, "Zed ", "North"),
    (3, "Quill", "South"),
    (4, "Void", "West"),
]
COUNTIES = [
    (1, 1, "Émberly", 1000),
    (2, 1, "D'Arn, City of", 50),
    (3, 2, 'The "Flats"', 700),
    (4, 2, "Twin", None),
    (5, 2, " twin", 10),
    (6, 3, "Émberly", 0),
    (7, 3, "Tab\tton", 90_000_000_000),
    (8, 9, "Stateless", 5),
]
PLACES = [
    '"Übria","Émberly"',
    " ÜBRIA ,ÉMBERLY",
    "Übria,Emberly",
    'Übria,"D\'Arn, City of"',
    'Zed,"The ""Flats"""',
    "Zed,Twin",
    "Quill,Émberly",
    "Quill,Tab\tton",
    ',""',
]


def _maybe_edge_case(rng: random.Random, value, edge_cases, probability: float = 0.05):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _random_county_id(rng: random.Random) -> int:
    """Return a skewed county ID: 1 a third of the time. IDs above 8 are not in ``COUNTIES``."""
    return 1 if rng.random() < 0.33 else rng.randint(2, 11)


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for obs_id in rng.sample(range(-50, 5000), 600):
        features = {name: float(rng.randint(0, 70)) for name in FEATURES}
        features |= {"hazardousdays": 0.1, "so2days": rng.choice([0.0, -0.0, -3.0])}
        is_high = features["medianaqi"] + rng.gauss(0, 15) > 25
        rows.append(
            {
                "obs_id": obs_id,
                "county_id": _maybe_edge_case(rng, _random_county_id(rng), [None]),
                "yr": rng.randint(1990, 2016),
                **{
                    name: _maybe_edge_case(rng, v, NOT_FINITE, 0.01)
                    for name, v in features.items()
                },
                "urbancode": _maybe_edge_case(rng, rng.choice([1.0, 2.0]), NOT_FINITE),
                "certified": rng.choice([-1.0, 0.0, -0.0]),
                "mortalityclass": _maybe_edge_case(
                    rng, float(is_high), [*NOT_FINITE, -0.0], 0.1
                ),
            }
        )
    non_binary_labels = enumerate([2.0, 10.0, -1.0, 0.5], start=6000)
    return rows + [
        {"obs_id": row_id, "yr": 2000, "mortalityclass": label}
        for row_id, label in non_binary_labels
    ]


def _generate_releases(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in rng.sample(range(10_000), 1500):
        cause = _maybe_edge_case(
            rng, rng.choice(list(CAUSE_CUTOFFS)), ["Respiratory", "other", ""]
        )
        rate = CAUSE_CUTOFFS.get(cause, 0.1) + (
            rng.randint(-9, 4) * 7.5 if cause else 0
        )
        rows.append(
            {
                "record_id": record_id,
                "county_id": _random_county_id(rng),
                "yr": rng.randint(1988, 2014),
                "cause": cause,
                "mortality_rate": _maybe_edge_case(rng, rate, NOT_FINITE, 0.1),
                "published_at": datetime(rng.choice([2005, 2009, 2010, 2016]), 1, 1),
            }
        )
    return rows + rng.choices(rows, k=100)


def _generate_readings(rng: random.Random) -> list[dict]:
    pollutants = [*POLLUTANTS, " OZONE ", "pm2.5", "\tCO", "Lead", "", None]
    aqi_edge_cases = [
        0,
        50,
        51,
        100,
        101,
        150,
        151,
        200,
        201,
        300,
        301,
        2**31 - 1,
        -1,
        -999,
        None,
    ]
    dates = [date(2015, 12, 31) + timedelta(offset) for offset in range(368)]
    rows = [
        {
            "reading_id": reading_id,
            "county_id": _maybe_edge_case(rng, _random_county_id(rng), [None]),
            "site_id": rng.randint(1, 40),
            "reading_date": rng.choice(dates),
            "pollutant": rng.choice(pollutants),
            "aqi": _maybe_edge_case(rng, rng.randint(0, 120), aqi_edge_cases, 0.5),
            "reported_at": datetime(2017, 1, 1),
        }
        for reading_id in range(4000)
    ]
    return rows + rng.choices(rows, k=300)


def _generate_scored_rows(rng: random.Random) -> list[dict]:
    def make_row(study: str, stage: str, label, prediction, score) -> dict:
        return {
            "study": study,
            "stage": stage,
            "county_id": _maybe_edge_case(rng, _random_county_id(rng), [None]),
            "yr": rng.randint(2000, 2002),
            "label": _maybe_edge_case(
                rng, float(label), [*NOT_FINITE, -0.0] if label == 0 else [None]
            ),
            "prediction": _maybe_edge_case(rng, float(prediction), NOT_FINITE),
            "score": _maybe_edge_case(
                rng, score, [*NOT_FINITE, -0.0, 0.0, 1.0, 0.3, -2.0, 7.0], 0.15
            ),
        }

    rows = []
    for _ in range(250):
        label = rng.randint(0, 1)
        score = rng.betavariate(1 + label, 2 - label)
        rows += [
            make_row("a/b c", "tuned", label, score > 0.5, score),
            make_row("a/b c", "baseline", label, 0, round(score, 1)),
            make_row("one class", "tuned", 1, score > 0.5, score),
            make_row("three", "other", rng.randint(0, 2), rng.randint(0, 3), 0.5),
        ]
    rows.append({"study": "unusable", "stage": "tuned", "yr": 2000})
    return [
        r | {"score_id": score_id}
        for score_id, r in zip(rng.sample(range(9999), len(rows)), rows)
    ]

import os
from pathlib import Path

import pytest

from airtoll.operators import joins
from airtoll.session import create_session
from airtoll.sources.tables import SCHEMAS
from tests.support import settings, write_rows


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "airtoll tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(folder, name, [])
    return str(folder)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: no partition coalescing, no broadcasts, salted join keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(params=["sample", "awkward"])
def any_data(request) -> str:
    """Parametrize over sample data (default settings) and edge-case data (large-table settings)."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_data")

import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions to exercise parallel execution with fewer Python workers."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield

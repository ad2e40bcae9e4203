"""Fixtures shared by all tests."""

import pytest

from clickspark.session import build_session
from clickspark.sources.tables import read_table
from tests.made_up_tables import make_edge_case_tables, write_tables
from tests.support import TINY_LIMITS, get_data_dir, settings

_SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    # This time zone has a DST transition within the logs' date range, which must not affect results.
    "spark.sql.session.timeZone": "Europe/Berlin",
    # Test queries are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    # Allow one retry per task, so failed tasks are retried as on a cluster.
    session = build_session("local[4,2]", _SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_limits(spark):
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_clicks(spark, odd_dir):
    return read_table(spark, odd_dir, "train_clicks")

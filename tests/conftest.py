"""Shared fixtures: the Spark session, the sample tables and a small set of edge-case tables."""

import os

import pytest

from matchflow.session import start_session, using_settings
from tests import plain, small_market
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        # Use a zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs behave like large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def samples():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the folder of the samples"
    )


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **small_market.TABLES)


@pytest.fixture(scope="session")
def odd_merged_dir(odd_rows, tmp_path_factory):
    """Write the edge-case tables with their fetched pages merged in by the pure-Python reference implementation."""
    return write_tables(
        tmp_path_factory.mktemp("merged"), **plain.merge_fetched_records(odd_rows)
    )

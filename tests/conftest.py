"""Shared pytest fixtures: the Spark session and test datasets."""

import os

import pytest

from ledgerlens.session import build_session, override_conf
from tests.samples import LARGE_DATA_CONF, generate_dirty_tables, write_tables

# The tests run thousands of tiny jobs. These settings cut per-job overhead without changing plans.
LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **LOW_OVERHEAD_CONF,
    }
    session = build_session("ledgerlens-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small dirty tables with nulls, duplicates, near-identical account IDs and a hub account."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    """Force small tables to use the query plans chosen for large ones."""
    with override_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default configuration and with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")

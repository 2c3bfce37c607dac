import os
from unittest.mock import patch

import pytest

from hailyard.plans import ordered
from hailyard.session import build_session
from hailyard.sources.tables import TableFolder
from hailyard.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def thin_slices():
    """Split small test tables into as many slices as large ones, to exercise carry-over across slice boundaries."""
    with patch.object(ordered, "LEAST_ROWS_PER_SLICE", 2):
        yield


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def odd(spark, odd_folder):
    return TableFolder(spark, odd_folder)


@pytest.fixture
def given(spark, tmp_path_factory):
    """Return a factory that builds a table folder from lists of rows."""
    return lambda **tables: TableFolder(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def warehouse_over(spark, tmp_path_factory):
    """Return a factory that creates a new warehouse, optionally backed by source tables."""
    return lambda tables=None: Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), tables
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins, so queries are planned as they would be for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

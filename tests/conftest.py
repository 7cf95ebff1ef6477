"""Shared fixtures: the Spark session and small test datasets."""

import pytest

from halfstar.session import session_builder
from halfstar.sources.tables import SCHEMAS
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_TABLE_CONF, add_parquet_file, settings


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("halfstar-tests")
        .master("local[*]")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.ui.explainMode", "simple")
        # A time zone with daylight saving time exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """A data directory with the edge-case tables, each split across two Parquet files."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        add_parquet_file(data_dir, name, rows[::2])
        add_parquet_file(data_dir, name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """A data directory with empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, [])
    return str(data_dir)

import os

import pytest

from feedgauge.session import build_session
from tests import event_log, tables
from tests.awkward import generate_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        **event_log.event_log_config(tmp_path_factory.mktemp("events")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with about 70,000 feed actions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables in which nearly every row is an edge case."""
    return tables.write(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table is empty."""
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config until the test ends."""
    original_config = {}

    def set_config(overrides):
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes the given rows to a new data directory."""
    return lambda **rows_by_table: tables.write(
        tmp_path_factory.mktemp("data"), **rows_by_table
    )

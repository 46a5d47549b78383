"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from footfall.session import build_session
from tests.odd_dataset import generate_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Tests run a lot of code on few rows, so using only the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "4",
        # Use an unusual UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("footfall-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def exported_tables_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def dirty_dir():
    if not os.path.isdir(data_dir := exported_tables_path("odd")):
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return data_dir


@pytest.fixture(scope="session")
def tiny_dir():
    return exported_tables_path("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return exported_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return exported_tables_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of a test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

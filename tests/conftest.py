import os
from pathlib import Path

import pytest

from blotter.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, so favor fast JIT compilation and large code caches.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the medium-sized test dataset."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Path to the largest test dataset, for checks that are only meaningful with many rows."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides ``spark.sql.*`` settings for the duration of one test."""
    original_conf = {}

    def set_conf(**overrides):
        for name, value in overrides.items():
            key = "spark.sql." + name.replace("_", ".")
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

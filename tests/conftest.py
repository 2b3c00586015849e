"""Shared fixtures for the Spark session, test datasets and forced hot-key splitting."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.shop import ShopDataset, build_dirty_shop, build_golden_shop
from tests.support import FORCE_HOT_KEY_SPLIT_CONF, session_settings
from touchledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, all too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Allow concurrent test sessions to share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory) -> str:
    return build_golden_shop().write(tmp_path_factory.mktemp("golden"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return build_dirty_shop(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return ShopDataset().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def eager_splitting(spark) -> Iterator[None]:
    with session_settings(spark, FORCE_HOT_KEY_SPLIT_CONF):
        yield

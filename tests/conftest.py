"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from tests import awkward
from tillbook.session import build_session

# The tests run thousands of tiny jobs, for which the JVM's optimizing compiler never pays off.
SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {SHORT_JOB_JVM_OPTIONS}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values for the duration of one test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})

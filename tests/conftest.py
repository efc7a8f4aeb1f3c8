"""Shared fixtures for the Spark session and test data folders."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from chainmood.session import build_session
from tests import markets
from tests.support import JobRunCache, recorded_plans, write_tables


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    os.environ.setdefault("SPARK_SUBMIT_OPTS", "-XX:+UseParallelGC")
    session = build_session(
        "chainmood tests", "local[*]", {"spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["one partition", "many partitions"])
def any_partitioning(request, configure):
    """Run a test with AQE partition coalescing on, then off to mimic large-table partitioning."""
    should_coalesce = request.param == "one partition"
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": str(should_coalesce).lower()}
    )


class DataFolders(dict):
    """Maps names to data folders, resolving the sample folder only when a test requests it."""

    def __missing__(self, name):
        if name != "sample":
            raise KeyError(name)
        if "TEST_DATA_DIR" not in os.environ:
            raise LookupError(
                "Set TEST_DATA_DIR to the folder that holds the sample tables"
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data folders by name for the sample tables and the synthetic markets."""
    datasets = {
        "odd": markets.edge_case_market(),
        "flat": markets.constant_market(),
        "empty": {},
    }
    return DataFolders(
        {
            name: write_tables(tmp_path_factory.mktemp(name), **datasets[name])
            for name in datasets
        }
    )


@pytest.fixture(scope="session")
def runs(spark, folders, tmp_path_factory):
    with recorded_plans() as plans, ThreadPoolExecutor(6) as pool:
        yield JobRunCache(
            spark, folders, tmp_path_factory.mktemp("outputs"), pool, plans
        )
